"""Key lookups on large stored tables, using predicate pushdown or a Bloom filter."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns

MAX_LISTED_KEYS = 256

_SIEVE_WORDS = 1 << 19


class KeyPrefilter:
    """Split rows into possible matches for `keys_df` and definite non-matches, without a shuffle.

    There are no false negatives, and matching is null-safe. False positives are possible, but all
    rows with the same key get the same result, and a filter built from a superset of the keys
    passes every row that this one does. The Bloom filter has a fixed size, so it can be broadcast
    regardless of the number of keys.
    """

    def __init__(self, keys_df: DataFrame):
        self._listed = None
        if (ids := _collect_ids_within_limit(keys_df)) is not None:
            key_col = F.col(keys_df.columns[0])
            in_filter = key_col.isin([value for value in ids if value is not None])
            self._listed = in_filter | key_col.isNull() if None in ids else in_filter
        key_exprs = ", ".join(
            f"try_cast(`{name}` AS {dtype})" for name, dtype in keys_df.dtypes
        )
        self._word = F.expr(f"pmod(xxhash64({key_exprs}), {_SIEVE_WORDS})")
        bit_positions = (
            f"int(shiftright(xxhash64({key_exprs}), {shift}) & 63)"
            for shift in (40, 46, 52)
        )
        self._bits = " | ".join(
            f"shiftleft(1L, {position})" for position in bit_positions
        )
        keys_by_word = keys_df.groupBy(self._word.alias("sieve_word"))
        self._words = keys_by_word.agg(
            *alias_columns(sieve_bits=f"bit_or({self._bits})")
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match one of the keys."""
        return self._sifted(rows, True)

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows that `passing` excludes, which cannot match any key."""
        return self._sifted(rows, False)

    def _sifted(self, rows: DataFrame, keep_matches: bool) -> DataFrame:
        if self._listed is not None:
            return rows.filter(
                self._listed if keep_matches else ~self._listed.eqNullSafe(True)
            )
        joined_df = rows.join(
            F.broadcast(self._words), self._word == F.col("sieve_word"), "left"
        )
        unset_bits = F.expr(f"({self._bits}) & ~coalesce(sieve_bits, 0)")
        return joined_df.filter(
            unset_bits == 0 if keep_matches else unset_bits != 0
        ).select(*rows.columns)


def filter_by_keys(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function for `DataFrame.transform` that keeps the rows matching a key in `keys_df`.

    A small set of string ids becomes an IN filter that is pushed down to the scan, so Parquet can
    skip files and pages. Larger sets and other key types use a left semi join on the rows that pass
    a `KeyPrefilter`. Null keys never match.
    """
    if (ids := _collect_ids_within_limit(keys_df.dropna())) is not None:
        in_filter = F.col(keys_df.columns[0]).isin(ids)
        return lambda rows: rows.filter(in_filter)
    prefilter = KeyPrefilter(keys_df).passing
    return (
        lambda rows: prefilter(rows)
        .join(keys_df, keys_df.columns, "left_semi")
        .select(*rows.columns)
    )


def _collect_ids_within_limit(keys_df: DataFrame) -> list[str | None] | None:
    if [dtype for _, dtype in keys_df.dtypes] != ["string"]:
        return None
    ids = [row[0] for row in keys_df.take(MAX_LISTED_KEYS + 1)]
    return ids if len(ids) <= MAX_LISTED_KEYS else None
