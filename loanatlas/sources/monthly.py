"""Large tables partitioned by month, so updates and date-range reads touch only relevant months."""

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from loanatlas.functions.columns import with_column_comments
from loanatlas.functions.signed import SIGN, apply_changes
from loanatlas.operators.skew import (
    estimated_bytes,
    hot_keys,
    lookup,
    partition_count,
    task_count,
)
from loanatlas.sources.lookups import KeyPrefilter, filter_by_keys
from loanatlas.sources.namespace import Namespace, Version

MONTH = "stored_month"
BY_MONTH = "_by_month"
ROWS_PER_BUCKET = 4_000_000

_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 100_000
# Each backing table adds a scan to every query plan, so the smallest over this limit are rewritten.
_EARLIER_TABLES = 3
# A rewrite compacts files if there is more than one per _FILE_BYTES, plus _SPARE_FILES per month.
_FILE_BYTES, _SPARE_FILES = 8 << 20, 4
# Tasks receive whole hash slices of a month, so a task can exceed its target size by one slice.
_SLICES_PER_TASK = 16

_Repartitioner = Callable[[DataFrame], DataFrame] | None


def read_period(
    namespace: Namespace, name: str, day: str, first: date, last: date
) -> DataFrame:
    """Read rows with `day` between `first` and `last` inclusive, pruning other month partitions."""
    month_bounds = (bound.year * 100 + bound.month for bound in (first, last))
    in_period = F.col(MONTH).between(*month_bounds) & F.expr(
        f"{day} BETWEEN '{first}' AND '{last}'"
    )
    return namespace.read(name + BY_MONTH).filter(in_period).drop(MONTH)


@dataclass(frozen=True)
class MonthlyTable:
    """A table with a unique `key`, partitioned by the month of the optional date column `day`.

    The view `name` hides the partition column. `<name>_by_month` exposes it as `stored_month`
    (e.g. 202511, or 0 for a null date), so SQL filters on it can prune partitions. Methods that
    accept `version_fields` pass them to `Version`.
    """

    namespace: Namespace
    name: str
    key: tuple[str, ...]
    day: str | None
    description: str = ""
    column_descriptions: Mapping[str, str] = field(default_factory=dict)
    order_by: str = ""

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.namespace.read(self.name)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return rows that match `keys_df`. Only its columns are scanned across all months.

        Files are sorted by the table key, so a small lookup on it reads one page per key and file.
        """
        matched_df = self._stored().transform(filter_by_keys(keys_df))
        return matched_df.filter(
            _build_month_predicate(_collect_months(matched_df))
        ).drop(MONTH)

    def lacking(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose key is missing from the corresponding month partitions."""
        existing_df = self._stored().filter(
            _build_month_predicate(_collect_months(self._with_month(rows)))
        )
        return rows.join(existing_df, list(self.key), "left_anti").select(*rows.columns)

    def replace(self, rows: DataFrame, **version_fields) -> None:
        """Overwrite any table or view of this name with `rows`, which may be derived from it."""
        self._switch(self._with_month(rows), {}, version_fields)

    def load(self, rows: DataFrame) -> None:
        """Like `replace`, but also drop exact duplicates in the shuffle that partitions by month."""
        self._switch(self._with_month(rows), {}, {}, self._each_once)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table with a row-wise `transform`, which needs no shuffle."""
        version = self.namespace.version(self.name)
        skip_compaction = version and _can_skip_compaction(
            self.read(), sum(map(len, version.months.values()))
        )
        self._switch(
            self._with_month(transform(self.read())),
            {},
            {},
            _identity if skip_compaction else None,
        )

    def apply(self, changes: DataFrame, **version_fields) -> bool:
        """Atomically apply the signed deletes and inserts in `changes`. Return False if it is empty.

        The change log is stored with the new version so that dependent views can be refreshed.
        """
        version = self._version()
        changelog_table = self.namespace.write(
            self.name, changes.select(*self.read().columns, SIGN).write
        )
        changelog_df = self._with_month(self.namespace.read(changelog_table))
        if not (rewrite_months := _collect_months(changelog_df)):
            self.namespace.remove(changelog_table)
            return False
        unchanged = (
            (table, sorted({*months} - rewrite_months))
            for table, months in version.months.items()
        )
        unchanged_by_size = sorted(unchanged, key=lambda entry: -len(entry[1]))
        rewrite_months.update(
            *(months for _, months in unchanged_by_size[_EARLIER_TABLES:])
        )
        existing_df = self._stored().filter(_build_month_predicate(rewrite_months))
        repartitioner = None
        if self.day and _can_skip_compaction(existing_df, len(rewrite_months)):
            merged_df = self._patched(existing_df, changelog_df)
            repartitioner = _identity
        else:
            merged_df = apply_changes(existing_df, changelog_df, self.key)
        retained_months = dict(unchanged_by_size[:_EARLIER_TABLES])
        self._switch(
            merged_df,
            retained_months,
            version_fields | {"previous": version.table, "changes": changelog_table},
            repartitioner,
        )
        return True

    def remove(self) -> None:
        """Drop the table and its `<name>_by_month` view, if they exist."""
        self.namespace.remove(self.name + BY_MONTH)
        self.namespace.remove(self.name)

    def _writer(
        self, rows: DataFrame, previous_table: str | None, repartitioner: _Repartitioner
    ) -> DataFrameWriter:
        """Build a writer that emits few files per month. `repartitioner` defaults to `_by_month`."""
        if not (self.day or repartitioner):
            return rows.write
        return (
            (repartitioner or _by_month)(rows)
            .sortWithinPartitions(MONTH, *self.key)
            .write
        )

    def _patched(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Like `apply_changes`, but copy nearly all unchanged rows without a shuffle.

        Only the keys of delete candidates are joined, to find the few that must be retained.
        """
        deletes_df = changes.filter(f"{SIGN} < 0").select(*self.key, SIGN)
        delete_filter = KeyPrefilter(deletes_df.drop(SIGN))
        candidates_df = delete_filter.passing(existing_df)
        retain_filter = KeyPrefilter(
            apply_changes(candidates_df.select(*self.key), deletes_df, self.key)
        )
        changed_df = apply_changes(
            retain_filter.passing(candidates_df), changes, self.key
        )
        return delete_filter.stopped(existing_df).unionByName(
            self._gathered(changed_df)
        )

    def _gathered(self, changed_df: DataFrame) -> DataFrame:
        return _by_month(changed_df)

    def _each_once(self, rows: DataFrame, **bucket_columns: Column) -> DataFrame:
        """Drop exact duplicates from `rows`, in tasks of bounded size that write whole files.

        A file holds one month (of one bucket, if bucketed), or as much of it as fits in a task.
        """
        keyed_df = rows.withColumns(bucket_columns)
        total_rows, max_group_rows = _get_total_and_max_count(
            keyed_df.groupBy(MONTH, *bucket_columns).count()
        )
        num_slices = partition_count(max_group_rows * _SLICES_PER_TASK)
        keyed_df = keyed_df.withColumn(
            "file_part", F.pmod(F.xxhash64(*self.key), num_slices)
        )
        num_tasks = task_count(rows.sparkSession, total_rows)
        partitioned_df = keyed_df.repartitionByRange(
            num_tasks, MONTH, *bucket_columns, "file_part"
        )
        return partitioned_df.distinct().select(*rows.columns)

    def _switch(
        self,
        rows: DataFrame,
        retained_months: Mapping[str, list[int]],
        version_fields: dict,
        repartitioner: _Repartitioner = None,
    ) -> None:
        rows = with_column_comments(rows, self.column_descriptions)
        writer = self._writer(rows, version_fields.get("previous"), repartitioner)
        table = self.namespace.write(self.name, writer.partitionBy(MONTH))
        partitions_df = rows.sparkSession.sql(
            f"SHOW PARTITIONS {self.namespace.qualified(table)}"
        )
        months_by_table = {
            table: [int(row[0].partition("=")[2]) for row in partitions_df.collect()]
        }
        months_by_table |= {
            old_table: months for old_table, months in retained_months.items() if months
        }
        columns = rows.drop(MONTH).columns
        queries = (
            {self.name + BY_MONTH: self._query(months_by_table, [*columns, MONTH])}
            if self.day
            else {}
        )
        order_clause = self.order_by and f" ORDER BY {self.order_by}"
        queries[self.name] = self._query(months_by_table, columns) + order_clause
        self.namespace.switch(
            self.name,
            Version(table, months_by_table, **version_fields),
            queries,
            self.description,
        )

    def _version(self) -> Version:
        """Return the current version, first migrating the table to month partitions if needed."""
        version = self.namespace.version(self.name)
        if version and version.months:
            return version
        self.replace(self.read())
        return self.namespace.version(self.name)

    def _stored(self) -> DataFrame:
        query = self._query(self._version().months, [*self.read().columns, MONTH])
        return self.namespace.spark.sql(query)

    def _query(
        self, months_by_table: Mapping[str, list[int]], columns: list[str]
    ) -> str:
        select_list = ", ".join(f"`{column}`" for column in columns)
        return " UNION ALL ".join(
            f"SELECT {select_list} FROM {self.namespace.qualified(table)} WHERE {_build_month_predicate(months)}"
            for table, months in months_by_table.items()
        )

    def _with_month(self, rows: DataFrame) -> DataFrame:
        month_expr = (
            f"coalesce(year({self.day}) * 100 + month({self.day}), 0)"
            if self.day
            else "0"
        )
        return rows.withColumn(MONTH, F.expr(month_expr))


@dataclass(frozen=True, kw_only=True)
class BucketedTable(MonthlyTable):
    """A monthly table that is also bucketed by `owner`, so that grouping by it needs no shuffle.

    The bucketing shuffle also drops exact duplicates. A hot key with more than `rows_per_bucket`
    rows is salted across several buckets; Spark then shuffles only the partial aggregates.
    """

    owner: str
    rows_per_bucket: int = ROWS_PER_BUCKET

    def _writer(
        self, rows: DataFrame, previous_table: str | None, repartitioner: _Repartitioner
    ) -> DataFrameWriter:
        """Build a bucketed writer. Buckets set the partitioning, so `repartitioner` is ignored."""
        counts_df = rows.groupBy(self.owner).count()
        total_rows, max_key_rows = _get_total_and_max_count(counts_df)
        # Grouping across backing tables avoids a shuffle only if their bucket counts match.
        previous_buckets = (
            self.namespace.details(previous_table)["num_buckets"]
            if previous_table
            else 0
        )
        required_buckets = math.ceil(total_rows / self.rows_per_bucket)
        num_buckets = min(
            max(required_buckets, previous_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS
        )
        bucket_keys = [self.owner]
        if max_key_rows > self.rows_per_bucket:
            hot_keys_df = hot_keys(counts_df, "count", self.rows_per_bucket).select(
                self.owner, "shards"
            )
            salt_expr = f"IF(shards IS NULL, 0, hash({', '.join(self.key)})) AS spread"
            rows = lookup(rows, hot_keys_df, bucket_keys, "left").selectExpr(
                *rows.columns, salt_expr
            )
            bucket_keys = [self.owner, "spread"]
        deduplicated_df = self._each_once(
            rows, file_bucket=F.pmod(F.hash(*bucket_keys), num_buckets)
        )
        return deduplicated_df.write.bucketBy(num_buckets, *bucket_keys)

    def _gathered(self, changed_df: DataFrame) -> DataFrame:
        """Skip rebalancing, since the bucketing shuffle already repartitions the changed rows."""
        return changed_df


def _by_month(rows: DataFrame) -> DataFrame:
    """Rebalance by month, letting adaptive query execution split large months across tasks."""
    return rows.hint("rebalance", MONTH)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _can_skip_compaction(existing_df: DataFrame, num_months: int) -> bool:
    """Return whether the data is large enough, and in few enough files, to skip compaction."""
    num_full_files = estimated_bytes(existing_df) // _FILE_BYTES
    if not (num_months and num_full_files):
        return False
    return len(existing_df.inputFiles()) <= num_full_files + num_months * _SPARE_FILES


def _get_total_and_max_count(counts_df: DataFrame) -> tuple[int, int]:
    return counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()


def _collect_months(rows: DataFrame) -> set[int]:
    return {row[MONTH] for row in rows.select(MONTH).distinct().collect()}


def _build_month_predicate(months: Iterable[int]) -> str:
    in_list = ", ".join(map(str, sorted(months)))
    return f"{MONTH} IN ({in_list})" if in_list else "false"
