"""Column and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.scratch import write_through

BROADCAST_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = 32


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def valid_text() -> Column:
    """Return `text` as UTF-8 Python can decode: nulls become empty and malformed bytes U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def record(**fields: Column) -> Column:
    """Build a struct column with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def total(numbers: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, overwriting columns of the same name.

    The struct goes through `explode` so that downstream filters cannot re-evaluate it.
    """
    name = unique_column_name(df, "fields")
    return flatten_struct(df.withColumn(name, F.explode(F.array(struct_col))), name)


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace the struct column `name` with its fields, overwriting columns of the same name."""
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def row_hash(df: DataFrame, *salt: int | str) -> Column:
    """Hash all columns of `df`, for a row order that is deterministic across task retries."""
    hash_inputs = [F.lit(value) for value in salt]
    for name, dtype in df.dtypes:
        column = F.col("`" + name.replace("`", "``") + "`")
        is_unhashable = "map<" in dtype or "variant" in dtype
        hash_inputs += [
            column.isNull(),
            column.cast("string") if is_unhashable else column,
        ]
    return F.xxhash64(*hash_inputs)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prepare_join_side(
    df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize `df` and broadcast it if its estimated size is at most `broadcast_bytes`.

    Larger DataFrames are left for a shuffle join.
    """
    materialized_df = write_through(df)
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    estimated_bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(materialized_df)
        if estimated_bytes <= broadcast_bytes
        else materialized_df
    )


def repartition_round_robin(df: DataFrame, group_id_col: str) -> DataFrame:
    """Repartition by an integer column that numbers equal-sized groups.

    Groups are assigned round-robin, as hash partitioning would give some tasks twice the load.
    """
    return df.repartitionById(get_shuffle_partitions(df), group_id_col)
