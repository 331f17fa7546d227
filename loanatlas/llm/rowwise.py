"""Run a sequential algorithm over the sorted rows of each partition, one Arrow batch at a time."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 2048
_BATCH_CHARACTERS = 4 << 20

Rows = Iterator[tuple]


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition's rows through `func` in order and return the rows it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    string_indices = [
        i for i, dtype in enumerate(arrow_schema.types) if pa.types.is_string(dtype)
    ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_chars = [], 0
        for row in func(_iter_rows(batches)):
            buffered_rows.append(row)
            buffered_chars += sum(len(row[i] or "") for i in string_indices)
            if len(buffered_rows) == _BATCH_ROWS or buffered_chars > _BATCH_CHARACTERS:
                yield pa.record_batch(list(zip(*buffered_rows)), arrow_schema)
                buffered_rows, buffered_chars = [], 0
        if buffered_rows:
            yield pa.record_batch(list(zip(*buffered_rows)), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, _BATCH_ROWS))
            )
