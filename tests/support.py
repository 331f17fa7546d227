"""Test helpers for building input datasets and comparing results."""

import math
import re
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanatlas import Namespace
from loanatlas.sources.schemas import SCHEMAS

KM_PER_DEGREE = math.radians(6371.0088)
START = datetime(2024, 3, 10)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array": pa.list_(pa.struct([("lon", pa.float64()), ("lat", pa.float64())])),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def make_application(
    application_id,
    customer="C1",
    minutes=0.0,
    at=(0.0, 100.0),
    device="D1",
    **overrides,
):
    """Build an application record submitted `minutes` after `START`."""
    event_ts = START + timedelta(minutes=minutes)
    return {
        "application_id": application_id,
        "customer_id": customer,
        "product_id": "P1",
        "application_date": event_ts.date(),
        "event_ts": event_ts,
        "app_lat": at[0],
        "app_lon": at[1],
        "device_id": device,
        "ip_country": "ID",
        "is_fraud": False,
        **overrides,
    }


def east(km):
    """Return the (lat, lon) point on the equator `km` east of longitude 100."""
    return 0.0, 100 + km / KM_PER_DEGREE


def make_ring(*vertices):
    """Build a polygon ring from (lon, lat) pairs."""
    return [{"lon": lon, "lat": lat} for lon, lat in vertices]


def make_square(west, south, side):
    east, north = west + side, south + side
    return make_ring((west, south), (east, south), (east, north), (west, north))


def deliver(folder, table, rows):
    """Append `rows` to a table as one Parquet file. Missing fields are null."""
    fields = re.findall(r"(\w+) (\w+)", SCHEMAS[table])
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{part_number:03}.parquet",
    )


def write_tables(folder, **tables):
    for table in SCHEMAS:
        deliver(folder, table, tables.pop(table, []))
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(folder)


def run_duckdb_query(folder, sql):
    """Run `sql` in DuckDB against the tables in `folder`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection.sql(sql)


def assert_matches_sql(df, folder, sql):
    """Assert that `df` matches the DuckDB query's columns, types and rows, ignoring row order."""
    expected = run_duckdb_query(folder, sql)
    duckdb_types = (str(dtype).lower() for dtype in expected.types)
    assert df.dtypes == [
        (n, _SPARK_TYPES.get(t, t)) for n, t in zip(expected.columns, duckdb_types)
    ]
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_by_key(df, *columns):
    """Collect `columns` into a dict keyed by the first column of `df`.

    Values are scalars for a single column and tuples otherwise.
    """
    rows = df.select(df.columns[0], *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), "The first column is not unique"
    return values_by_key


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def stop(*arguments):
    raise RuntimeError("stopped on purpose")


@contextmanager
def stopped_at_change_of(name, after=False):
    """Inject a failure just before a change to `name` is committed, or just after if `after`."""
    original_switch = Namespace.switch

    def failing_switch(namespace, table_name, version, *args):
        should_fail = table_name == name and version.changes
        if after or not should_fail:
            original_switch(namespace, table_name, version, *args)
        if should_fail:
            stop()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(Namespace, "switch", failing_switch)
        yield


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
