"""Test atomic table swaps, concurrent reads, partition pruning and partition-level rewrites."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from loanatlas import LendingTables, Namespace
from loanatlas.functions.signed import compute_changes, with_sign
from loanatlas.jobs import star_schema
from loanatlas.plans import loans, loans_sql
from loanatlas.sources.monthly import BucketedTable, MonthlyTable
from loanatlas.sources.schemas import REPAYMENTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    get_query_plan,
    stop,
    stopped_at_change_of,
)


@pytest.fixture
def facts(namespace):
    return MonthlyTable(
        namespace, "facts", ("key",), "day", "Some facts.", {"day": "Their day."}
    )


@pytest.fixture
def rows(spark):
    def make_df(**month_by_key):
        records = [
            (key, month and date(2024, month, 1)) for key, month in month_by_key.items()
        ]
        return spark.createDataFrame(records, "key string, day date").coalesce(1)

    return make_df


def get_partition_months(files):
    return {Path(path).parent.name.partition("=")[2] for path in files}


def test_rebuild_failure_before_swap_preserves_existing_rows(
    spark, namespace, monkeypatch
):
    namespace.replace_table("numbers", spark.range(5))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Namespace, "define_view", stop)
        namespace.replace_table("numbers", namespace.read("numbers").filter("id < 2"))
    assert namespace.read("numbers").count() == 5 and namespace.names() == {"numbers"}
    namespace.replace_table("numbers", namespace.read("numbers").filter("id < 2"))
    assert namespace.read("numbers").count() == 2
    # The view and its current and previous backing tables remain; the failed attempt's is dropped.
    assert len(spark.catalog.listTables(namespace.name)) == 3


def test_reader_sees_consistent_snapshot_after_every_statement(
    spark, facts, rows, monkeypatch
):
    facts.replace(rows(a=1, b=2))
    reader = spark.newSession()
    original_sql = spark.sql
    snapshots = []
    table_name = facts.namespace.qualified("facts")

    def run_sql_and_snapshot(*args):
        result = original_sql(*args)
        df = reader.table(table_name)
        assert df.schema["day"].metadata["comment"] == "Their day."
        snapshots.append("".join(sorted(row.key for row in df.collect())))
        return result

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", run_sql_and_snapshot)
        facts.apply(compute_changes(rows(b=2), rows(c=2, d=3)))
        facts.replace(facts.read().filter("key != 'a'").selectExpr("*", "1 AS added"))
    assert list(dict.fromkeys(snapshots)) == [
        "ab",
        "acd",
        "cd",
    ] and snapshots == sorted(snapshots)
    assert reader.catalog.getTable(table_name).description == "Some facts."


def test_replace_keeps_table_readable_and_retains_files_for_in_flight_query(
    spark, namespace
):
    namespace.replace_table("numbers", spark.range(1))
    with ThreadPoolExecutor(1) as pool:
        for size in range(2, 6):
            previous_df = namespace.read("numbers")
            future = pool.submit(namespace.replace_table, "numbers", spark.range(size))
            while not future.done():
                assert namespace.can_read("numbers")
            assert (previous_df.count(), namespace.read("numbers").count()) == (
                size - 1,
                size,
            )


def test_apply_is_atomic_and_rewrites_only_affected_partitions(facts, rows):
    facts.replace(rows(a=1, b=2, c=2, d=3, e=None))
    files = set(facts.read().inputFiles())
    changes = compute_changes(rows(b=2, d=3), rows(b=4, f=4))
    with stopped_at_change_of("facts"):
        facts.apply(changes)
    assert set(facts.read().inputFiles()) == files
    assert facts.apply(changes)
    assert_same_rows(facts.read().collect(), rows(a=1, b=4, c=2, e=None, f=4).collect())
    assert get_partition_months(files.intersection(facts.read().inputFiles())) == {
        "0",
        "202401",
    }

    version = facts.namespace.version("facts")
    assert not facts.apply(compute_changes(rows(a=1), rows(a=1)))
    assert facts.namespace.version("facts") == version


def test_backing_table_count_stays_bounded_after_many_changes(facts, rows):
    months = {f"k{month}": month for month in range(1, 8)}
    facts.replace(rows(k1=1, k2=2))
    for key in list(months)[2:]:
        facts.apply(with_sign(rows(**{key: months[key]})))
    assert_same_rows(facts.read().collect(), rows(**months).collect())
    months_by_table = facts.namespace.version("facts").months
    assert len(months_by_table) == 4 and [202401, 202402] in months_by_table.values()


def test_apply_migrates_manually_created_table(facts, rows):
    rows(a=1, b=2).write.saveAsTable(facts.namespace.qualified("facts"))
    assert facts.apply(with_sign(facts.lacking(rows(b=2, c=2))))
    assert_same_rows(facts.read().collect(), rows(a=1, b=2, c=2).collect())


def test_repayment_rollup_avoids_shuffle_and_date_filter_prunes_partitions(
    spark, namespace, small_sample, capsys
):
    inputs = LendingTables.in_folder(spark, small_sample)
    stored = LendingTables.in_namespace(namespace)
    star_schema.load_tables(
        inputs.between(last=date(2025, 3, 15)), namespace, (REPAYMENTS,)
    )
    ledger = star_schema.fact_table(namespace, REPAYMENTS)
    assert ledger.apply(with_sign(ledger.lacking(inputs.repayments())))
    rollup_df = loans.repayment_rollup(spark, stored)
    assert "Exchange" not in get_query_plan(rollup_df, capsys)
    assert_matches_sql(rollup_df, small_sample, loans_sql.REPAYMENT_ROLLUP)

    date_range = date(2025, 3, 5), date(2025, 3, 31)
    march_df = stored.between(*date_range).repayments()
    assert (
        "stored_month"
        in get_query_plan(march_df, capsys).partition("PartitionFilters")[2]
    )
    assert get_partition_months(march_df.inputFiles()) == {"202503"}
    assert_same_rows(
        march_df.collect(), inputs.between(*date_range).repayments().collect()
    )


def test_skewed_key_is_distributed_across_buckets(spark, namespace):
    def make_postings(*id_range):
        loan_expr = "IF(id % 2 = 0, 0, id % 200)"
        day_expr = "make_date(2024, id div 900 + 1, 1)"
        return spark.range(*id_range).selectExpr(
            "id", f"{loan_expr} AS loan", f"{day_expr} AS day"
        )

    table = BucketedTable(
        namespace, "ledger", ("id",), "day", owner="loan", rows_per_bucket=150
    )
    table.replace(make_postings(1000).union(make_postings(10)))
    assert table.read().columns == ["id", "loan", "day"]
    bucket_expr = "regexp_extract(input_file_name(), '_([0-9]+)[.]c') AS bucket"
    sizes = collect_by_key(
        table.read().selectExpr(bucket_expr).groupBy("bucket").count(), "count"
    )
    assert len(sizes) == 7 and max(sizes.values()) < 250
    table.apply(with_sign(make_postings(1000, 1100)))
    totals = (
        df.groupBy("loan").sum("id").collect()
        for df in (table.read(), make_postings(1100))
    )
    assert_same_rows(*totals)


def test_replace_preserves_directory_not_registered_in_catalog(spark, tmp_path):
    namespace = Namespace(spark, "forgetful", str(tmp_path))
    orphan_file = Path(tmp_path, "forgetful.db", "numbers", "earlier.txt")
    orphan_file.parent.mkdir(parents=True)
    orphan_file.touch()
    namespace.create()
    for size in (3, 4, 5):
        namespace.replace_table("numbers", spark.range(size))
        assert namespace.read("numbers").count() == size
    # The unregistered directory remains alongside the current and previous table versions.
    assert orphan_file.exists() and len(list(orphan_file.parents[1].iterdir())) == 3


def test_rejects_invalid_namespace_name(spark):
    with pytest.raises(ValueError, match="letters, digits and underscores"):
        Namespace(spark, "two words")
