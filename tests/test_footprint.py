"""What a task holds and what a job shuffles stay small. All rows here are made up for the tests."""

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from loanatlas import LendingTables
from loanatlas.functions.signed import compute_changes
from loanatlas.jobs.definitions import SIGNALS, VIEWS
from loanatlas.operators import sequences, signals, skew
from loanatlas.plans import (
    devices_sql,
    loans,
    loans_sql,
    signals_sql,
    warehouse,
    warehouse_sql,
)
from loanatlas.scratch import write_through
from loanatlas.sources import lookups, monthly
from loanatlas.sources.monthly import BucketedTable, MonthlyTable
from loanatlas.sources.schemas import APPLICATIONS
from tests.support import (
    make_application,
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    east,
    settings,
)

ROWS = 6000


@pytest.fixture
def shuffled(spark):
    """Return a function that runs a job and counts its shuffle write records.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    sc = spark.sparkContext

    def count_shuffle_records(job):
        tag, jvm_sc = uuid.uuid4().hex, sc._jsc.sc()
        sc.addJobTag(tag)
        try:
            with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
                job()
        finally:
            sc.removeJobTag(tag)
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(
            sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
        )
        stages = {stage for job in jobs for stage in job.stageIds}
        # In a long session Spark evicts skipped stages first, and those wrote no shuffle records.
        retained_stages = filter(sc.statusTracker().getStageInfo, stages)
        return sum(
            jvm_sc.statusStore().lastStageAttempt(n).shuffleWriteRecords()
            for n in retained_stages
        )

    return count_shuffle_records


def numbered(n):
    return make_application(
        f"A{n}", f"C{n % 300}", n * 20, east(n % 97 * 9), f"D{n % 20}"
    )


@pytest.mark.parametrize("months", [1, 12])
def test_skewed_bucket_write_is_split_across_tasks(
    spark, namespace, monkeypatch, months
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200, raising=False)
    postings_df = spark.range(4000).selectExpr(
        "id",
        "IF(id % 5 < 2, 0, id) AS loan",
        f"make_date(2024, id % {months} + 1, 1) AS day",
    )
    table = BucketedTable(namespace, "ledger", ("id",), "day", owner="loan")
    table.replace(postings_df.union(postings_df.filter("id % 7 = 0")))
    task_id = F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1).alias("task")
    rows_per_task = collect_by_key(
        table.read().select(task_id).groupBy("task").count(), "count"
    )
    assert max(rows_per_task.values()) <= 500
    assert_same_rows(table.read().collect(), postings_df.collect())


def test_update_across_all_months_shuffles_only_changed_rows(
    spark, namespace, shuffled, monkeypatch
):
    monkeypatch.setattr(monthly, "_FILE_BYTES", 1000, raising=False)
    df = spark.range(30_000).selectExpr(
        "string(id) AS key", "make_date(2024, id % 3 + 1, 1) AS day", "id AS amount"
    )
    table = MonthlyTable(namespace, "facts", ("key",), "day")
    table.replace(df)

    def apply_updates():
        old_df = table.matching(df.filter("amount % 100 = 1").select("key"))
        table.apply(
            compute_changes(old_df, old_df.withColumn("amount", -F.col("amount")))
        )

    assert 300 <= shuffled(apply_updates) < 10_000
    expected_df = df.withColumn(
        "amount", F.expr("IF(amount % 100 = 1, -amount, amount)")
    )
    assert_same_rows(table.read().collect(), expected_df.collect())


@pytest.mark.parametrize("every", [2, 100])
def test_prefilter_loses_no_rows_and_matches_all_keys_including_null(spark, every):
    df = spark.range(1000).selectExpr("id", "string(nullif(id, 0)) AS key")
    prefilter = lookups.KeyPrefilter(df.filter(f"id % {every} = 0").select("key"))
    matched = prefilter.passing(df).collect()
    unmatched = prefilter.stopped(df).collect()
    assert sorted(row.id for row in matched) == list(range(0, 1000, every))
    assert_same_rows(matched + unmatched, df.collect())


def test_signals_are_exact_despite_prefilter_false_positives(
    spark, namespace, awkward_sample, monkeypatch
):
    monkeypatch.setattr(monthly, "_FILE_BYTES", 1000)
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(lookups, "_SIEVE_WORDS", 2)
    changes_df = warehouse.refresh_signals(spark, awkward_sample, namespace.name)
    assert_matches_sql(changes_df, awkward_sample, warehouse_sql.REFRESH_SIGNALS)
    tables = LendingTables.in_namespace(namespace)
    recomputed_df = signals.fraud_signals(
        tables.applications(), tables.customers(), tables.provinces()
    )
    assert_same_rows(namespace.read(SIGNALS).collect(), recomputed_df.collect())


def test_signals_without_skew_use_two_shuffles(spark, source, shuffled, monkeypatch):
    monkeypatch.setattr(sequences, "_BYTES_PER_ROW", 0)
    customers = [{"customer_id": f"C{n}"} for n in range(300)]
    folder = source(
        fact_loan_application=map(numbered, range(ROWS)), dim_customer=customers
    )
    tables = LendingTables.in_folder(spark, folder)
    signals_df = signals.fraud_signals(
        tables.read(APPLICATIONS), tables.customers(), tables.provinces()
    )
    assert 2 * ROWS <= shuffled(signals_df.collect) < 2.5 * ROWS
    assert_matches_sql(signals_df, folder, signals_sql.FRAUD_SIGNALS)


def test_isolating_hot_customer_keys_preserves_signals(
    spark, awkward_sample, monkeypatch
):
    tables = LendingTables.in_folder(spark, awkward_sample)
    df = tables.applications()
    counts = collect_by_key(
        df.dropna(subset="customer_id").groupBy("customer_id").count(), "count"
    )
    monkeypatch.setattr(sequences, "ROWS_PER_RUN", max(counts.values()) // 2)
    assert not any(
        split_df.isEmpty() for split_df in sequences.split_histories(df, "customer_id")
    )
    signals_df = signals.fraud_signals(df, tables.customers(), tables.provinces())
    assert_matches_sql(signals_df, awkward_sample, signals_sql.FRAUD_SIGNALS)


def test_devices_below_ring_threshold_are_not_shuffled(spark, source, shuffled):
    rows = [
        make_application(f"A{n}", f"C{n}", device=f"D{max(n, 4)}") for n in range(1000)
    ]
    folder = source(fact_loan_application=rows, dim_customer=rows)
    tables = LendingTables.in_folder(spark, folder)
    signals_df = signals.fraud_signals(
        tables.applications(), tables.customers(), tables.provinces()
    )
    view = VIEWS["vw_geo_device_ring_clusters"]
    rings_df = view.build(write_through(signals_df), signals.DEFAULT_RULES)
    assert 5 <= shuffled(rings_df.collect) < 50
    assert_matches_sql(rings_df, folder, devices_sql.DEVICE_RING_CLUSTERS)


def test_reconcile_schedule_bounds_partition_size_for_large_ledger(
    spark, source, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100, raising=False)
    postings = [
        {"repayment_id": f"R{n}", "loan_id": f"L{n}", "due_date": date(2024, 1, 1)}
        for n in range(3000)
    ]
    folder = source(fact_repayment=postings + postings[:50])
    issues_df = loans.reconcile_schedule(spark, folder)
    assert (
        max(
            collect_by_key(
                issues_df.groupBy(F.spark_partition_id()).count(), "count"
            ).values()
        )
        < 200
    )
    assert_matches_sql(issues_df, folder, loans_sql.RECONCILE_SCHEDULE)
