"""Larger tables take more tasks, not larger ones. All rows here are made up for the tests."""

import uuid
from contextlib import ExitStack

import pytest

from loanatlas import LendingTables
from loanatlas.jobs import corrections, sizing, star_schema
from loanatlas.jobs.definitions import METRIC_BASE
from loanatlas.operators import skew
from loanatlas.sources import monthly
from loanatlas.sources.schemas import APPLICATIONS
from tests.support import make_application, assert_same_rows, east, settings

ROWS = 3000
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def outgrown(spark, monkeypatch):
    """Default to a single partition and lower the size limits so `ROWS` rows count as large."""
    monkeypatch.setattr(sizing, "BYTES_PER_PARTITION", 20_000)
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 20_000)
    monkeypatch.setattr(monthly, "_FILE_BYTES", 1000)
    conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, conf):
        yield


def max_shuffle_records_per_task(spark, run_job):
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        run_job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stages = filter(
        None, map(tracker.getStageInfo, {n for job in jobs for n in job.stageIds})
    )
    task_lists = (
        jvm_sc.statusStore().taskList(s.stageId, s.currentAttemptId, s.numTasks)
        for s in stages
    )
    tasks = (
        task_list.apply(n) for task_list in task_lists for n in range(task_list.size())
    )
    task_metrics = (
        task.taskMetrics().get() for task in tasks if task.status() == "SUCCESS"
    )
    return max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)


def max_rows_written_per_task(df):
    task_expr = "regexp_extract(input_file_name(), 'part-([0-9]+)', 1) AS task"
    return max(
        row["count"]
        for row in df.selectExpr(task_expr).groupBy("task").count().collect()
    )


def make_year_of_applications():
    return [
        make_application(f"A{n}", f"C{n % 300}", n * 170, east(n), f"D{n}")
        for n in range(ROWS)
    ]


def borrowers():
    return [{"customer_id": f"C{n}"} for n in range(300)]


def test_conf_is_restored_after_overlapping_jobs_and_failure(spark, namespace):
    large_df = spark.range(10**9)
    with settings(spark, {MAX_PARTITION_BYTES_SETTING: "1m"}):
        original_conf = spark.conf.getAll
        with pytest.raises(RuntimeError, match="on purpose"), ExitStack() as first_job:
            first_job.enter_context(
                sizing.tune_for_tables(namespace, ["absent"], large_df)
            )
            with sizing.tune_for_tables(namespace, [], large_df, large_df):
                tuned_conf = spark.conf.getAll
                first_job.close()
                assert (
                    spark.conf.getAll == tuned_conf != original_conf
                    and tuned_conf[MAX_PARTITION_BYTES_SETTING] == "1m"
                )
                raise RuntimeError("stopped on purpose")
        assert spark.conf.getAll == original_conf


def test_inputs_of_small_or_unknown_size_leave_conf_unchanged(spark, namespace):
    original_conf = spark.conf.getAll
    unknown_size_df = spark.createDataFrame([(1, 2)], "a int, b int")
    with sizing.tune_for_tables(
        namespace, [], spark.range(1000), unknown_size_df.select("a")
    ):
        assert spark.conf.getAll == original_conf


def test_correction_rewrite_is_distributed_across_tasks(
    spark, namespace, source, outgrown
):
    rows = make_year_of_applications()
    updates = [
        row
        | dict(
            update_id=n, received_ts=row["event_ts"], is_deleted=False, is_fraud=True
        )
        for n, row in enumerate(rows[::100])
    ]
    folder = source(fact_loan_application=rows, application_updates=updates)
    inputs = LendingTables.in_folder(spark, folder)
    star_schema.load_missing_tables(inputs, namespace, [APPLICATIONS])
    corrections.apply_feeds(namespace, inputs.application_updates())
    stored_df = namespace.read(APPLICATIONS)
    assert max_rows_written_per_task(stored_df) < ROWS / 4
    expected = [(f"A{n}", n % 100 == 0) for n in range(ROWS)]
    assert_same_rows(stored_df.select("application_id", "is_fraud").collect(), expected)


def test_load_balances_tasks_when_months_are_near_task_row_limit(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2000)
    df = spark.range(36_000).selectExpr(
        "id", "add_months(DATE '2024-01-01', id % 20) AS day"
    )
    table = monthly.MonthlyTable(namespace, "facts", ("id",), "day")
    with settings(
        spark, {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "2000"}
    ):
        table.load(df.union(df.filter("id < 50")))
    assert max_rows_written_per_task(table.read()) < 2400
    assert_same_rows(table.read().collect(), df.collect())
