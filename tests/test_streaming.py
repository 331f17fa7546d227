"""Test that streaming tables match batch results in any arrival order and recover from crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from loanatlas.plans import streams_sql
from loanatlas.sources import files
from loanatlas.sources.schemas import (
    APPLICATIONS,
    CUSTOMERS,
    LOAN_UPDATES,
    LOANS,
    REPAYMENTS,
)
from loanatlas.streaming import fraud, portfolio
from loanatlas.streaming.batch_table import BATCHES_PER_COMPACTION, BatchTable
from loanatlas.streaming.live_table import BatchScope, with_hash_slot
from tests import awkward
from tests.support import (
    make_application,
    assert_matches_sql,
    collect_by_key,
    deliver,
    east,
    settings,
)

JOBS = {
    fraud.EnrichedApplications: (
        streams_sql.STREAM_ENRICH_APPLICATIONS,
        [APPLICATIONS],
    ),
    fraud.TravelAlerts: (streams_sql.STREAM_IMPOSSIBLE_TRAVEL, [APPLICATIONS]),
    fraud.DeviceRings: (streams_sql.STREAM_DEVICE_RINGS, [APPLICATIONS]),
    fraud.HotspotAlerts: (streams_sql.STREAM_HOTSPOT_ALERTS, [APPLICATIONS]),
    fraud.ApplicationBursts: (streams_sql.STREAM_APPLICATION_BURSTS, [APPLICATIONS]),
    portfolio.FundingMatches: (streams_sql.STREAM_FUNDING_MATCH, [APPLICATIONS, LOANS]),
    portfolio.LoanBook: (streams_sql.STREAM_LOAN_BOOK, [LOAN_UPDATES]),
    portfolio.Collections: (streams_sql.STREAM_COLLECTIONS, [REPAYMENTS]),
}


@pytest.mark.parametrize("job", JOBS)
def test_stream_matches_batch_despite_late_rows_duplicates_and_crash(
    spark, tmp_path_factory, job
):
    query, streamed_tables = JOBS[job]
    source_dir, state_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("source", "state")
    )
    tables = awkward.tables(seed=2)
    for name, rows in tables.items():
        deliver(source_dir, name, rows[:-100] if name in streamed_tables else rows)
    assert_matches_sql(job(spark, source_dir, state_dir).catch_up(), source_dir, query)

    class FailingJob(job):
        def apply(self, df, batch):
            super().apply(df, batch)
            raise RuntimeError("stopped before the batch was committed")

    for name in streamed_tables:
        deliver(source_dir, name, tables[name][-100:-2])
    with pytest.raises(StreamingQueryException, match="stopped before"):
        FailingJob(spark, source_dir, state_dir).catch_up()
    for name in streamed_tables:
        deliver(source_dir, name, tables[name][-2:])
    assert_matches_sql(job(spark, source_dir, state_dir).catch_up(), source_dir, query)


def test_late_application_retracts_invalidated_alert(spark, source, tmp_path):
    rows = [
        make_application("A", minutes=0),
        make_application("C", minutes=20, at=east(160)),
    ]
    folder = source(fact_loan_application=rows)
    alerts = fraud.TravelAlerts(spark, folder, str(tmp_path))
    assert collect_by_key(alerts.catch_up(), "prev_application_id") == {"C": "A"}
    deliver(folder, APPLICATIONS, [make_application("B", minutes=10, at=east(80))])
    assert alerts.catch_up().isEmpty()


def test_late_application_merges_bursts_across_midnight(spark, source, tmp_path):
    rows = [
        make_application(f"A{minute}", minutes=minute) for minute in (-40, -30, 30, 40)
    ]
    folder = source(fact_loan_application=rows)
    bursts = fraud.ApplicationBursts(spark, folder, str(tmp_path))
    assert [row.applications for row in bursts.catch_up().collect()] == [2, 2]
    deliver(folder, APPLICATIONS, [make_application("between", minutes=0)])
    assert [row.applications for row in bursts.catch_up().collect()] == [5]


def test_duplicate_only_batch_preserves_alerts(spark, source, tmp_path):
    rows = [make_application(f"A{n}", minutes=n, is_fraud=True) for n in range(3)]
    folder = source(fact_loan_application=rows)
    deliver(folder, APPLICATIONS, rows)
    alerts = fraud.HotspotAlerts(
        spark, folder, str(tmp_path), files_per_batch=1
    ).catch_up()
    assert [row.fraud_applications for row in alerts.collect()] == [3, 3, 3, 3]


def test_compaction_preserves_latest_rows_and_deletes(spark, tmp_path, monkeypatch):
    def make_df(key, value):
        return spark.sql(f"SELECT {key} AS key, {value} AS value")

    table = BatchTable(spark, str(tmp_path), make_df(0, 0).schema, ["key"])
    table.write(0, make_df(7, 0))
    table.write(1, make_df(8, 1))
    table.write(2, make_df(9, 2), replacing=make_df(7, 0))
    for batch_id in range(3, BATCHES_PER_COMPACTION + 1):
        table.write(batch_id, make_df(9, batch_id))
    assert collect_by_key(table.read(), "value") == {8: 1, 9: BATCHES_PER_COMPACTION}
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert collect_by_key(table.read(before=2), "value") == {7: 0, 8: 1}

    recorded_folders = []
    list_folders = files.finished_folders

    def list_and_record_folders(*args):
        recorded_folders.extend(folders := list_folders(*args))
        return folders

    monkeypatch.setattr(files, "finished_folders", list_and_record_folders)
    table.read()
    assert len(recorded_folders) == 2


@pytest.mark.parametrize("order", ["day", "slot"])
def test_small_batch_skips_unrelated_history(spark, tmp_path, order):
    dated_df = spark.range(400_000, numPartitions=1).selectExpr(
        "id", "date_from_unix_date(int(id % 1000)) AS day"
    )
    df = with_hash_slot(dated_df, "id")
    history_df = BatchTable(spark, str(tmp_path), df.schema, order=[order]).write(0, df)
    scope = BatchScope(df.filter("id IN (1, 998)"), batch=1)
    pruned_df = (
        scope.slots(history_df) if order == "slot" else scope.days(history_df, "day")
    )
    assert {1, 998} <= {row.id for row in pruned_df.collect()}
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 50_000


@pytest.mark.parametrize(
    "job, table, key",
    [
        (portfolio.Collections, LOANS, "loan_id"),
        (fraud.EnrichedApplications, CUSTOMERS, "customer_id"),
    ],
)
def test_static_table_lookup_prunes_scan_and_sees_appended_rows(
    spark, source, tmp_path, job, table, key
):
    folder = source()
    static_df = spark.range(400_000).selectExpr(f"string(id) AS {key}")
    static_df.write.mode("append").parquet(f"{folder}/{table}.parquet")
    live_table = job(spark, folder, str(tmp_path))
    batch_df = spark.createDataFrame(
        [("7",), ("7",), ("new",), (None,)], f"{key} string"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = live_table.referenced(batch_df, 1, table, key)
        assert matched_df.collect() == [("7",)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 80_000
    assert (
        live_table.referenced(batch_df, 2, table, key).count()
        == len(list(tmp_path.iterdir()))
        == 1
    )
    deliver(folder, table, [{key: "new"}])
    assert sorted(live_table.referenced(batch_df, 3, table, key).collect()) == [
        ("7",),
        ("new",),
    ]
