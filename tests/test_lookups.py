"""Check that key lookups scan few pages and feeds rewrite only affected version log partitions."""

from datetime import date, datetime

import pytest

from loanatlas import LendingTables
from loanatlas.jobs import corrections, star_schema
from loanatlas.sources import lookups
from loanatlas.sources.monthly import MonthlyTable
from loanatlas.sources.schemas import LOANS
from tests.support import assert_same_rows, collect_by_key

ROWS_PER_MONTH, ROWS_PER_PAGE = 100_000, 20_000


def count_scanned_rows(df):
    """Return the number of rows read by the single file scan of an already collected DataFrame."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("most", [0, 10])
@pytest.mark.parametrize("wanted", [[], [None], ["a", "a", "it's", "", None, "absent"]])
def test_in_list_and_join_lookups_return_same_rows(spark, monkeypatch, most, wanted):
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", most)
    rows = list(enumerate(["a", "a", "A", "it's", "", None, "b"]))
    keys_df = spark.createDataFrame([(key,) for key in wanted], "key string").coalesce(
        1
    )
    matched_df = spark.createDataFrame(rows, "n int, key string").transform(
        lookups.filter_by_keys(keys_df)
    )
    assert_same_rows(
        matched_df.collect(), [row for row in rows if row[1] in set(wanted) - {None}]
    )


def test_key_lookup_scans_one_page_and_date_filter_scans_one_month(spark, namespace):
    table = MonthlyTable(namespace, "facts", ("key",), "day")
    table.replace(
        spark.range(3 * ROWS_PER_MONTH).selectExpr(
            "reverse(lpad(id, 6, '0')) AS key",
            "make_date(2024, 1 + int(id % 3), 9) AS day",
        )
    )
    matched_df = table.matching(spark.sql("SELECT '400000' AS key"))
    assert matched_df.collect() == [("400000", date(2024, 2, 9))]
    assert count_scanned_rows(matched_df) <= ROWS_PER_PAGE

    march_df = table.read().filter(
        "day BETWEEN '2024-03-01' AND '2024-03-31' AND key LIKE '%0000'"
    )
    assert (
        len(march_df.collect()) == 33 and count_scanned_rows(march_df) <= ROWS_PER_MONTH
    )


def test_feed_rewrites_only_affected_version_log_partitions(spark, namespace, source):
    def apply_updates(*updates):
        rows = [
            {
                "update_id": dpd,
                "loan_id": key,
                "effective_ts": datetime(2025, month, 1),
                "dpd": dpd,
            }
            for key, month, dpd in updates
        ]
        updates_df = LendingTables.in_folder(
            spark, source(loan_updates=rows)
        ).loan_updates()
        corrections.apply_feeds(namespace, loan_updates=updates_df)

    loans = [{"loan_id": loan_id, "application_id": loan_id} for loan_id in "abc"]
    inputs = LendingTables.in_folder(spark, source(fact_loan=loans))
    star_schema.load_tables(inputs, namespace, (LOANS,))
    initial_tables = namespace.names()
    version_log = star_schema.version_table(namespace, LOANS)
    apply_updates(("a", 2, 10), ("b", 3, 20))
    february_files = {
        path for path in version_log.read().inputFiles() if "=202502" in path
    }
    apply_updates(("a", 1, 30), ("b", 4, 40), ("c", 4, 50))
    assert february_files and february_files < set(version_log.read().inputFiles())
    latest_dpd = {"a": 10, "b": 40, "c": 50}
    assert (
        collect_by_key(version_log.read(), "dpd")
        == collect_by_key(namespace.read(LOANS), "dpd")
        == latest_dpd
    )

    star_schema.load_tables(inputs, namespace, (LOANS,))
    assert namespace.names() == initial_tables
