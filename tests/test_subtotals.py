"""Test that subtotals updated incrementally from signed changes match a full recomputation."""

import math

import pytest
from pyspark.sql import functions as F

from loanatlas.functions.signed import compute_changes, with_sign, apply_changes
from loanatlas.operators import distances, reports, subtotals
from loanatlas.scratch import write_through
from tests.support import assert_same_rows, collect_by_key

BASE_SCHEMA = {
    "application_id": "string",
    "customer_id": "string",
    "province": "string",
    "decision": "string",
    "is_fraud": "boolean",
    "requested_amount": "long",
    "loan_id": "string",
    "loan_status": "string",
    "principal_amount": "long",
    "interest_rate_pa": "double",
    "outstanding_principal": "long",
    "dpd": "long",
    "repay_paid": "long",
    "repay_due": "long",
}


def make_funded_application(loan_id, customer, status="current", **overrides):
    ids = {"application_id": loan_id, "loan_id": loan_id, "customer_id": customer}
    return {**ids, "province": customer[0], "loan_status": status, **overrides}


def make_base_df(spark, *rows):
    return write_through(
        spark.createDataFrame(rows, ", ".join(map(" ".join, BASE_SCHEMA.items())))
    )


def compute_incremental_subtotals(aggregator, snapshots, customers_df=None):
    """Yield subtotals for each table snapshot, updating incrementally after the first."""
    current = write_through(aggregator.of(snapshots[0], customers_df))
    yield current
    for before, after in zip(snapshots, snapshots[1:]):
        delta_df = write_through(
            aggregator.changes(
                current, compute_changes(before, after), after, customers_df
            )
        )
        current = write_through(apply_changes(current, delta_df, aggregator.key))
        yield current


def test_borrower_is_active_while_any_loan_is_active(spark):
    current_loan = make_funded_application(
        "L1", "north 1", principal_amount=8, interest_rate_pa=0.1
    )
    delinquent_loan = make_funded_application(
        "L2", "north 1", "delinquent", outstanding_principal=5, dpd=90
    )
    nan_rate_loan = make_funded_application(
        "L3", "south 1", interest_rate_pa=math.nan, repay_paid=1, repay_due=4
    )
    repaid_loan = current_loan | {"loan_status": "paid_off"}
    snapshots = [
        make_base_df(spark, current_loan, delinquent_loan),
        make_base_df(spark, repaid_loan, delinquent_loan, nan_rate_loan),
        make_base_df(
            spark, repaid_loan, make_funded_application("L4", "south 1", "default")
        ),
        make_base_df(spark),
    ]
    overviews = [
        subtotals.portfolio_overview(subtotals_df).first()
        for subtotals_df in compute_incremental_subtotals(
            subtotals.METRIC_BASE_SUBTOTALS, snapshots
        )
    ]
    assert [row.active_borrowers for row in overviews] == [1, 2, 0, 0]
    assert [row.outstanding_principal_idr for row in overviews] == [5, 5, None, None]
    assert [str(row.avg_interest_rate_pa) for row in overviews] == [
        "0.1",
        "nan",
        "0.1",
        "None",
    ]
    for overview, snapshot in zip(overviews, snapshots):
        assert_same_rows([overview], reports.portfolio_overview(snapshot).collect())


def test_skips_table_scan_when_active_borrowers_are_unchanged(spark):
    before, after = (
        make_base_df(
            spark,
            make_funded_application("L1", "north 1", outstanding_principal=balance),
        )
        for balance in (9, 4)
    )
    aggregator = subtotals.METRIC_BASE_SUBTOTALS
    unreadable_df = after.filter(F.raise_error("loan_id").isNull())
    delta_df = aggregator.changes(
        aggregator.of(before),
        with_sign(before, -1).union(with_sign(after)),
        unreadable_df,
    )
    assert collect_by_key(
        delta_df.select("sign", "owed", "n_customers"), "owed", "n_customers"
    ) == {
        -1: (9, 1),
        1: (4, 1),
    }


def test_borrower_count_includes_unmatched_ids_and_excludes_null_ids(spark):
    customers_df = spark.createDataFrame(
        [("known", "North")], "customer_id string, province string"
    )
    loans = [
        make_funded_application("L1", "known"),
        make_funded_application("L2", "known"),
        make_funded_application("L3", "unknown"),
    ]
    null_customer_loan = make_funded_application("L4", "nobody", customer_id=None)
    snapshots = [
        make_base_df(spark, null_customer_loan),
        make_base_df(spark, *loans),
        make_base_df(spark, loans[0], null_customer_loan),
    ]
    counts = [
        collect_by_key(subtotals_df, "n", "n_customers")
        for subtotals_df in compute_incremental_subtotals(
            subtotals.OF_BORROWERS, snapshots, customers_df
        )
    ]
    assert counts == [
        {None: (1, 0)},
        {None: (1, 1), "North": (2, 1)},
        {None: (1, 0), "North": (1, 1)},
    ]


@pytest.mark.parametrize(
    "left, greatest, mean", [([2.0, 9.5], 9.5, 5.75), ([2.0], 2.0, 2.0)]
)
def test_max_distance_decreases_only_when_all_tied_rows_are_deleted(
    spark, left, greatest, mean
):
    snapshots = [
        spark.createDataFrame(
            [(km, None) for km in (*distances_km, None)],
            "home_distance_km double, is_fraud boolean",
        )
        for distances_km in ([2.0, 9.5, 9.5], left)
    ]
    *_, subtotals_df = compute_incremental_subtotals(
        subtotals.OF_DISTANCES, list(map(write_through, snapshots))
    )
    bands_df = distances.bands_of_counts(subtotals_df).drop("band_order")
    assert collect_by_key(
        bands_df, "applications", "fraud_rate", "max_distance_km", "avg_distance_km"
    ) == {
        "0-10 km": (len(left), 0, greatest, mean),
        "500+ km": (1, 0, None, None),
    }
