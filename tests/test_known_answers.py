"""Hand-calculated test cases that catch bugs a plan and its reference SQL might share."""

from datetime import date, timedelta

import pytest
from loanatlas.operators.loans import REPORTING_DATE
from loanatlas.operators.metrics import query_metrics
from loanatlas.plans import devices, grid, hotspots, loans, metrics, reports, signals
from tests.support import make_application, collect_by_key, east

PROVINCES = [
    {"province": "Home", "capital": "Town", "center_lat": 0.0, "center_lon": 100.0}
]
PRODUCTS = [{"product_id": "P1", "product_name": "Quick", "tenor_months": 6}]


def customers(count):
    home = {"province": "Home", "home_lat": 0.0, "home_lon": 100.0}
    return [{"customer_id": f"C{n}", **home} for n in range(count)]


def test_impossible_travel_requires_both_speed_and_distance(spark, source):
    rows = [
        make_application("first", minutes=0, at=east(0)),
        make_application("short", minutes=5, at=east(80)),
        make_application("impossible", minutes=20, at=east(260)),
        make_application("slow", minutes=80, at=east(60)),
        make_application("tied", minutes=80, at=east(2060)),
    ]
    travel_df = signals.travel_velocity(spark, source(fact_loan_application=rows))
    assert collect_by_key(
        travel_df, "travel_km_from_prev", "implied_speed_kmh", "impossible_travel_flag"
    ) == {
        "first": (None, None, False),
        "short": (80, 960, False),
        "impossible": (180, 720, True),
        "slow": (200, 200, False),
        "tied": (2000, None, False),
    }


def test_excluded_rows_still_contribute_to_signals_of_other_rows(spark, source):
    rows = [
        make_application("no device", minutes=0, at=east(500), device=None),
        make_application("kept", minutes=10),
        *(make_application(f"stranger {n}", customer=f"X{n}") for n in range(4)),
    ]
    folder = source(
        fact_loan_application=rows, dim_customer=customers(2), dim_province=PROVINCES
    )
    signals_df = signals.fraud_signals(spark, folder)
    assert collect_by_key(signals_df, "impossible_travel_flag", "device_ring_flag") == {
        "kept": (True, True)
    }


def test_customer_threshold_is_five_for_rings_and_six_for_shared_devices(spark, source):
    rows = [
        make_application(f"{size}-{n}", customer=f"C{n}", device=f"D{size}")
        for size in (4, 5, 6)
        for n in range(size)
    ]
    same_customer_rows = [
        make_application(f"again {n}", device="own") for n in range(6)
    ]
    folder = source(fact_loan_application=rows + same_customer_rows)
    flagged_df = signals.device_ring_flags(spark, folder).filter("device_ring_flag")
    assert {row.device_id for row in flagged_df.collect()} == {"D5", "D6"}
    assert collect_by_key(devices.shared_devices(spark, folder), "customer_count") == {
        "D6": 6
    }


def test_bands_use_rounded_distance_and_mismatch_flag_uses_exact_distance(
    spark, source
):
    rows = [
        make_application(str(km), at=east(km))
        for km in (9.99, 10, 149.996, 150.004, 500)
    ]
    null_location_row = make_application("nowhere", at=(None, None))
    folder = source(
        fact_loan_application=[*rows, null_location_row], dim_customer=customers(2)
    )
    bands = hotspots.distance_bands(spark, folder).collect()
    assert [(b.band_order, b.applications) for b in bands] == [
        (1, 1),
        (2, 1),
        (4, 2),
        (5, 2),
    ]
    mismatch_df = signals.home_distance(spark, folder).filter("location_mismatch_flag")
    assert collect_by_key(mismatch_df, "home_distance_km") == {
        "150.004": 150,
        "500": 500,
    }


def test_hotspot_rates_are_rounded_twice_and_kring_rates_once(spark, source):
    rows = [
        make_application(f"A{n}", at=(-4.5, 110.25), is_fraud=n < 5) for n in range(11)
    ]
    folder = source(
        fact_loan_application=rows, dim_customer=customers(2), dim_province=PROVINCES
    )
    assert collect_by_key(hotspots.fraud_hotspots(spark, folder), "fraud_rate") == {
        "7:3975:1674": 0.4546
    }
    assert collect_by_key(
        hotspots.kring_hotspots(spark, folder), "latlong", "kring_fraud_rate"
    ) == {"7:3975:1674": ("-4.510517,110.244611", 0.4545)}


def test_cell_center_is_indexed_to_its_own_cell(spark, source, small_sample):
    centers = grid.cell_centers(spark, small_sample).collect()
    rows = [make_application(c.hex_cell, at=(c.latitude, c.longitude)) for c in centers]
    indexed = grid.index_cells(spark, source(fact_loan_application=rows)).collect()
    assert indexed and all(
        row.application_id in (row.hex_res7, row.hex_res9) for row in indexed
    )


@pytest.fixture
def loan_book(source):
    """Four equal loans at days-past-due boundaries; the first paid two of three installments."""
    dpd_values = (30, 31, 90, 91)
    terms = {
        "principal_amount": 1000,
        "outstanding_principal": 500,
        "status": "delinquent",
    }
    installment = {"loan_id": "L30", "installment_amount": 100}
    return source(
        dim_customer=customers(2),
        dim_product=PRODUCTS,
        dim_province=PROVINCES,
        fact_loan_application=[make_application(f"A{dpd}") for dpd in dpd_values],
        fact_loan=[
            {"loan_id": f"L{dpd}", "application_id": f"A{dpd}", "dpd": dpd, **terms}
            for dpd in dpd_values
        ],
        fact_repayment=[
            {"repayment_id": f"R{n}", "amount_paid": paid, **installment}
            for n, paid in enumerate((100, 100, 0))
        ],
    )


def test_dpd_boundaries_and_collection_rate(spark, loan_book):
    overview = reports.report_portfolio_overview(spark, loan_book).first()
    assert (overview.par30, overview.par90, overview.npl_ratio) == (0.75, 0.5, 0.5)
    assert (overview.total_disbursed_idr, overview.collection_rate) == (4000, 0.6667)
    assert metrics.kpi_snapshot(spark, loan_book).first().npl_pct == 25


def test_query_metrics_applies_requested_measures_dimensions_and_filter(
    spark, loan_book
):
    base_df = metrics.metric_base(spark, loan_book)
    result_df = query_metrics(
        base_df,
        ["province", "loan_status"],
        ["total_disbursed"],
        "dpd > 30",
        {"worst": "max(dpd)"},
    )
    assert result_df.collect() == [("Home", "delinquent", 3000, 91)]
    with pytest.raises(ValueError, match="Unknown measure profit"):
        query_metrics(base_df, measures=["profit"])


def test_installments_are_due_every_thirty_days_up_to_tenor(spark, source):
    terms = {
        "principal_amount": 10_000_000,
        "tenor_months": 6,
        "interest_rate_pa": 0.36,
    }
    loan_rows = [
        {
            "loan_id": str(age),
            "disbursement_date": REPORTING_DATE - timedelta(days=age),
            **terms,
        }
        for age in (29, 30, 400)
    ]
    schedule_df = loans.installment_schedule(spark, source(fact_loan=loan_rows))
    assert collect_by_key(schedule_df.groupBy("loan_id").count(), "count") == {
        "30": 1,
        "400": 6,
    }
    assert {tuple(row[3:]) for row in schedule_df.collect()} == {
        (1_966_667, 1_666_667, 300_000)
    }


@pytest.mark.parametrize(
    "plan, column",
    [
        (hotspots.fraud_hotspots, "num_fraud"),
        (hotspots.kring_hotspots, "kring_fraud"),
        (devices.device_ring_clusters, "num_customers"),
        (grid.cell_profile, "fraud_rate"),
        (reports.province_choropleth, "fraud_rate"),
        (reports.report_impossible_travel, "implied_speed_kmh"),
    ],
)
def test_rankings_are_sorted_descending(spark, sample, plan, column):
    values = [row[column] for row in plan(spark, sample).collect()]
    assert len(set(values)) > 1 and values == sorted(values, reverse=True)
