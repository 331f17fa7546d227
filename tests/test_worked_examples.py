"""Check ledger, geospatial, audit and history results against hand-calculated values."""

from datetime import date, datetime, timedelta

import pytest

from loanatlas import LendingTables
from loanatlas.plans import grid, loans, metrics, reports, signals, warehouse
from loanatlas.sources.schemas import REPAYMENTS
from tests.support import (
    START,
    make_application,
    assert_same_rows,
    collect_by_key,
    east,
)
from tests.test_known_answers import PRODUCTS, PROVINCES, customers

JANUARY = date(2024, 1, 1)


def loan(loan_id, disbursement_date=JANUARY, **overrides):
    defaults = {"application_id": loan_id, "customer_id": "C0", "product_id": "P1"}
    return {
        "loan_id": loan_id,
        "disbursement_date": disbursement_date,
        **defaults,
        **overrides,
    }


def make_repayment(
    repayment_id, loan_id, due_date, amount_due, amount_paid=None, status=None
):
    payment = {
        "installment_amount": amount_due,
        "amount_paid": amount_paid,
        "status": status,
    }
    return {
        "repayment_id": repayment_id,
        "loan_id": loan_id,
        "due_date": due_date,
        **payment,
    }


def test_vintage_curves_accumulate_amounts_and_count_delinquent_loan_once(
    spark, source
):
    repayments = [
        *[make_repayment("1", "A", date(2024, 2, 1), 100, 100, "on_time")] * 2,
        make_repayment("2", "B", date(2024, 2, 29), 300, None, "missed"),
        make_repayment("3", "B", date(2024, 4, 1), 100, 50, "missed"),
        make_repayment("4", "A", date(2023, 12, 31), 900, 0, "missed"),
        make_repayment("5", "unknown", date(2024, 2, 1), 900, 0, "missed"),
    ]
    loan_rows = [
        loan("A", date(2024, 1, 31)),
        loan("B"),
        loan("C"),
        loan("D"),
        loan("E", None),
    ]
    curves_df = loans.vintage_curves(
        spark, source(fact_loan=loan_rows, fact_repayment=repayments)
    )
    expected = [
        (JANUARY, 1, 4, 400, 100, 0.25, 1, 0.25),
        (JANUARY, 3, 4, 500, 150, 0.3, 1, 0.25),
    ]
    assert_same_rows(curves_df.collect(), expected)


def test_reconcile_schedule_classifies_each_discrepancy_type(spark, source):
    def due_in(days):
        return JANUARY + timedelta(days)

    loan_rows = [
        loan("A", principal_amount=50_000, tenor_months=5, interest_rate_pa=0.0)
    ]
    amounts = [
        (30, 11_000),
        (60, 11_001),
        (90, 5000),
        (90, 5000),
        (121, 10_000),
        (150, None),
    ]
    repayments = [
        make_repayment(str(n), "A", due_in(days), amount)
        for n, (days, amount) in enumerate(amounts)
    ]
    issues_df = loans.reconcile_schedule(
        spark, source(fact_loan=loan_rows, fact_repayment=repayments * 2)
    )
    expected = [
        ("A", due_in(60), "wrong_amount", 10_000, 1, 11_001),
        ("A", due_in(90), "multiple_postings", 10_000, 2, 10_000),
        ("A", due_in(120), "not_posted", 10_000, 0, None),
        ("A", due_in(121), "unscheduled", None, 1, 10_000),
        ("A", due_in(150), "wrong_amount", 10_000, 1, None),
    ]
    assert_same_rows(issues_df.collect(), expected)


def test_precision_and_recall_by_distance(spark, source):
    cases = [
        (east(1.5), False),
        (east(20.2), True),
        (east(20.9), False),
        (east(300), True),
    ]
    cases += [((None, None), True), (east(500), None)]
    rows = [
        make_application(f"A{n}", at=coords, is_fraud=label)
        for n, (coords, label) in enumerate(cases)
    ]
    folder = source(fact_loan_application=rows, dim_customer=customers(2))
    curve_df = signals.signal_threshold_curves(spark, folder).filter(
        "signal = 'home_distance_km'"
    )
    expected = [
        (1, 4, 2, 1 / 2, 2 / 3),
        (20, 3, 2, 2 / 3, 2 / 3),
        (300, 1, 1, 1.0, 1 / 3),
    ]
    assert_same_rows(curve_df.drop("signal").collect(), expected)


@pytest.fixture
def small_book(source):
    return source(
        fact_loan_application=[make_application(app_id, "C0") for app_id in "ABC"],
        fact_loan=[
            loan("A", status="current", outstanding_principal=300, dpd=0),
            loan(
                "B",
                date(2024, 2, 9),
                status="delinquent",
                outstanding_principal=100,
                dpd=31,
            ),
        ],
        dim_customer=customers(1),
        dim_product=PRODUCTS,
        dim_province=PROVINCES,
    )


def test_cube_recomputes_borrowers_and_ratios_at_every_grain(spark, small_book):
    cube = metrics.metrics_cube(spark, small_book).collect()
    assert len(cube) == 8 * 3 + 8
    assert {
        (r.grain, r.disbursement_month, r.active_borrowers, r.par30) for r in cube
    } >= {
        ("credit_score_band", None, 1, 0.25),
        ("disbursement_month", JANUARY, 1, 0.0),
        ("disbursement_month", date(2024, 2, 1), 1, 1.0),
        ("disbursement_month", None, 0, None),
    }


def test_choropleth_does_not_read_repayments(spark, small_book):
    read = LendingTables.in_folder(spark, small_book).read
    tables = LendingTables(
        lambda name: pytest.fail() if name == REPAYMENTS else read(name)
    )
    choropleth_df = reports.province_choropleth(spark, tables)
    assert collect_by_key(
        choropleth_df, "applications", "outstanding_principal_idr"
    ) == {"Home": (3, 400)}


def test_integrity_audit_counts_violations_per_check(spark, source):
    approved = {"decision": "approved", "decision_date": date(2024, 1, 2)}
    folder = source(
        fact_loan_application=[
            *[make_application("A", "C0", **approved)] * 3,
            make_application("B", None, product_id="P9"),
            make_application("C", "C9", **approved),
        ],
        fact_loan=[
            loan("A"),
            loan("again", date(2024, 1, 2), application_id="A"),
            loan("B", product_id=None),
            loan("orphan", customer_id="C9"),
        ],
        fact_repayment=[
            make_repayment("1", "A", JANUARY, 1),
            make_repayment("2", "unknown", JANUARY, 1),
        ],
        dim_customer=[*customers(1), {"customer_id": "C1", "province": "home"}],
        dim_product=PRODUCTS,
        dim_province=PROVINCES,
    )
    assert collect_by_key(
        warehouse.integrity_audit(spark, folder), "rows_checked", "violations"
    ) == {
        "application_repeated": (3, 1),
        "application_customer": (3, 2),
        "application_product": (3, 1),
        "customer_province": (2, 1),
        "loan_customer": (4, 1),
        "loan_product": (4, 1),
        "loan_application": (4, 1),
        "loan_not_approved": (4, 1),
        "loan_shared_application": (4, 2),
        "loan_before_decision": (4, 1),
        "repayment_repeated": (2, 0),
        "repayment_loan": (2, 1),
    }


def test_origin_cell_has_49_descendants(spark, source):
    offsets = [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]
    zero_counts = {
        f"9:{2 * q - r + dq}:{q + 3 * r + dr}": (0, 0)
        for q, r in offsets
        for dq, dr in offsets
    }
    rows = [make_application(str(n), at=(0.0, 0.0), is_fraud=n == 0) for n in range(3)]
    children_df = grid.cell_children(
        spark, source(fact_loan_application=[*rows, make_application("far")])
    )
    counts = collect_by_key(
        children_df.drop("hex_cell"), "applications", "fraud_applications"
    )
    assert len(counts) == 49 and counts == zero_counts | {"9:0:0": (3, 1)}


def test_hotspot_signal_uses_only_strictly_earlier_applications(spark, source):
    # These points on the equator fall in the origin cell, an adjacent cell and a distant cell.
    origin = (0.0, 0.0)
    adjacent = (0.0, 0.02)
    distant = (0.0, 0.1)
    rows = [
        make_application("first", at=origin, is_fraud=True),
        make_application("same instant", at=adjacent, is_fraud=None),
        make_application("elsewhere", minutes=1, at=distant, is_fraud=True),
        make_application("nowhere", minutes=2, at=(None, 0.0), is_fraud=True),
        make_application("next week", minutes=10_000, at=adjacent, is_fraud=True),
    ]
    signal_df = signals.hotspot_signal(spark, source(fact_loan_application=rows * 2))
    assert collect_by_key(
        signal_df, "prior_applications", "prior_fraud_rate", "last_fraud_ts"
    ) == {
        "first": (0, None, None),
        "same instant": (0, None, None),
        "elsewhere": (0, None, None),
        "nowhere": (None, None, None),
        "next week": (2, 0.5, START),
    }


def test_risk_history_uses_end_of_day_loan_state(spark, source, namespace):
    def make_update(update_id, loan_id, day, hour, status, balance, dpd):
        state = {"status": status, "outstanding_principal": balance, "dpd": dpd}
        effective_ts = datetime(2024, 1, day, hour)
        return {
            "update_id": update_id,
            "loan_id": loan_id,
            "effective_ts": effective_ts,
            **state,
        }

    folder = source(
        fact_loan=[
            loan(loan_id, status="current", outstanding_principal=100, dpd=0)
            for loan_id in "AB"
        ],
        loan_updates=[
            make_update(9, "A", 2, 8, "default", 900, 99),
            make_update(2, "A", 2, 23, "delinquent", 300, 31),
            make_update(1, "A", 2, 23, "paid_off", 0, 0),
            make_update(3, "A", 3, 0, None, None, None),
            make_update(4, "B", 4, 0, "paid_off", None, None),
            make_update(5, "unknown", 2, 0, "current", 5, 0),
        ],
        dim_customer=customers(1),
    )
    date_range = JANUARY, date(2024, 1, 4)
    daily_risk_df = warehouse.portfolio_risk_history(
        spark, folder, namespace.name, *date_range
    )
    assert [row[2:] for row in sorted(daily_risk_df.collect())] == [
        (1, 200, 0, 0),
        (1, 400, 0.75, 0),
        (1, 100, 0, 0),
        (0, None, None, None),
    ]
    history_df = (
        namespace.read(warehouse.LOAN_HISTORY)
        .filter("loan_id = 'A'")
        .orderBy("valid_from")
    )
    starts, ends = zip(*history_df.select("valid_from", "valid_to").collect())
    assert len(starts) == 4 and ends == (*starts[1:], None) and starts[0] is None
