"""Check reports, dashboard datasets and measures against a small, hand-calculated loan book."""

from datetime import date

import pytest

from loanatlas.plans import loans, metrics, reports
from tests.support import make_application, assert_same_rows, write_tables

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
BILLION = 10**9


def loan(
    loan_id,
    application_id,
    customer_id,
    month,
    principal,
    outstanding,
    dpd,
    status,
    rate,
):
    return {
        "loan_id": loan_id,
        "application_id": application_id,
        "customer_id": customer_id,
        "product_id": "P1",
        "disbursement_date": month.replace(day=20),
        "principal_amount": principal and principal * BILLION,
        "outstanding_principal": outstanding * BILLION,
        "dpd": dpd,
        "status": status,
        "interest_rate_pa": rate,
    }


def make_repayment(repayment_id, loan_id, amount_due, amount_paid, status):
    fields = {
        "installment_amount": amount_due,
        "amount_paid": amount_paid,
        "status": status,
    }
    return {
        "repayment_id": repayment_id,
        "loan_id": loan_id,
        "due_date": date(2024, 6, 1),
        **fields,
    }


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    """C1 is active in two months, A2 is booked twice, and one loan is exactly 90 days past due."""
    fraud_labels = {"is_fraud": True, "fraud_reason": "foreign_ip"}
    applications = [
        make_application("A1", "C1", decision="approved", requested_amount=40),
        make_application(
            "A2", "C1", decision="approved", requested_amount=30, **fraud_labels
        ),
        make_application("A3", "C2", decision="approved", requested_amount=20),
        make_application(
            "A4", "C2", decision="Approved", requested_amount=7, **fraud_labels
        ),
    ]
    repayments = [
        make_repayment("1", "L1", 100, 100, "on_time"),
        make_repayment("2", "L2", 200, 50, "late"),
        make_repayment("3", "L2", 200, None, "missed"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("book"),
        fact_loan_application=applications * 2,
        fact_repayment=repayments * 2,
        fact_loan=[
            loan("L1", "A1", "C1", MARCH, 6, 5, 30, "current", 0.1),
            loan("L2", "A2", "C1", APRIL, 3, 2, 90, "delinquent", 0.2),
            loan("L3", "A2", "C1", APRIL, None, 1, 31, "delinquent", 0.6),
            loan("L4", "A3", "C2", APRIL, 3, 2, 91, "default", None),
        ],
        dim_customer=[
            {"customer_id": "C1", "province": "North", "acquisition_channel": "app"},
            {"customer_id": "C2", "province": "north"},
        ],
        dim_product=[{"product_id": "P1", "product_name": "Cash", "tenor_months": 6}],
        dim_province=[{"province": "North", "center_lat": 1.5, "center_lon": 100.25}],
    )


NORTH = ("North", 1.5, 100.25, "1.5,100.25")
EXPECTED = {
    metrics.kpi_approval_by_channel: [("app", 100.0), (None, 50.0)],
    metrics.kpi_monthly_disbursement: [(MARCH, 6.0, 1), (APRIL, 6.0, 3)],
    metrics.kpi_npl_by_product: [("Loan 6mo", 20.0)],
    metrics.kpi_province_exposure: [("North", 9.0, 8.0), ("north", 3.0, 2.0)],
    reports.report_disbursement_by_month: [
        (MARCH, 6 * BILLION, 1, 6 * BILLION, 5 * BILLION),
        (APRIL, 6 * BILLION, 3, 3 * BILLION, 5 * BILLION),
    ],
    reports.report_fraud_by_month: [(MARCH, 4, 2, 0.5, 37)],
    reports.report_fraud_by_province: [(*NORTH, 4, 2, 0.5, 37)],
    reports.report_portfolio_by_province: [
        (*NORTH, 3, 1, 9 * BILLION, 8 * BILLION, 0.25)
    ],
    loans.repayment_rollup: [("L1", 100, 100, 1, 1), ("L2", 50, 400, 0, 2)],
    loans.fraud_exposure_by_reason: [
        ("foreign_ip", 2, 1, 37, 2, 0, 3 * BILLION, 50, 3 * BILLION - 50)
    ],
}


@pytest.mark.parametrize("plan", EXPECTED)
def test_plan_returns_expected_rows(spark, book, plan):
    assert_same_rows(plan(spark, book).collect(), EXPECTED[plan])


def test_rollup_measures_match_base_rows(spark, book):
    rows = metrics.lending_metrics(spark, book).collect()
    rows_by_key = {(row.dimension, row.member): row for row in rows}
    volumes = (12 * BILLION, 4, 1, 4 * BILLION, 10 * BILLION)
    ratios = (0.4, 0.5, 0.4, 0.8, 0.3, 0.3, 0.6)
    assert rows_by_key["total", None][2:] == pytest.approx((*volumes, *ratios, 67, 3))
    monthly = [
        rows_by_key["disbursement_month", month]
        for month in (str(MARCH), str(APRIL), None)
    ]
    assert [row.active_borrowers for row in monthly] == [1, 1, 0]
    assert [row.par30 for row in monthly] == [0, 1, None]
