"""Loan origination: booking, sampling, funding and contractual repayment schedules."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.scratch import checkpoint

REPORTING_DATE = date(2025, 12, 15)
DAYS_PER_INSTALLMENT = 30
FUNDING_DAYS = 6

APPROVED = "decision = 'approved'"


def book_loans(applications: DataFrame, products: DataFrame) -> DataFrame:
    """Create a loan for each approved application, using its product's terms.

    Disbursements are spread over the `FUNDING_DAYS` days after the decision. The delay and the
    loan ID are derived from the application ID, so booking is deterministic.
    """
    delay_days = f"int(1 + pmod(xxhash64(application_id), {FUNDING_DAYS}))"
    return (
        applications.filter(APPROVED)
        .join(products, "product_id")
        .selectExpr(
            "concat('LN-', application_id) AS loan_id",
            "application_id",
            "customer_id",
            "product_id",
            f"date_add(decision_date, {delay_days}) AS disbursement_date",
            "requested_amount AS principal_amount",
            "tenor_months",
            "interest_rate_pa",
        )
    )


def sample_approved(applications: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Uniformly sample exactly `size` approved applications, or all of them if there are fewer.

    Selects the rows with the lowest seeded hash of the application ID. A hash threshold first
    filters to slightly more than `size` rows, so the final sort does not grow with the table.
    """
    eligible = applications.filter(APPROVED)
    id_hash = F.xxhash64(F.lit(seed), "application_id")
    fraction = (size + 10 * math.sqrt(size) + 10) / max(eligible.count(), 1)
    while fraction < 1:
        candidates = checkpoint(
            eligible.filter(id_hash < int(2**64 * fraction) - 2**63)
        )
        if candidates.count() >= size:
            eligible = candidates
            break
        fraction *= 2
    return eligible.orderBy(id_hash, "application_id").limit(size)


def match_funding(approvals: DataFrame, loans: DataFrame) -> DataFrame:
    """Match each approval to the loans disbursed within `FUNDING_DAYS` of its `decision_date`."""
    disbursements = loans.groupBy("application_id", "disbursement_date").agg(
        *alias_columns(payouts="count(*)", principal="sum(principal_amount)")
    )
    funding_window_filter = f"FILTER (WHERE wait BETWEEN 0 AND {FUNDING_DAYS})"
    return (
        approvals.join(disbursements, "application_id", "left")
        .withColumn("wait", F.datediff("disbursement_date", "decision_date"))
        .groupBy("application_id", "decision_date")
        .agg(
            *alias_columns(
                loans=f"coalesce(sum(payouts) {funding_window_filter}, 0)",
                days_to_fund=f"min(wait) {funding_window_filter}",
                disbursed_idr=f"sum(principal) {funding_window_filter}",
            )
        )
    )


def installment_schedule(loans: DataFrame, as_of: date = REPORTING_DATE) -> DataFrame:
    """Generate each loan's flat-interest instalments due on or before `as_of`.

    A loan's instalments are all equal and rounded half to even, with no final balancing payment.
    Loans with incomplete terms are excluded.
    """
    elapsed_periods = (
        f"datediff(DATE '{as_of}', disbursement_date) div {DAYS_PER_INSTALLMENT}"
    )
    total_repayable = "principal_amount * (1 + interest_rate_pa * tenor_months / 12)"
    return (
        loans.filter(
            f"""disbursement_date <= date_sub(DATE '{as_of}', {DAYS_PER_INSTALLMENT})
            AND tenor_months >= 1 AND principal_amount IS NOT NULL
            AND abs(interest_rate_pa) < double('Infinity')"""
        )
        .selectExpr(
            "*",
            f"bigint(rint({total_repayable} / tenor_months)) AS installment_amount",
            "bigint(rint(principal_amount / tenor_months)) AS principal_component",
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, int(least(tenor_months, {elapsed_periods})))) AS number",
        )
        .selectExpr(
            "loan_id",
            "number AS installment_no",
            f"date_add(disbursement_date, number * {DAYS_PER_INSTALLMENT}) AS due_date",
            "installment_amount",
            "principal_component",
            "installment_amount - principal_component AS interest_component",
        )
    )
