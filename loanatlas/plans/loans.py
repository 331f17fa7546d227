"""Loan lifecycle queries, from booking to collection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanatlas.operators import dimensions, exposure, ledger, loans
from loanatlas.operators.ledger import ROLLUP_INPUTS
from loanatlas.plans.signals import get_flagged_applications
from loanatlas.sources.schemas import REPAYMENTS
from loanatlas.sources.tables import Source, open_tables


def book_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Create a loan record for each approved application."""
    tables = open_tables(spark, source)
    columns = (
        "customer_id",
        "product_id",
        "decision",
        "decision_date",
        "requested_amount",
    )
    return loans.book_loans(tables.applications(*columns), tables.products())


def sample_loans_to_fund(
    spark: SparkSession, source: Source, size: int = 18_000
) -> DataFrame:
    """Return a reproducible random sample of exactly `size` approved applications."""
    columns = (
        "customer_id",
        "product_id",
        "application_date",
        "requested_amount",
        "decision",
    )
    applications = open_tables(spark, source).applications(*columns)
    return loans.sample_approved(applications, size).drop("decision")


def installment_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Return all contractual instalments due by the reporting date."""
    return loans.installment_schedule(open_tables(spark, source).loans())


def repayment_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the repayment ledger by loan."""
    return ledger.repayment_rollup(
        open_tables(spark, source).repayments(*ROLLUP_INPUTS)
    )


def reconcile_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Return discrepancies between the ledger and the contractual schedule."""
    tables = open_tables(spark, source)
    repayments, postings = tables.counted_repayments(
        "loan_id", "due_date", "installment_amount"
    )
    return ledger.reconcile_schedule(tables.loans(), repayments, postings=postings)


def vintage_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Return collections and missed instalments by monthly cohort and loan age."""
    tables = open_tables(spark, source)
    return ledger.vintage_curves(
        tables.loans(), tables.repayments(*ROLLUP_INPUTS, "due_date")
    )


def arrears_roll_rates(
    spark: SparkSession,
    source: Source,
    first_month: date = date(2023, 2, 1),
    last_month: date = date(2025, 11, 1),
) -> DataFrame:
    """Return monthly loan transitions between arrears buckets."""
    # Duplicate instalments do not affect the buckets, so the raw input needs no deduplication.
    repayments = open_tables(spark, source).read(REPAYMENTS)
    return ledger.arrears_roll_rates(repayments, first_month, last_month)


def calendar_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the calendar dimension with daily applications, fraud, disbursements and collections."""
    tables = open_tables(spark, source)
    return dimensions.calendar_activity(
        dimensions.calendar_dim(spark),
        tables.applications("application_date", "is_fraud"),
        tables.loans(),
        tables.repayments("paid_date", "amount_paid"),
    )


def fraud_exposure_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Return exposure by fraud reason, from the amount requested to the amount recovered."""
    tables = open_tables(spark, source)
    return exposure.fraud_exposure_by_reason(
        tables.applications("is_fraud", "fraud_reason", "decision", "requested_amount"),
        tables.loans(),
        tables.repayments("loan_id", "amount_paid"),
    )


def customer_risk_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per borrower summarising applications, fraud signals, loans and repayments."""
    tables = open_tables(spark, source)
    return exposure.customer_risk_profile(
        tables.customers(),
        get_flagged_applications(tables, "is_fraud"),
        tables.loans(),
        tables.repayments(*ROLLUP_INPUTS),
    )
