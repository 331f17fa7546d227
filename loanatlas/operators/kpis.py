"""Datasets and chart series for the portfolio dashboard, computed directly from the base tables.

Two definitions intentionally differ from the metric layer: a loan is non-performing only when more
than 90 days past due, and any customer who has ever had a loan counts as a borrower.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns, sum_columns
from loanatlas.functions.rates import APPROVED_COUNT, ratio, share_at_risk

_DISBURSED_BN = "sum(principal_amount) / 1e9"
_OUTSTANDING_BN = "sum(outstanding_principal) / 1e9"
_NPL_PCT = f"100 * {share_at_risk('dpd > 90')}"


def snapshot(loans: DataFrame, applications: DataFrame) -> DataFrame:
    """Return the six headline KPIs as a single row."""
    approval_pct = applications.agg(_approval_pct(APPROVED_COUNT, "count(*)")).scalar()
    kpis = loans.agg(
        *alias_columns(
            total_disbursed_bn=_DISBURSED_BN,
            active_borrowers="count(DISTINCT customer_id)",
            npl_pct=_NPL_PCT,
            outstanding_bn=_OUTSTANDING_BN,
            avg_loan_mn="avg(principal_amount) / 1e6",
        )
    )
    return kpis.select(
        *kpis.columns[:3], approval_pct.alias("approval_pct"), *kpis.columns[3:]
    )


def monthly_disbursement(loans: DataFrame) -> DataFrame:
    """Return disbursed principal (in billions) and loan count by month."""
    return (
        loans.groupBy(F.trunc("disbursement_date", "month").alias("mth"))
        .agg(*alias_columns(disbursed_bn=_DISBURSED_BN, loans="count(*)"))
        .orderBy("mth")
    )


def province_exposure(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum disbursed and outstanding principal (in billions) by the borrower's raw `province`."""
    return (
        loans.groupBy("customer_id")
        .agg(*sum_columns(["principal_amount", "outstanding_principal"]))
        .join(customers, "customer_id")
        .groupBy("province")
        .agg(*alias_columns(disbursed_bn=_DISBURSED_BN, outstanding_bn=_OUTSTANDING_BN))
    )


def npl_by_product(
    loans: DataFrame, products: DataFrame, prefix: str = "Loan"
) -> DataFrame:
    """Return the non-performing loan percentage by product tenor, labelled like "Loan 12mo"."""
    return (
        loans.join(products.select("product_id", product_label(prefix)), "product_id")
        .groupBy("product")
        .agg(*alias_columns(npl_pct=_NPL_PCT))
    )


def product_label(prefix: str = "Loan") -> Column:
    """Build the dashboard's `product` label column from `prefix` and the tenor."""
    return F.format_string("%s %dmo", F.lit(prefix), "tenor_months").alias("product")


def approval_by_channel(applications: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the approval percentage by customer acquisition channel."""
    return (
        applications.groupBy("customer_id")
        .agg(*alias_columns(approved=APPROVED_COUNT, applications="count(*)"))
        .join(customers, "customer_id")
        .groupBy(F.col("acquisition_channel").alias("channel"))
        .agg(_approval_pct("sum(approved)", "sum(applications)").alias("approval_pct"))
    )


def loan_status_mix(loans: DataFrame) -> DataFrame:
    """Count loans by raw `status` value."""
    return loans.groupBy("status").agg(*alias_columns(loans="count(*)"))


def chart_series(
    df: DataFrame, label_col: str, value_col: str, ranked: bool = False
) -> DataFrame:
    """Sum `value_col` by `label_col`, numbering rows by label, or by descending value if `ranked`.

    Row numbering runs in a single partition, so `label_col` must have low cardinality.
    """
    order_by = [F.desc_nulls_last("value")] if ranked else []
    position = F.row_number().over(Window.orderBy(*order_by, F.asc_nulls_last("label")))
    return (
        df.groupBy(F.col(label_col).cast("string").alias("label"))
        .agg(F.sum(value_col).cast("double").alias("value"))
        .withColumn("position", position)
    )


def _approval_pct(approved_expr: str, total_expr: str) -> Column:
    return ratio(f"100 * {approved_expr}", total_expr, 3)
