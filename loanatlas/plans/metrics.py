"""Governed lending metrics and portfolio dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from loanatlas.operators import kpis, metrics
from loanatlas.operators.ledger import ROLLUP_INPUTS
from loanatlas.sources.tables import LendingTables, Source, open_tables


def metric_base(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich applications with customer, product, location and loan data, plus repayment totals."""
    tables = open_tables(spark, source)
    return metrics.metric_base(
        tables.applications(*metrics.BASE_INPUTS),
        tables.customers(),
        tables.products(),
        tables.provinces(),
        tables.loans(),
        tables.repayments(*ROLLUP_INPUTS),
    )


def lending_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all 14 measures by each of the eight dimensions, plus a grand total."""
    return metrics.metrics_by_dimension(metric_base(spark, source))


def metrics_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of all 14 measures over province, product, credit band and month."""
    return metrics.metrics_cube(build_lending_base(open_tables(spark, source)))


def kpi_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dashboard's six headline KPIs."""
    tables = open_tables(spark, source)
    return kpis.snapshot(tables.loans(), tables.applications("decision"))


def kpi_monthly_disbursement(spark: SparkSession, source: Source) -> DataFrame:
    """Return the disbursed amount (in billions) and loan count per month."""
    return kpis.monthly_disbursement(open_tables(spark, source).loans())


def kpi_province_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Return disbursed and outstanding principal (in billions) per home province."""
    tables = open_tables(spark, source)
    return kpis.province_exposure(tables.loans(), tables.customers())


def kpi_npl_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return the non-performing loan (NPL) percentage per product tenor."""
    tables = open_tables(spark, source)
    return kpis.npl_by_product(tables.loans(), tables.products())


def kpi_approval_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approval percentage per acquisition channel."""
    tables = open_tables(spark, source)
    applications = tables.applications("customer_id", "decision")
    return kpis.approval_by_channel(applications, tables.customers())


def kpi_loan_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans by status."""
    return kpis.loan_status_mix(open_tables(spark, source).loans())


def build_lending_base(tables: LendingTables, with_ledger: bool = True) -> DataFrame:
    """Build the metric base rows for measures that do not need the application's location."""
    return metrics.with_loans(
        tables.applications(*metrics.MEASURE_INPUTS),
        tables.customers(),
        tables.products(),
        tables.loans(),
        tables.repayments(*ROLLUP_INPUTS) if with_ledger else None,
    )
