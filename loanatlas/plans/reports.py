"""Report tables, each computed independently from only the inputs it needs."""

from pyspark.sql import DataFrame, SparkSession

from loanatlas.jobs.rules import load_rules
from loanatlas.operators import reports, signals
from loanatlas.operators.geocoding import with_origin_province
from loanatlas.plans.devices import device_ring_clusters
from loanatlas.plans.hotspots import distance_bands, fraud_hotspots, kring_hotspots
from loanatlas.plans.metrics import build_lending_base
from loanatlas.plans.signals import get_applications_with_origin
from loanatlas.sources.tables import Source, open_tables


def province_choropleth(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate fraud, lending volume and portfolio at risk by home province."""
    tables = open_tables(spark, source)
    return reports.province_choropleth(
        build_lending_base(tables, with_ledger=False), tables.provinces()
    )


def report_portfolio_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row of portfolio metrics for scorecards."""
    return reports.portfolio_overview(build_lending_base(open_tables(spark, source)))


def report_disbursement_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate loan disbursements by month."""
    return reports.disbursement_by_month(open_tables(spark, source).loans())


def report_portfolio_by_province(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the loan portfolio by home province."""
    tables = open_tables(spark, source)
    return reports.portfolio_by_province(
        tables.loans(), tables.customers(), tables.provinces()
    )


def report_fraud_by_province(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate fraud metrics by the application's origin province."""
    tables = open_tables(spark, source)
    return reports.fraud_by_province(
        get_applications_with_origin(tables, "requested_amount"), tables.provinces()
    )


def report_fraud_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate fraud metrics by application month."""
    columns = ("application_date", "is_fraud", "requested_amount")
    return reports.fraud_by_month(open_tables(spark, source).applications(*columns))


def report_impossible_travel(spark: SparkSession, source: Source) -> DataFrame:
    """Return eligible applications flagged for impossible travel, highest implied speed first."""
    tables = open_tables(spark, source)
    applications = tables.applications_by_hour(*signals.RULE_INPUTS, "requested_amount")
    travel_signals = (
        signals.with_travel(applications, load_rules(tables.namespace))
        .filter("device_id IS NOT NULL")
        .join(tables.customers().select("customer_id", "province"), "customer_id")
    )
    return reports.impossible_travel(
        with_origin_province(travel_signals, tables.provinces())
    )


def report_fraud_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hex cells containing fraud applications, for a bubble map."""
    return reports.fraud_hotspots(fraud_hotspots(spark, source))


def report_hotspots_kring(spark: SparkSession, source: Source) -> DataFrame:
    """Return k-ring smoothed fraud density, for a bubble map."""
    return reports.hotspots_kring(kring_hotspots(spark, source))


def report_distance_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Return fraud metrics by distance from home, for a bar chart."""
    return reports.distance_bands(distance_bands(spark, source))


def report_fraud_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Return device rings, for a ranked table."""
    return reports.fraud_rings(device_ring_clusters(spark, source))
