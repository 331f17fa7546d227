"""Fraud hotspot queries by cell, cluster and distance from home."""

from pyspark.sql import DataFrame, SparkSession

from loanatlas.functions.geo import APP_POINT
from loanatlas.operators import density, distances, hotspots
from loanatlas.operators.signals import with_home_distance
from loanatlas.plans.signals import get_applications_with_origin
from loanatlas.sources.tables import Source, open_tables

_LABELLED_POINT = (*APP_POINT, "is_fraud")


def fraud_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Return cells containing screened applications labelled as fraud."""
    return hotspots.fraud_hotspots(
        get_applications_with_origin(open_tables(spark, source))
    )


def kring_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Smooth fraud counts over each cell's k-ring (the cell and its six neighbours)."""
    return hotspots.kring_hotspots(
        open_tables(spark, source).applications(*_LABELLED_POINT)
    )


def significant_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Return neighbourhoods with significantly more fraud than expected for their volume."""
    return hotspots.significant_hotspots(
        open_tables(spark, source).applications(*_LABELLED_POINT)
    )


def emerging_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's top ten cells by month-over-month increase in fraud count."""
    applications = open_tables(spark, source).applications(
        *_LABELLED_POINT, "application_date"
    )
    return hotspots.emerging_hotspots(applications)


def hotspot_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Merge adjacent cells with fraud into regions."""
    return hotspots.hotspot_regions(
        open_tables(spark, source).applications(*_LABELLED_POINT)
    )


def fraud_density_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Find street-level fraud clusters of arbitrary shape using density-based clustering."""
    applications = open_tables(spark, source).applications(*_LABELLED_POINT)
    return density.density_clusters(applications.filter("is_fraud"))


def distance_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraud rate of screened applications in five bands of distance from home."""
    tables = open_tables(spark, source)
    applications = tables.applications("customer_id", "device_id", *_LABELLED_POINT)
    with_device_id = applications.filter("device_id IS NOT NULL")
    return distances.distance_bands(
        with_home_distance(with_device_id, tables.customers())
    )


def coarse_distance_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraud rate by distance from home: up to 10 km, 10-50 km and over 50 km."""
    tables = open_tables(spark, source)
    applications = tables.applications("customer_id", *_LABELLED_POINT)
    return distances.coarse_distance_bands(applications, tables.customers())


def approx_distance_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of the distance from home, by home province and fraud label."""
    tables = open_tables(spark, source)
    applications = tables.applications("customer_id", *_LABELLED_POINT)
    return distances.distance_quantiles(
        with_home_distance(applications, tables.customers())
    )
