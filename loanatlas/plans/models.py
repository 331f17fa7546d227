"""Scoring and clustering models, each trained and applied in a single call."""

from pyspark.sql import DataFrame, SparkSession

from loanatlas.functions.geo import APP_POINT
from loanatlas.models import anomalies, credit, fraud, territories
from loanatlas.plans.signals import select_signal_columns
from loanatlas.sources.tables import Source, open_tables


def fraud_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability of fraud for eligible applications from 2025 onward."""
    tables = open_tables(spark, source)
    return fraud.fraud_scores(
        select_signal_columns(tables, "requested_amount", "is_fraud")
    )


def fraud_reason_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the most likely fraud reason for confirmed cases from 2025 onward."""
    tables = open_tables(spark, source)
    return fraud.fraud_reasons(
        select_signal_columns(tables, "requested_amount", "is_fraud", "fraud_reason")
    )


def default_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability of default for loans disbursed from July 2024 onward."""
    tables = open_tables(spark, source)
    return credit.default_scores(tables.loans(), tables.customers())


def application_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an anomaly score for each eligible application and flag the top 1% for review."""
    tables = open_tables(spark, source)
    return anomalies.application_anomalies(
        select_signal_columns(tables, "requested_amount")
    )


def fraud_territories(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster fraud applications by location into at most 50 territories."""
    tables = open_tables(spark, source)
    fraud_applications = tables.applications(*APP_POINT, "is_fraud").filter("is_fraud")
    return territories.assign_territories(fraud_applications, tables.provinces())
