"""Application-level fraud signals and their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from loanatlas.functions.geo import APP_POINT
from loanatlas.jobs.rules import load_rules
from loanatlas.operators import bursts, evaluation, history, proximity, signals
from loanatlas.operators.geocoding import with_origin_province
from loanatlas.operators.signals import RULE_INPUTS, TRAVEL_INPUTS
from loanatlas.sources.tables import LendingTables, Source, open_tables


def fraud_signals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute all four fraud flags for every application with a known customer and a device."""
    tables = open_tables(spark, source)
    passthrough_columns = (
        "product_id",
        "application_date",
        "requested_amount",
        "decision",
        "channel",
    )
    applications = tables.applications_by_hour(
        *RULE_INPUTS, *passthrough_columns, "is_fraud", "fraud_reason"
    )
    usage = _device_usage(tables)
    rules = load_rules(tables.namespace)
    return signals.fraud_signals(
        applications, tables.customers(), tables.provinces(), usage, rules
    )


def home_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distance from home for each application with a known customer."""
    tables = open_tables(spark, source)
    applications = tables.applications("customer_id", *APP_POINT)
    rules = load_rules(tables.namespace)
    return signals.with_home_distance(applications, tables.customers(), rules).select(
        "application_id",
        "customer_id",
        "province",
        "city",
        "credit_score_band",
        "home_distance_km",
        "location_mismatch_flag",
    )


def travel_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute distance, elapsed time and implied speed since each customer's previous application."""
    tables = open_tables(spark, source)
    applications = tables.applications_by_hour(*TRAVEL_INPUTS)
    rules = load_rules(tables.namespace)
    return signals.with_travel(applications, rules).drop(
        *APP_POINT, "prev_application_id"
    )


def travel_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Return travel legs between consecutive applications, flagged above airliner speed (900 km/h)."""
    return signals.travel_legs(
        open_tables(spark, source).applications_by_hour(*TRAVEL_INPUTS)
    )


def foreign_ip_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag applications submitted from a foreign IP address."""
    tables = open_tables(spark, source)
    return signals.with_foreign_ip(
        tables.applications("ip_country"), load_rules(tables.namespace)
    )


def device_ring_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return device usage counts and the device ring flag for each application with a device."""
    tables = open_tables(spark, source)
    applications = tables.applications("customer_id", "device_id").filter(
        "device_id IS NOT NULL"
    )
    usage = _device_usage(tables)
    rules = load_rules(tables.namespace)
    flagged = signals.with_device_ring(applications, usage, rules)
    return flagged.selectExpr(
        "application_id", "* EXCEPT (application_id, customer_id)"
    )


def home_province_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Return applications submitted over 50 km from the centre of the borrower's home province."""
    tables = open_tables(spark, source)
    return signals.home_province_mismatch(
        tables.applications("customer_id", *APP_POINT),
        tables.customers(),
        tables.provinces(),
    )


def signals_at_submission(spark: SparkSession, source: Source) -> DataFrame:
    """Compute point-in-time customer and device signals as of each application's submission."""
    applications = open_tables(spark, source).applications(
        "event_ts", "customer_id", "device_id"
    )
    return history.signals_at_submission(applications)


def colocated_applications(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of applications from different customers within 250 m and 30 minutes."""
    applications = open_tables(spark, source).applications(*proximity.COLOCATION_INPUTS)
    return proximity.colocated_applications(applications)


def application_bursts(spark: SparkSession, source: Source) -> DataFrame:
    """Find bursts of applications from the same customer, with gaps of at most 30 minutes."""
    return bursts.find_application_bursts(
        open_tables(spark, source).applications(*bursts.BURST_INPUTS)
    )


def hotspot_signal(spark: SparkSession, source: Source) -> DataFrame:
    """Compute fraud metrics for each application's neighbourhood, using only earlier applications."""
    tables = open_tables(spark, source)
    return history.hotspot_signal(
        tables.applications("event_ts", "is_fraud", *APP_POINT)
    )


def signal_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute precision and recall for each fraud rule and for their union."""
    tables = open_tables(spark, source)
    return evaluation.signal_scorecard(
        select_signal_columns(tables, "is_fraud", "requested_amount")
    )


def signal_threshold_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Compute precision and recall at every threshold of speed, distance from home and ring size."""
    return evaluation.signal_threshold_curves(
        select_signal_columns(open_tables(spark, source), "is_fraud")
    )


def get_flagged_applications(tables: LendingTables, *columns: str) -> DataFrame:
    """Return applications from known customers, with all fraud flags and the extra `columns`."""
    applications = tables.applications_by_hour(*RULE_INPUTS, *columns)
    usage = _device_usage(tables)
    rules = load_rules(tables.namespace)
    return signals.with_flags(applications, tables.customers(), usage, rules)


def select_signal_columns(tables: LendingTables, *columns: str) -> DataFrame:
    """Return the signal table's rows and flags, reading only the rule inputs and extra `columns`."""
    return get_flagged_applications(tables, *columns).filter("device_id IS NOT NULL")


def get_applications_with_origin(tables: LendingTables, *columns: str) -> DataFrame:
    """Return the signal table's rows with fraud label and origin province, without computing flags."""
    applications = tables.applications(
        "customer_id", "device_id", "is_fraud", *APP_POINT, *columns
    )
    eligible = signals.eligible_applications(applications, tables.customers())
    return with_origin_province(eligible, tables.provinces())


def _device_usage(tables: LendingTables) -> DataFrame:
    return signals.device_usage(tables.applications("customer_id", "device_id"))
