"""Jobs that load, validate, publish and drop a warehouse namespace.

Each job takes the name of its target `namespace`. If omitted, the job runs in a new trial
namespace under `spark.checkpoint.dir` and leaves existing data untouched.
"""

import uuid
from datetime import date, timedelta
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanatlas.jobs import (
    corrections,
    dashboards,
    deliveries,
    install,
    metric_layer,
    retuning,
    star_schema,
    views,
)
from loanatlas.jobs.definitions import DASHBOARD_VIEWS, REPORT_VIEWS, SIGNALS
from loanatlas.operators import loan_history, quality
from loanatlas.operators.loans import REPORTING_DATE
from loanatlas.operators.metrics import DIMENSIONS
from loanatlas.operators.signals import FraudRules
from loanatlas.scratch import get_app_scratch_folder, checkpoint
from loanatlas.sources.namespace import Namespace
from loanatlas.sources.schemas import APPLICATIONS, REPAYMENTS
from loanatlas.sources.tables import Source, open_tables

LOAN_HISTORY = "loan_state_history"
# Flag travel only at airliner speed, reduce the home radius, and require six customers per ring.
ALTERNATIVE_RULES = FraudRules(
    travel_speed_kmh=900, travel_distance_km=0, home_distance_km=50, ring_customers=6
)


def install_analytics(
    spark: SparkSession, source: Source, namespace: str = ""
) -> DataFrame:
    """Load the seven tables, publish the 17 views, and return the row count of each."""
    return install.install(
        open_tables(spark, source), _resolve_namespace(spark, namespace)
    )


def uninstall_namespace(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run a teardown: install into a trial namespace, drop it, and report on each object.

    To drop a real namespace, call `jobs.install.uninstall`.
    """
    trial_namespace = _resolve_namespace(spark, "")
    install.install(open_tables(spark, source), trial_namespace)
    return install.uninstall(trial_namespace)


def load_star_schema(
    spark: SparkSession, source: Source, namespace: str = ""
) -> DataFrame:
    """Load the star schema, including the date dimension, and summarize each stored table."""
    target = _resolve_namespace(spark, namespace)
    star_schema.load_tables(open_tables(spark, source), target)
    views.refresh_views(target)
    return star_schema.summarize_tables(target)


def rebuild_application_table(
    spark: SparkSession, source: Source, namespace: str = ""
) -> DataFrame:
    """Load the applications table, rebuild it with hex cell columns, and return it."""
    tables = open_tables(spark, source)
    target = _resolve_namespace(spark, namespace)
    star_schema.load_tables(tables, target, (APPLICATIONS,))
    star_schema.index_applications(target)
    star_schema.load_missing_tables(tables, target, views.tables_behind(target))
    views.refresh_views(target)
    return target.read(APPLICATIONS)


def merge_application_updates(
    spark: SparkSession, source: Source, namespace: str = ""
) -> DataFrame:
    """Merge the source's updates into the applications table, loading it first if missing."""
    tables = open_tables(spark, source)
    target = _resolve_namespace(spark, namespace)
    star_schema.load_missing_tables(
        tables, target, {APPLICATIONS, *views.tables_behind(target)}
    )
    corrections.apply_feeds(target, tables.application_updates())
    return target.read(APPLICATIONS)


def refresh_signals(
    spark: SparkSession, source: Source, namespace: str = ""
) -> DataFrame:
    """Apply source updates to the stored signals (built first if missing) and return flag changes.

    Idempotent: rerunning with the same updates modifies nothing and returns the same changes.
    """
    tables = open_tables(spark, source)
    target = _resolve_namespace(spark, namespace)
    star_schema.load_missing_tables(
        tables, target, views.tables_behind(target, SIGNALS)
    )
    views.refresh_views(target, adding=[SIGNALS])
    corrections.apply_feeds(target, tables.application_updates())
    return checkpoint(
        corrections.get_feed_flag_changes(target, tables.application_updates())
    )


def refresh_analytics(
    spark: SparkSession, source: Source, namespace: str = ""
) -> DataFrame:
    """Apply the application and loan update feeds, and return control totals before and after.

    Objects missing from the namespace are installed from the source first.
    """
    tables = open_tables(spark, source)
    target = _resolve_namespace(spark, namespace)
    install.install_missing(tables, target)
    before_df = install.control_totals(target).withColumn("stage", F.lit("before"))
    corrections.apply_feeds(target, tables.application_updates(), tables.loan_updates())
    after_df = install.control_totals(target).withColumn("stage", F.lit("after"))
    return before_df.union(after_df).select(
        "obj", "stage", "n", "fraud", "outstanding_idr"
    )


def append_new_business(
    spark: SparkSession,
    source: Source,
    namespace: str = "",
    first_day: date = date(2025, 11, 1),
    last_day: date = date(2025, 11, 30),
) -> DataFrame:
    """Append one period's facts, then the rest, and return monthly totals for all three stages.

    Missing objects, including the portfolio dashboard, are installed first from the facts before
    that period. To append a batch in one step, call `jobs.deliveries.append_delivery`.
    """
    tables = open_tables(spark, source)
    target = _resolve_namespace(spark, namespace)
    remaining_filter = f"{{day}} IS NULL OR {{day}} > '{last_day}'"
    if target.names():
        remaining_filter += f" OR {{day}} < '{first_day}'"
    install.install_missing(
        tables.between(last=first_day - timedelta(1)), target, DASHBOARD_VIEWS
    )
    stage_totals = [deliveries.monthly_totals(target)]
    for batch in (tables.between(first_day, last_day), tables.dated(remaining_filter)):
        deliveries.append_delivery(target, batch)
        stage_totals.append(deliveries.monthly_totals(target))
    return _union_stages(dict(enumerate(stage_totals)))


def retune_fraud_rules(
    spark: SparkSession,
    source: Source,
    namespace: str = "",
    rules: FraudRules = ALTERNATIVE_RULES,
) -> DataFrame:
    """Update the fraud rules, then apply the update feeds, and return flag counts for each stage.

    Objects missing from the namespace are installed from the source first. To change only the
    rules, call `jobs.retuning.retune`.
    """
    tables = open_tables(spark, source)
    target = _resolve_namespace(spark, namespace)
    install.install_missing(tables, target)
    impact_by_stage = {"installed": retuning.summarize_rule_impact(target)}
    retuning.retune(target, rules)
    impact_by_stage["retuned"] = retuning.summarize_rule_impact(target)
    corrections.apply_feeds(target, tables.application_updates(), tables.loan_updates())
    return _union_stages(
        impact_by_stage | {"refreshed": retuning.summarize_rule_impact(target)}
    )


def publish_metric_layer(
    spark: SparkSession, source: Source, namespace: str = ""
) -> DataFrame:
    """Publish the measures for every dimension combination, and return all two-dimension grains.

    Objects missing from the namespace are installed from the source first.
    """
    target = _resolve_namespace(spark, namespace)
    install.install_missing(open_tables(spark, source), target)
    metric_layer.publish_metrics(target)
    grains = [metric_layer.grain(pair) for pair in combinations(DIMENSIONS, 2)]
    return metric_layer.read_grains(target, grains)


def portfolio_risk_history(
    spark: SparkSession,
    source: Source,
    namespace: str = "",
    first_day: date = REPORTING_DATE,
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Write the loan state history, and return the portfolio at risk per province and day."""
    tables = open_tables(spark, source)
    target = _resolve_namespace(spark, namespace)
    history_df = loan_history.state_history(tables.loans(), tables.loan_updates())
    target.replace_table(LOAN_HISTORY, history_df)
    stored_history_df = target.read(LOAN_HISTORY)
    return loan_history.daily_risk(
        stored_history_df, tables.customers(), first_day, last_day
    )


def publish_report_pack(
    spark: SparkSession, source: Source, namespace: str = ""
) -> DataFrame:
    """Publish the ten report views, then read each back by name and summarize it."""
    target = _resolve_namespace(spark, namespace)
    views.publish_views(open_tables(spark, source), target, REPORT_VIEWS)
    return views.summarize_views(target, REPORT_VIEWS)


def refresh_lending_dashboard(
    spark: SparkSession, source: Source, namespace: str = ""
) -> DataFrame:
    """Publish the portfolio dashboard's datasets, and return its chart data points."""
    tables = open_tables(spark, source)
    return dashboards.refresh_lending_dashboard(
        tables, _resolve_namespace(spark, namespace)
    )


def refresh_fraud_dashboard(
    spark: SparkSession, source: Source, namespace: str = ""
) -> DataFrame:
    """Publish the fraud dashboard's datasets, and return the metrics for its seven panels."""
    return dashboards.refresh_fraud_dashboard(
        open_tables(spark, source), _resolve_namespace(spark, namespace)
    )


def validate_applications(
    spark: SparkSession, source: Source, namespace: str = ""
) -> DataFrame:
    """Split applications into accepted and quarantine tables, and return each row's outcome."""
    target = _resolve_namespace(spark, namespace)
    star_schema.quarantine_applications(open_tables(spark, source), target)
    results_df = target.read(star_schema.ACCEPTED).unionByName(
        target.read(star_schema.QUARANTINE), allowMissingColumns=True
    )
    return results_df.selectExpr(
        "application_id", "problems IS NULL AS accepted", "problems"
    )


def integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that violate each of the star schema's key and referential constraints."""
    tables = open_tables(spark, source)
    return quality.integrity_audit(
        tables.read(APPLICATIONS),
        tables.read(REPAYMENTS),
        tables.loans(),
        tables.customers(),
        tables.products(),
        tables.provinces(),
    )


def fraud_prevalence(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number and percentage of applications labelled as fraud."""
    return quality.fraud_prevalence(open_tables(spark, source).applications("is_fraud"))


def _union_stages(df_by_stage: dict) -> DataFrame:
    stage_dfs = (
        df.select(F.lit(stage).alias("stage"), "*") for stage, df in df_by_stage.items()
    )
    return reduce(DataFrame.union, stage_dfs)


def _resolve_namespace(spark: SparkSession, namespace: str) -> Namespace:
    if namespace:
        target = Namespace(spark, namespace)
    else:
        target = Namespace(
            spark, f"trial_{uuid.uuid4().hex[:12]}", get_app_scratch_folder(spark)
        )
    target.create()
    return target
