"""Incrementally load new applications, loans and instalments into an installed namespace."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from loanatlas.functions.columns import sum_columns
from loanatlas.functions.signed import with_sign
from loanatlas.jobs import star_schema, views
from loanatlas.jobs.definitions import METRIC_BASE, SIGNALS
from loanatlas.jobs.sizing import tune_for_tables
from loanatlas.jobs.steps import run_together
from loanatlas.operators import updates
from loanatlas.scratch import checkpoint
from loanatlas.sources.namespace import Namespace
from loanatlas.sources.schemas import APPLICATIONS, FACTS, LOANS
from loanatlas.sources.tables import LendingTables


def append_delivery(namespace: Namespace, delivery: LendingTables) -> dict[str, str]:
    """Append the delivery's new fact rows and return the `refresh_views` results.

    Records may arrive out of order: a loan before its application, or an instalment before its
    loan. A correction that arrives before its row still applies, so deliveries and feeds produce
    the same tables in any order. Replaying a delivery is idempotent: it rewrites nothing and
    completes any interrupted run.
    """
    steps = {
        f"append {name}": partial(_append_new_rows, namespace, delivery, name)
        for name in FACTS
    }
    # Incremental refresh only sees each source's latest change, so finish pending refreshes first.
    catch_up_results = views.refresh_views(namespace)
    with tune_for_tables(namespace, FACTS):
        run_together(namespace.spark, steps)
    return catch_up_results | views.refresh_views(namespace)


def monthly_totals(namespace: Namespace) -> DataFrame:
    """Return monthly totals from four published views for reconciliation against deliveries."""
    read = namespace.read
    view_dfs = [
        read("vw_ls_fraud_by_month").selectExpr(
            "application_month AS month", "applications", "fraud_applications"
        ),
        read("kpi_monthly_disbursement").selectExpr(
            "mth AS month", "loans", "disbursed_bn"
        ),
        read(SIGNALS)
        .filter("device_ring_flag")
        .selectExpr(
            "trunc(application_date, 'month') AS month", "1 AS ring_applications"
        ),
        read(METRIC_BASE)
        .filter("loan_id IS NOT NULL")
        .selectExpr("disbursement_month AS month", "repay_paid"),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), view_dfs
    )
    return checkpoint(
        combined_df.groupBy("month")
        .agg(*sum_columns(combined_df.columns[1:]))
        .fillna(0)
    )


def _append_new_rows(namespace: Namespace, delivery: LendingTables, name: str) -> None:
    table = star_schema.fact_table(namespace, name)
    log_name = star_schema.version_log_name(name)
    new_df = table.lacking(delivery.read(name)).distinct()
    if namespace.can_read(log_name):
        corrections_df = namespace.read(log_name)
        corrected_dfs = (
            [updates.updated_loans(new_df, corrections_df)] if name == LOANS else []
        )
        uncorrected_df = new_df.join(corrections_df, list(table.key), "left_anti")
        new_df = reduce(DataFrame.unionByName, corrected_dfs, uncorrected_df)
    table.apply(
        with_sign(
            updates.indexed_applications(new_df) if name == APPLICATIONS else new_df
        )
    )
