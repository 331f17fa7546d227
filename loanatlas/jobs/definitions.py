"""Definitions of the published views: their contents, dependencies and refresh strategies."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanatlas.jobs import upkeep
from loanatlas.jobs.rules import RULES
from loanatlas.jobs.upkeep import REPAYMENT_TOTALS
from loanatlas.operators import (
    devices,
    distances,
    hotspots,
    metrics,
    reports,
    signals,
    subtotals,
)
from loanatlas.sources.monthly import MonthlyTable
from loanatlas.sources.schemas import (
    APPLICATIONS,
    CUSTOMERS,
    LOANS,
    PRODUCTS,
    PROVINCES,
    REPAYMENTS,
)

SIGNALS = "vw_fraud_signals"
METRIC_BASE = "vw_metric_base"
LOAN_SUBTOTALS = "loan_subtotals"
BORROWER_SUBTOTALS = "borrower_subtotals"
APPLICATION_SUBTOTALS = "application_subtotals"
CELL_SUBTOTALS = "cell_subtotals"
ORIGIN_SUBTOTALS = "origin_subtotals"
DISTANCE_SUBTOTALS = "distance_subtotals"
METRIC_SUBTOTALS = "metric_subtotals"


class IncrementalRefresh(NamedTuple):
    """A refresh function from `upkeep`, with the view's unique `key` and `day` for partitioning."""

    follow: Callable[[MonthlyTable, upkeep.Changes], DataFrame]
    key: tuple[str, ...]
    day: str | None = None


class View(NamedTuple):
    """A materialized view. `build` is called with `inputs`: tables, other views or the rules.

    A view without `upkeep` is fully rebuilt when an input changes. Built-in views of that kind
    therefore read subtotals instead of the fact tables, the signals or the metric base.
    """

    description: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    order_by: str = ""
    upkeep: IncrementalRefresh | None = None
    query: str | None = None


def _aggregate_view(
    description: str, aggregation: subtotals.Subtotals, source: str
) -> View:
    refresh = IncrementalRefresh(
        partial(upkeep.of_subtotals, aggregation), aggregation.key
    )
    inputs = (source, CUSTOMERS) if aggregation.trait else (source,)
    return View(description, aggregation.of, inputs, upkeep=refresh)


def _group_refresh(
    key: str, build: Callable[[DataFrame, signals.FraudRules], DataFrame]
) -> IncrementalRefresh:
    return IncrementalRefresh(partial(upkeep.of_groups, build), (key,))


def _build_device_rings(rows: DataFrame, rules: signals.FraudRules) -> DataFrame:
    # Safe to pre-filter: a device never has more customers in the signals than in all applications.
    candidates_df = rows.filter(f"device_customer_count >= {rules.ring_customers}")
    return devices.device_ring_clusters(candidates_df, rules.ring_customers)


# Intermediate aggregates that let downstream views avoid scanning the fact tables.
INTERMEDIATE_VIEWS = {
    REPAYMENT_TOTALS: View(
        "Money paid and billed on each loan.",
        upkeep.repayment_totals,
        (REPAYMENTS,),
        upkeep=IncrementalRefresh(
            upkeep.of_repayment_totals, ("loan_id",), upkeep.LAST_DUE
        ),
    ),
    LOAN_SUBTOTALS: _aggregate_view(
        "Sums of loans by month, product, status and province.",
        subtotals.OF_LOANS,
        LOANS,
    ),
    APPLICATION_SUBTOTALS: _aggregate_view(
        "Sums of applications by month and channel.",
        subtotals.OF_APPLICATIONS,
        APPLICATIONS,
    ),
    BORROWER_SUBTOTALS: _aggregate_view(
        "Borrowers and the sums of their loans by province.",
        subtotals.OF_BORROWERS,
        LOANS,
    ),
    CELL_SUBTOTALS: _aggregate_view(
        "Applications and fraud by cell.", subtotals.OF_CELLS, APPLICATIONS
    ),
    ORIGIN_SUBTOTALS: _aggregate_view(
        "Screened applications and fraud by origin province.",
        subtotals.OF_ORIGINS,
        SIGNALS,
    ),
    DISTANCE_SUBTOTALS: _aggregate_view(
        "Screened applications and fraud by distance from home.",
        subtotals.OF_DISTANCES,
        SIGNALS,
    ),
    METRIC_SUBTOTALS: _aggregate_view(
        "The parts of every measure by home province.",
        subtotals.METRIC_BASE_SUBTOTALS,
        METRIC_BASE,
    ),
}

VIEWS = {
    SIGNALS: View(
        "Each screened application with its four fraud flags.",
        lambda *inputs: signals.fraud_signals(*inputs[:-1], rules=inputs[-1]),
        (APPLICATIONS, CUSTOMERS, PROVINCES, RULES),
        upkeep=IncrementalRefresh(
            upkeep.of_signals, ("application_id",), "application_date"
        ),
    ),
    METRIC_BASE: View(
        "Each application with its customer, product, loan and repayment totals.",
        metrics.base_from_totals,
        (APPLICATIONS, CUSTOMERS, PRODUCTS, PROVINCES, LOANS, REPAYMENT_TOTALS),
        upkeep=IncrementalRefresh(
            upkeep.of_metric_base, ("application_id", "loan_id"), "application_date"
        ),
    ),
    "vw_geo_hotspots_kring": View(
        "Fraud in each cell together with its six neighbours.",
        subtotals.kring_hotspots,
        (CELL_SUBTOTALS,),
        "kring_fraud DESC",
    ),
    "vw_ls_disbursement_by_month": View(
        "Time series of payouts.",
        subtotals.disbursement_by_month,
        (LOAN_SUBTOTALS,),
        "disbursement_month",
    ),
    "vw_ls_portfolio_by_province": View(
        "Map of the loan book by home province.",
        subtotals.portfolio_by_province,
        (BORROWER_SUBTOTALS, PROVINCES),
        "total_disbursed_idr DESC",
    ),
    "vw_ls_fraud_by_month": View(
        "Time series of fraud.",
        subtotals.fraud_by_month,
        (APPLICATION_SUBTOTALS,),
        "application_month",
    ),
    "vw_fraud_hotspots": View(
        "The cells that hold fraud.",
        hotspots.fraud_hotspots,
        (SIGNALS,),
        "num_fraud DESC",
        _group_refresh("hex_res7", lambda rows, _: hotspots.fraud_hotspots(rows)),
    ),
    "vw_geo_province_choropleth": View(
        "Fraud, volume and risk by home province.",
        subtotals.province_choropleth,
        (METRIC_SUBTOTALS, PROVINCES),
        "fraud_rate DESC",
    ),
    "vw_geo_distance_bands": View(
        "Fraud by distance from home.",
        distances.bands_of_counts,
        (DISTANCE_SUBTOTALS,),
        "band_order",
    ),
    "vw_geo_device_ring_clusters": View(
        "Size, position and spread of each device ring.",
        _build_device_rings,
        (SIGNALS, RULES),
        "num_customers DESC, bbox_span_km DESC",
        _group_refresh("device_id", _build_device_rings),
    ),
    "vw_ls_portfolio_overview": View(
        "One row of figures for scorecards.",
        subtotals.portfolio_overview,
        (METRIC_SUBTOTALS,),
    ),
    "vw_ls_fraud_by_province": View(
        "Map of fraud by the province applied from.",
        subtotals.fraud_by_province,
        (ORIGIN_SUBTOTALS, PROVINCES),
        "fraud_applications DESC",
    ),
    "vw_ls_impossible_travel": View(
        "Table of impossible journeys.",
        reports.impossible_travel,
        (SIGNALS,),
        "implied_speed_kmh DESC",
        _group_refresh(
            "application_id", lambda rows, _: reports.impossible_travel(rows)
        ),
    ),
    "vw_ls_fraud_hotspots": View(
        "Bubble map of the cells that hold fraud.",
        reports.fraud_hotspots,
        ("vw_fraud_hotspots",),
        "fraud_applications DESC",
    ),
    "vw_ls_hotspots_kring": View(
        "Bubble map of smoothed fraud density.",
        reports.hotspots_kring,
        ("vw_geo_hotspots_kring",),
        "fraud_applications DESC",
    ),
    "vw_ls_distance_bands": View(
        "Bar chart of fraud by distance from home.",
        reports.distance_bands,
        ("vw_geo_distance_bands",),
        "avg_distance_km NULLS LAST",
    ),
    "vw_ls_fraud_rings": View(
        "Table of device rings.",
        reports.fraud_rings,
        ("vw_geo_device_ring_clusters",),
        "num_customers DESC, bbox_span_km DESC",
    ),
}

DASHBOARD_VIEWS = {
    "kpi_snapshot": View(
        "The six headline counters.",
        subtotals.snapshot,
        (BORROWER_SUBTOTALS, APPLICATION_SUBTOTALS),
    ),
    "kpi_monthly_disbursement": View(
        "Billions paid out by month.",
        subtotals.monthly_disbursement,
        (LOAN_SUBTOTALS,),
        "mth",
    ),
    "kpi_province_exposure": View(
        "Billions paid out and owed by province.",
        subtotals.province_exposure,
        (LOAN_SUBTOTALS,),
    ),
    "kpi_npl_by_product": View(
        "Non-performing percentage by tenor.",
        subtotals.npl_by_product,
        (LOAN_SUBTOTALS, PRODUCTS),
    ),
    "kpi_approval_by_channel": View(
        "Approval percentage by channel.",
        subtotals.approval_by_channel,
        (APPLICATION_SUBTOTALS,),
    ),
    "kpi_loan_status_mix": View(
        "Loans by status.", subtotals.loan_status_mix, (LOAN_SUBTOTALS,)
    ),
}

BUILT_IN_VIEWS = INTERMEDIATE_VIEWS | VIEWS | DASHBOARD_VIEWS
REPORT_VIEWS = tuple(name for name in VIEWS if name.startswith("vw_ls_"))
