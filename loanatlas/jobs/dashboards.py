"""Refresh the datasets used by the portfolio and fraud dashboards."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.jobs import views
from loanatlas.jobs.definitions import DASHBOARD_VIEWS
from loanatlas.operators import kpis
from loanatlas.sources.namespace import Namespace
from loanatlas.sources.tables import LendingTables


class _Chart(NamedTuple):
    dataset: str
    label: str
    value: str
    ranked: bool = False


class _Panel(NamedTuple):
    view: str
    item: str
    measures: tuple[str, ...]


_LENDING_CHARTS = {
    "monthly": _Chart("kpi_monthly_disbursement", "mth", "disbursed_bn"),
    "province": _Chart(
        "kpi_province_exposure", "province", "disbursed_bn", ranked=True
    ),
    "npl_product": _Chart("kpi_npl_by_product", "product", "npl_pct"),
    "channel": _Chart(
        "kpi_approval_by_channel", "channel", "approval_pct", ranked=True
    ),
    "status": _Chart("kpi_loan_status_mix", "status", "loans"),
}

_VOLUME_MEASURES = ("applications", "fraud_applications", "fraud_rate")
_FRAUD_PANELS = {
    "totals": _Panel(
        "vw_ls_portfolio_overview",
        "'all'",
        ("flagged_applications", "fraud_rate", "fraud_amount_idr"),
    ),
    "hotspot_map": _Panel("vw_ls_fraud_hotspots", "hex_cell", _VOLUME_MEASURES),
    "provinces": _Panel(
        "vw_ls_fraud_by_province", "province", (*_VOLUME_MEASURES, "fraud_amount_idr")
    ),
    "impossible_travel": _Panel(
        "vw_ls_impossible_travel",
        "application_id",
        ("distance_km", "hours_between", "implied_speed_kmh"),
    ),
    "device_rings": _Panel(
        "vw_ls_fraud_rings",
        "device_id",
        ("num_customers", "num_applications", "fraud_rate", "bbox_span_km"),
    ),
    "distance_bands": _Panel("vw_ls_distance_bands", "distance_band", _VOLUME_MEASURES),
    "monthly_trend": _Panel(
        "vw_ls_fraud_by_month",
        "application_month",
        (*_VOLUME_MEASURES, "fraud_amount_idr"),
    ),
}


def refresh_lending_dashboard(tables: LendingTables, namespace: Namespace) -> DataFrame:
    """Publish the six `kpi_` datasets and return the data points for the five charts."""
    views.publish_views(tables, namespace, DASHBOARD_VIEWS)
    chart_dfs = (
        kpis.chart_series(namespace.read(dataset), *series_args).select(
            F.lit(name).alias("chart"), "*"
        )
        for name, (dataset, *series_args) in _LENDING_CHARTS.items()
    )
    return reduce(DataFrame.union, chart_dfs)


def refresh_fraud_dashboard(tables: LendingTables, namespace: Namespace) -> DataFrame:
    """Publish the fraud dashboard's seven report views and return its data in long format.

    The result has one row per `panel`, `item` and `measure`, with `latlong` set for map items.
    """
    views.publish_views(
        tables, namespace, [panel.view for panel in _FRAUD_PANELS.values()]
    )
    panel_dfs = (
        _unpivot_panel(name, panel, namespace.read(panel.view))
        for name, panel in _FRAUD_PANELS.items()
    )
    return reduce(DataFrame.union, panel_dfs)


def _unpivot_panel(name: str, panel: _Panel, df: DataFrame) -> DataFrame:
    ids = {
        "panel": F.lit(name),
        "item": f"string({panel.item})",
        "latlong": "latlong" if "latlong" in df.columns else "string(NULL)",
    }
    values = {measure: f"double({measure})" for measure in panel.measures}
    return df.select(*alias_columns(**ids, **values)).unpivot(
        list(ids), list(values), "measure", "value"
    )
