"""Report tables for BI tools, which depend on these exact column names and their order."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns, sum_columns
from loanatlas.functions.geo import PROVINCE_CENTER, Point, map_chart_columns
from loanatlas.operators.geocoding import map_coordinates
from loanatlas.operators.metrics import MEASURES, NON_PERFORMING


def _round_for_report(expr: str, scale: int = 4) -> str:
    # Round to 12 places first so that floating-point summation order cannot affect rounding ties.
    return f"round(round({expr}, 12), {scale})"


def build_report_measures(
    measures: Mapping[str, str], applications: str
) -> dict[str, str]:
    """Map the governed `measures` to the column names and precision used in reports."""
    return {
        "total_disbursed_idr": measures["total_disbursed"],
        "loans_funded": measures["num_loans_funded"],
        "active_borrowers": measures["active_borrowers"],
        "avg_loan_size_idr": _round_for_report(measures["avg_loan_size"], 0),
        "outstanding_principal_idr": measures["total_outstanding_principal"],
        "npl_ratio": _round_for_report(measures["npl_ratio"]),
        "par30": _round_for_report(measures["par30"]),
        "par90": _round_for_report(measures["par90"]),
        "approval_rate": _round_for_report(measures["approval_rate"]),
        "collection_rate": _round_for_report(measures["collection_rate"]),
        "avg_interest_rate_pa": _round_for_report(measures["avg_interest_rate"]),
        "fraud_rate": _round_for_report(measures["fraud_rate"]),
        "fraud_amount_idr": measures["fraud_amount"],
        "flagged_applications": measures["num_flagged_applications"],
        "applications": applications,
        "fraud_applications": measures["num_flagged_applications"],
    }


# The defaults aggregate row-level data. Pass other `measures` to report on pre-aggregated input.
_REPORT_MEASURES = build_report_measures(MEASURES, applications="count(*)")
_FRAUD_VOLUME = ("applications", "fraud_applications", "fraud_rate")
_MAP_COLUMNS = ("latitude", "longitude", "latlong")


def portfolio_overview(
    base: DataFrame, measures: Mapping[str, str] = _REPORT_MEASURES
) -> DataFrame:
    """Return one row of portfolio, credit risk, collection, approval and fraud measures."""
    return base.agg(*alias_columns(**measures)).drop(
        "applications", "fraud_applications"
    )


def disbursement_by_month(loans: DataFrame) -> DataFrame:
    """Aggregate loan amount, count, average size and outstanding principal by disbursement month."""
    return (
        loans.groupBy(F.trunc("disbursement_date", "month").alias("disbursement_month"))
        .agg(
            *_measure_columns("total_disbursed_idr", "loans_funded"),
            *_measure_columns("avg_loan_size_idr", "outstanding_principal_idr"),
        )
        .orderBy("disbursement_month")
    )


def portfolio_by_province(
    loans: DataFrame, customers: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Return portfolio totals and NPL ratio by home province, highest disbursed amount first.

    Loans are pre-aggregated per borrower, so a walk-in account cannot skew the join.
    """
    additive_measures = _measure_columns(
        "loans_funded", "total_disbursed_idr", "outstanding_principal_idr"
    )
    at_risk = f"coalesce(sum(outstanding_principal) FILTER (WHERE {NON_PERFORMING}), 0)"
    borrowers = (
        loans.groupBy("customer_id")
        .agg(*additive_measures, *alias_columns(at_risk=at_risk, borrowers="1L"))
        .join(customers.select("customer_id", "province"), "customer_id")
    )
    return portfolio_of_borrowers(borrowers, provinces)


def portfolio_of_borrowers(subtotals: DataFrame, provinces: DataFrame) -> DataFrame:
    """Build the `portfolio_by_province` report from `subtotals` of disjoint borrower groups."""
    additive_measures = (
        "loans_funded",
        "borrowers",
        "total_disbursed_idr",
        "outstanding_principal_idr",
    )
    npl_ratio = _round_for_report(
        "try_divide(sum(at_risk), sum(outstanding_principal_idr))"
    )
    totals = subtotals.groupBy("province").agg(
        *sum_columns(additive_measures), *alias_columns(npl_ratio=npl_ratio)
    )
    return _with_map_coordinates(totals, provinces, ranked_by="total_disbursed_idr")


def province_choropleth(
    base: DataFrame,
    provinces: DataFrame,
    measures: Mapping[str, str] = _REPORT_MEASURES,
) -> DataFrame:
    """Aggregate fraud, lending and portfolio at risk by home province, highest fraud rate first."""
    lending = (
        "loans_funded",
        "total_disbursed_idr",
        "outstanding_principal_idr",
        "par90",
    )
    totals = base.groupBy("province").agg(
        *_measure_columns(*_FRAUD_VOLUME, *lending, of=measures)
    )
    return _with_map_coordinates(totals, provinces, ranked_by="fraud_rate")


def fraud_by_province(
    signals: DataFrame,
    provinces: DataFrame,
    measures: Mapping[str, str] = _REPORT_MEASURES,
) -> DataFrame:
    """Aggregate fraud measures by application province, highest fraud count first."""
    fraud_measures = _measure_columns(*_FRAUD_VOLUME, "fraud_amount_idr", of=measures)
    # Derive `province` as an aggregate so the join's null filter does not repeat the geocoding.
    totals = signals.groupBy("app_province").agg(
        *alias_columns(province="max(app_province)"), *fraud_measures
    )
    return _with_map_coordinates(
        totals.drop("app_province"), provinces, ranked_by="fraud_applications"
    )


def fraud_by_month(applications: DataFrame) -> DataFrame:
    """Aggregate volume, fraud count, fraud rate and requested fraud amount by application month."""
    return (
        applications.groupBy(
            F.trunc("application_date", "month").alias("application_month")
        )
        .agg(*_measure_columns(*_FRAUD_VOLUME, "fraud_amount_idr"))
        .orderBy("application_month")
    )


def impossible_travel(signals: DataFrame) -> DataFrame:
    """Return applications flagged for impossible travel, highest implied speed first."""
    return (
        signals.filter("impossible_travel_flag")
        .select(
            "application_id",
            "customer_id",
            "event_ts",
            "prev_event_ts",
            *alias_columns(
                distance_km="travel_km_from_prev", hours_between="hours_from_prev"
            ),
            "implied_speed_kmh",
            *alias_columns(
                home_province="province", application_province="app_province"
            ),
            *alias_columns(requested_amount_idr="requested_amount"),
            "device_id",
            "ip_country",
        )
        .orderBy(F.desc("implied_speed_kmh"), "application_id")
    )


def fraud_hotspots(hotspots: DataFrame) -> DataFrame:
    """Format the output of `hotspots.fraud_hotspots` for a bubble map."""
    return hotspots.select(
        F.col("hex_res7").alias("hex_cell"),
        "province",
        *map_chart_columns(Point("cell_lat", "cell_lon")),
        *alias_columns(applications="num_applications", fraud_applications="num_fraud"),
        "fraud_rate",
    ).orderBy(F.desc("fraud_applications"), "hex_cell")


def hotspots_kring(neighborhoods: DataFrame) -> DataFrame:
    """Format the output of `hotspots.kring_hotspots` for a bubble map.

    `applications` counts only the cell itself, while the fraud measures cover its whole k-ring, so
    `fraud_applications` can exceed `applications`.
    """
    return neighborhoods.select(
        "hex_cell",
        *_MAP_COLUMNS,
        F.col("cell_applications").alias("applications"),
        "kring_applications",
        *alias_columns(fraud_applications="kring_fraud", fraud_rate="kring_fraud_rate"),
    ).orderBy(F.desc("fraud_applications"), "hex_cell")


def distance_bands(bands: DataFrame) -> DataFrame:
    """Format the output of `distances.distance_bands` for a bar chart."""
    return bands.orderBy("band_order").drop("band_order", "max_distance_km")


def fraud_rings(clusters: DataFrame) -> DataFrame:
    """Format the output of `devices.device_ring_clusters` as a ranked table."""
    trailing_columns = ["bbox_span_km", "latlong", "total_requested_idr"]
    leading_columns = clusters.drop("latitude", "longitude", *trailing_columns).columns
    ranked = clusters.orderBy(
        F.desc("num_customers"), F.desc("bbox_span_km"), "device_id"
    )
    return ranked.select(*leading_columns, *trailing_columns)


def _measure_columns(
    *names: str, of: Mapping[str, str] = _REPORT_MEASURES
) -> list[Column]:
    return alias_columns(**{name: of[name] for name in names})


def _with_map_coordinates(
    totals: DataFrame, provinces: DataFrame, ranked_by: str
) -> DataFrame:
    """Add map coordinates after `province`, dropping rows with an unknown province."""
    coordinates = map_coordinates(provinces, PROVINCE_CENTER).select(
        "province", *_MAP_COLUMNS
    )
    return coordinates.join(totals, "province").orderBy(F.desc(ranked_by), "province")
