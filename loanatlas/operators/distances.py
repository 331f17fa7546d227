"""Fraud metrics by distance between an application and the borrower's home."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.functions.geo import APP_POINT, HOME_POINT, distance_km
from loanatlas.functions.rates import FRAUD_COUNT, published_rate, ratio

BAND_EDGES_KM = (10, 50, 150, 500)


def distance_bands(
    signals: DataFrame, edges: Sequence[float] = BAND_EDGES_KM
) -> DataFrame:
    """Aggregate volume and fraud per `home_distance_km` band, nearest first.

    Upper bounds are exclusive. Null distances fall in the last band.
    """
    counts = alias_columns(n="1L", frauds="int(is_fraud IS TRUE)")
    return bands_of_counts(signals.select("home_distance_km", *counts), edges)


def bands_of_counts(
    counts: DataFrame, edges: Sequence[float] = BAND_EDGES_KM
) -> DataFrame:
    """Compute `distance_bands` from pre-aggregated application (`n`) and fraud (`frauds`) counts."""
    labels = [f"{low}-{high} km" for low, high in pairwise((0, *edges))] + [
        f"{edges[-1]}+ km"
    ]
    # Integer hundredths sum exactly, so the mean does not depend on row order.
    sum_hundredths = "sum(n * bigint(rint(home_distance_km * 100)))"
    non_null_count = "sum(IF(home_distance_km IS NULL, 0, n))"
    band = _band_number("home_distance_km", "<", edges)
    return (
        counts.withColumn("band_order", band)
        .groupBy("band_order", _band_label(labels, "band_order"))
        .agg(
            *alias_columns(
                applications="sum(n)",
                fraud_applications="sum(frauds)",
                fraud_rate=published_rate("sum(frauds)", "sum(n)"),
                avg_distance_km=ratio(sum_hundredths, non_null_count, 0) / 100,
                max_distance_km="max(home_distance_km)",
            )
        )
        .orderBy("band_order")
    )


def coarse_distance_bands(
    applications: DataFrame,
    customers: DataFrame,
    near_km: float = 10,
    far_km: float = 50,
) -> DataFrame:
    """Aggregate fraud into near, regional and far (or unknown) bands; upper bounds are inclusive."""
    labels = [f"<={near_km}km", f"{near_km}-{far_km}km", f">{far_km}km"]
    return (
        applications.join(customers.select("customer_id", *HOME_POINT), "customer_id")
        .withColumn("distance", distance_km(APP_POINT, HOME_POINT))
        .withColumn("band", _band_number("distance", "<=", (near_km, far_km)))
        .groupBy(_band_label(labels, "band"))
        .agg(
            *alias_columns(
                total_apps="count(*)",
                fraud_count=FRAUD_COUNT,
                fraud_rate=ratio(FRAUD_COUNT, "count(*)"),
            )
        )
    )


def distance_quantiles(distances: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return the approximate p50, p90 and p99 of `home_distance_km` per home province and label.

    Each is an observed value whose rank error is at most the group size divided by `accuracy`.
    """
    percentiles = (
        f"percentile_approx(home_distance_km, array(0.5, 0.9, 0.99), {accuracy})"
    )
    return (
        distances.groupBy("province", "is_fraud")
        .agg(*alias_columns(applications="count(home_distance_km)", km=percentiles))
        .filter("applications > 0")
        .selectExpr(
            "* EXCEPT (km)", "km[0] AS p50_km", "km[1] AS p90_km", "km[2] AS p99_km"
        )
    )


def _band_number(distance: str, comparison: str, edges: Sequence[float]) -> Column:
    if not edges or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"Band edges must rise, got {edges}")
    when_clauses = (
        f"WHEN {distance} {comparison} {edge} THEN {n}"
        for n, edge in enumerate(edges, 1)
    )
    return F.expr(f"CASE {' '.join(when_clauses)} ELSE {len(edges) + 1} END")


def _band_label(labels: list[str], band_column: str) -> Column:
    return F.element_at(F.lit(labels), F.col(band_column)).alias("distance_band")
