"""Build territories for field investigators using k-means on latitude and longitude.

MLlib's k-means does not accept initial centers, and its own initialization depends on partitioning.
Seeding from the province centers guarantees a deterministic fit that is no worse than those centers.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.functions.geo import APP_POINT, PROVINCE_CENTER, is_valid_point
from loanatlas.operators.geocoding import with_origin_province
from loanatlas.scratch import checkpoint

_SEED_TILE_DEGREES = 0.05
_CONVERGENCE_TOLERANCE = 0.002


class _KMeansStep(NamedTuple):
    """Centers, their sum of squared errors, cluster means, and the cost reduction from updating."""

    centers: np.ndarray
    cost: float
    means: np.ndarray
    gain: float


def assign_territories(
    applications: DataFrame, provinces: DataFrame, k: int = 50
) -> DataFrame:
    """Assign each application with valid coordinates to the nearest of up to `k` fitted centers."""
    points = checkpoint(
        applications.filter(is_valid_point(APP_POINT)).selectExpr(
            "application_id",
            "coalesce(app_lat, 0) AS lat",
            "coalesce(app_lon, 0) AS lon",
        )
    )
    tiles = checkpoint(
        points.groupBy(
            *(F.floor(F.col(axis) / _SEED_TILE_DEGREES) for axis in ("lat", "lon"))
        )
        .agg(
            *alias_columns(
                size="count(*)", north=_exact_sum("lat"), east=_exact_sum("lon")
            )
        )
        .selectExpr(
            "size",
            "coalesce(north / size, 0) AS lat",
            "coalesce(east / size, 0) AS lon",
        )
    )
    step = _run_lloyd_step(
        points, _add_centers(tiles, _busiest_provinces(tiles, provinces, k), k)
    )
    while step.gain > _CONVERGENCE_TOLERANCE * step.cost + 1e-9:
        step = _run_lloyd_step(points, step.means)
    return _assign_nearest_center(points, step.centers).drop("lat", "lon")


def _assign_nearest_center(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add the nearest of `centers` as `territory`, `center_lat` and `center_lon`."""
    # Squared distance minus the point's squared norm, which is constant across centers.
    distances = ", ".join(
        f"{lat * lat + lon * lon}D - lat * {2 * lat}D - lon * {2 * lon}D"
        for lat, lon in centers.tolist()
    )
    lats, lons = (
        ", ".join(f"{degrees}D" for degrees in axis) for axis in centers.T.tolist()
    )
    nearest_idx = (
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )
    return points.withColumn("territory", F.expr(nearest_idx)).select(
        "*",
        *alias_columns(
            center_lat=f"array({lats})[territory]",
            center_lon=f"array({lons})[territory]",
        ),
    )


def _run_lloyd_step(points: DataFrame, centers: np.ndarray) -> _KMeansStep:
    """Run one iteration of Lloyd's algorithm over all points, collecting one row per territory."""
    dlat = "(lat - center_lat)"
    dlon = "(lon - center_lon)"
    totals = (
        _assign_nearest_center(points, centers)
        .groupBy("territory")
        .agg(
            *alias_columns(
                size="count(*)", north=_exact_sum(dlat), east=_exact_sum(dlon)
            ),
            *alias_columns(cost=_exact_sum(f"{dlat} * {dlat} + {dlon} * {dlon}")),
        )
    )
    means, cost, gain = centers.copy(), 0.0, 0.0
    for row in sorted(totals.collect()):
        means[row.territory] += (row.north / row.size, row.east / row.size)
        cost += row.cost
        gain += (row.north**2 + row.east**2) / row.size
    return _KMeansStep(centers, cost, means, gain)


def _busiest_provinces(tiles: DataFrame, provinces: DataFrame, k: int) -> np.ndarray:
    """Return up to `k` province centers, ranked by the number of points nearest to each."""
    geocoded = with_origin_province(tiles.toDF("size", *APP_POINT), provinces)
    point_counts = geocoded.groupBy("app_province").agg(
        *alias_columns(province="max(app_province)", points="sum(size)")
    )
    ranked = (
        provinces.filter(is_valid_point(PROVINCE_CENTER))
        .join(point_counts, "province", "left")
        .orderBy(F.desc("points"), "province")
    )
    return np.array(ranked.select(*PROVINCE_CENTER).take(k) or [(0.0, 0.0)])


def _add_centers(tiles: DataFrame, centers: np.ndarray, k: int) -> np.ndarray:
    """Extend `centers` up to `k`. Each pass scans all tiles and adds those with the highest loss.

    Each territory contributes one candidate tile per pass, which keeps new centers spread out.
    """
    loss = "size * (pow(lat - center_lat, 2) + pow(lon - center_lon, 2))"
    while len(centers) < k:
        by_territory = (
            _assign_nearest_center(tiles, centers)
            .filter(f"{loss} > 0")
            .groupBy("territory")
        )
        candidates = by_territory.agg(
            *alias_columns(tile=f"max(struct({loss}, lat, lon))")
        ).select("tile.*")
        num_to_add = min(k - len(centers), len(centers) // 4 + 1)
        new_centers = [
            tile[1:] for tile in sorted(candidates.collect(), reverse=True)[:num_to_add]
        ]
        if not new_centers:
            break
        centers = np.vstack([centers, new_centers])
    return centers


def _exact_sum(expr: str) -> str:
    return f"double(sum(CAST({expr} AS DECIMAL(28, 18))))"
