"""Spatial proximity joins, implemented as equi-joins on a 3D grid of cubes.

Cubes in Earth-centred coordinates have the same size everywhere, so the poles and the date line
need no special handling. One side of a join is keyed by its own cube; the other is replicated to
the few cubes that its search radius overlaps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.clock import seconds_between, time_slot
from loanatlas.functions.columns import alias_columns, prefix_columns
from loanatlas.functions.geo import (
    APP_POINT,
    Point,
    cartesian,
    distance_km,
    is_valid_point,
)
from loanatlas.operators.skew import PAIRING_ROWS_PER_SHARD, hot_keys, lookup
from loanatlas.scratch import checkpoint, write_through

COLOCATION_INPUTS = ("customer_id", "device_id", "event_ts", *APP_POINT)

_CUBE = ["cube_x", "cube_y", "cube_z"]
_OTHER_POINT = Point("other_app_lat", "other_app_lon")


def colocated_applications(
    applications: DataFrame,
    radius_km: float = 0.25,
    minutes: int = 30,
    rows_per_shard: int = PAIRING_ROWS_PER_SHARD,
) -> DataFrame:
    """Return all pairs of applications by different customers within `radius_km` and `minutes`."""
    points = checkpoint(
        applications.filter(
            f"customer_id IS NOT NULL AND {is_valid_point(APP_POINT)}"
        ).select("application_id", *COLOCATION_INPUTS, *cartesian(APP_POINT))
    )
    cube_km = 6 * radius_km
    slot_seconds = 2 * 60 * minutes
    window = f"INTERVAL {minutes} MINUTES"
    slot = time_slot("event_ts", slot_seconds)
    bucket = F.xxhash64(*_CUBE, "slot").alias("bucket")
    earlier = (
        _with_cube(points, cube_km)
        .withColumn("slot", slot)
        .select(bucket, *points.columns)
    )
    lookback_slots = F.sequence(time_slot(f"event_ts - {window}", slot_seconds), slot)
    later = _explode_nearby_cubes(
        points.withColumn("slot", F.explode(lookback_slots)), cube_km, radius_km
    ).select(bucket, *prefix_columns("other_", points.columns))
    return (
        _pair_customers(earlier, later, rows_per_shard)
        .filter(within_radius(radius_km))
        .filter(f"""other_event_ts <= event_ts + {window} AND (event_ts < other_event_ts
            OR event_ts = other_event_ts AND application_id < other_application_id)""")
        .select(
            *alias_columns(
                first_application_id="application_id",
                second_application_id="other_application_id",
                gap_seconds=seconds_between("event_ts", "other_event_ts"),
                distance_m=F.round(distance_km(APP_POINT, _OTHER_POINT) * 1000, 1),
                same_device="(device_id = other_device_id) IS TRUE",
            )
        )
    )


def find_neighbors(
    query_points: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Join each query point to all `points` within `radius_km`, prefixing their columns `other_`.

    Both inputs must have `app_lat`, `app_lon` and the `cartesian` columns. The cost is linear in
    `points` regardless of their density, as long as `query_points` are sparse.
    """
    cube_km = 2 * radius_km
    replicated = _explode_nearby_cubes(query_points, cube_km, radius_km)
    candidates = _with_cube(points, cube_km).select(
        *_CUBE, *prefix_columns("other_", points.columns)
    )
    return (
        replicated.join(candidates, _CUBE).filter(within_radius(radius_km)).drop(*_CUBE)
    )


def within_radius(radius_km: float) -> Column:
    """Return whether the great-circle distance to the `other_` point is at most `radius_km`.

    Chord length never exceeds arc length, so it filters out most pairs without trigonometry.
    """
    squared_chord = " + ".join(
        f"({axis} - other_{axis}) * ({axis} - other_{axis})" for axis in "xyz"
    )
    is_candidate = F.expr(f"{squared_chord} <= {pad_radius(radius_km) ** 2}D")
    return F.when(
        is_candidate, distance_km(APP_POINT, _OTHER_POINT) <= radius_km
    ).otherwise(False)


def pad_radius(radius_km: float) -> float:
    """Pad a search radius to allow for floating-point error in the coordinates."""
    return radius_km + 1e-8


def _with_cube(points: DataFrame, cube_km: float) -> DataFrame:
    return points.selectExpr(
        "*", *(f"floor({axis} / {cube_km}D) AS cube_{axis}" for axis in "xyz")
    )


def _explode_nearby_cubes(
    points: DataFrame, cube_km: float, radius_km: float
) -> DataFrame:
    for axis in "xyz":
        low, high = (
            f"floor(({axis} {sign} {pad_radius(radius_km)}D) / {cube_km}D)"
            for sign in "-+"
        )
        points = points.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS cube_{axis}"
        )
    return points


def _pair_customers(
    earlier: DataFrame, later: DataFrame, rows_per_shard: int
) -> DataFrame:
    """Join on `bucket`, keeping only pairs of different customers.

    Skewed buckets are salted across several shards. The most frequent customer in each, such as a
    shop's walk-in account, gets separate negative shard IDs. Its own rows in `later` skip those
    shards, so its self-pairs are never generated.
    """
    skewed_buckets = hot_keys(
        earlier.groupBy("bucket").count(), "count", rows_per_shard
    )
    bucket_stats = write_through(
        lookup(earlier, skewed_buckets.drop("count"), ["bucket"])
        .groupBy("bucket", "shards", "customer_id")
        .count()
        .groupBy("bucket", "shards")
        .agg(*alias_columns(busiest="max(struct(count, customer_id)).customer_id"))
    )
    salt = "pmod(xxhash64(application_id), coalesce(shards, 1))"
    first_shard = "IF(other_customer_id != busiest, -shards, 0)"
    salted = earlier.join(bucket_stats, "bucket", "left").selectExpr(
        *earlier.columns, f"IF(customer_id = busiest, -1 - {salt}, {salt}) AS shard"
    )
    replicated = later.join(bucket_stats, "bucket", "left").selectExpr(
        *later.columns,
        f"explode(sequence({first_shard}, coalesce(shards, 1) - 1)) AS shard",
    )
    return salted.join(replicated, ["bucket", "shard"]).filter(
        "customer_id != other_customer_id"
    )
