"""Reverse geocoding by nearest-neighbour search over a set of sites, with no distance limit.

The nearest site is the one whose unit vector from the Earth's centre has the largest dot product
with the point's. Sites within rounding error of the maximum are tied; ties go to the smallest id.
"""

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.functions.geo import (
    APP_POINT,
    DISTRICT_SEAT,
    EARTH_RADIUS_KM,
    PROVINCE_CENTER,
    Point,
    cartesian,
    distance_km,
    map_chart_columns,
    unit_vector,
    is_valid_point,
)
from loanatlas.operators.skew import lookup
from loanatlas.scratch import checkpoint

MAX_INLINE_SITES = 40

# Tile widths in degrees, coarse to fine. Each evenly divides the previous width.
_TILE_DEGREES = (16.0, 2.0, 1 / 4, 1 / 32)
_TILE = ["row", "column"]
_AXES = ("unit_x", "unit_y", "unit_z")
_ROUNDING_ERROR = 1e-15


def map_coordinates(df: DataFrame, point: Point = APP_POINT) -> DataFrame:
    """Add `latitude`, `longitude` and `latlong` for map charts; null for an invalid point."""
    validated_point = Point(
        *(f"IF({is_valid_point(point)}, {degrees}, NULL)" for degrees in point)
    )
    return df.select("*", *map_chart_columns(validated_point))


def with_origin_province(applications: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add `app_province`, the province with the nearest centre; null for an invalid point.

    A short list of provinces is inlined into the query plan, avoiding a join and a shuffle.
    A longer list uses `with_nearest_site`. Both paths perform bit-identical arithmetic.
    """
    centers = provinces.filter(is_valid_point(PROVINCE_CENTER)).select(
        "province", *PROVINCE_CENTER
    )
    inline_sites = centers.selectExpr("province", *unit_vector(PROVINCE_CENTER)).take(
        MAX_INLINE_SITES + 1
    )
    if len(inline_sites) <= MAX_INLINE_SITES:
        return _with_nearest_of_few(
            applications, APP_POINT, sorted(inline_sites), "app_province"
        )
    geocoded = with_nearest_site(
        applications, APP_POINT, centers, "province", PROVINCE_CENTER
    )
    return geocoded.withColumn("app_province", F.col("nearest.site")).drop("nearest")


def nearest_district(applications: DataFrame, districts: DataFrame) -> DataFrame:
    """Return each application's nearest district seat and the distance to it."""
    geocoded = with_nearest_site(
        applications, APP_POINT, districts, "district_id", DISTRICT_SEAT
    )
    distance = distance_km(APP_POINT, Point("nearest.lat", "nearest.lon"))
    return geocoded.select(
        "application_id",
        *alias_columns(
            district_id="nearest.site", seat_distance_km=F.round(distance, 2)
        ),
    )


def with_nearest_site(
    df: DataFrame, point: Point, sites: DataFrame, site_id: str, site_point: Point
) -> DataFrame:
    """Add the struct `nearest` with the closest `site` and its `lat` and `lon`.

    Ties go to the smallest id. Each occupied map tile gets a list of candidate sites that could be
    nearest to a point in it, so a row is compared with one or two sites rather than all of them.
    """
    finest_width = _TILE_DEGREES[-1]
    tiled = df.select(
        "*",
        *alias_columns(
            row=f"IF({is_valid_point(point)}, floor({point.lat} / {finest_width}D), NULL)",
            column=f"IF({is_valid_point(point)}, floor({point.lon} / {finest_width}D), NULL)",
        ),
    )
    positions = (
        sites.filter(is_valid_point(site_point))
        .groupBy(*alias_columns(lat=site_point.lat, lon=site_point.lon))
        .agg(F.min(site_id).alias("site"))
        .select("*", *_unit_vector_columns(Point("lat", "lon")))
    )
    occupied_tiles = checkpoint(tiled.select(*_TILE).dropna().distinct())
    candidates_by_tile = (
        _candidate_sites(occupied_tiles, positions)
        .groupBy(*_TILE)
        .agg(F.collect_list(F.struct("site", "lat", "lon", *_AXES)).alias("shortlist"))
    )
    similarity = _dot_product([f"s.{axis}" for axis in _AXES])
    tie_threshold = _tie_threshold(f"transform(shortlist, s -> {similarity})")
    tie_breaker = (
        f"tied_from -> array_min(filter(shortlist, s -> {similarity} >= tied_from))"
    )
    return (
        lookup(tiled, candidates_by_tile, _TILE, "left")
        .select("*", *_unit_vector_columns(point))
        .select(
            *df.columns,
            *alias_columns(
                nearest=f"transform(array({tie_threshold}), {tie_breaker})[0]"
            ),
        )
    )


def _with_nearest_of_few(
    df: DataFrame, point: Point, sites: list[Row], output_column: str
) -> DataFrame:
    """Add the nearest site's id. `sites` holds rows of an id and a unit vector, sorted by id."""
    if not sites:
        return df.withColumn(output_column, F.lit(None).cast("string"))
    scores = (_dot_product([f"{axis!r}D" for axis in site[1:]]) for site in sites)
    similarities = f"array({', '.join(scores)})"
    best_position = f"int(array_position({similarities}, array_max({similarities})))"
    # Only ties need the interpreted `transform`. Referencing each column twice also prevents the
    # optimiser from inlining its expression into the lambda.
    has_tie = "array_max(slice(closeness, 1, best - 1)) >= tied_from"
    first_tied_position = (
        "int(array_position(transform(closeness, score -> score >= tied_from), true))"
    )
    nearest_index = f"IF({has_tie}, {first_tied_position}, best) - IF({is_valid_point(point)}, 1, NULL)"
    return (
        df.select("*", *_unit_vector_columns(point))
        .select(
            "*",
            *alias_columns(
                closeness=similarities,
                best=best_position,
                tied_from=_tie_threshold(similarities),
            ),
        )
        .withColumn(
            output_column,
            F.get(F.lit([site[0] for site in sites]), F.expr(nearest_index)),
        )
        .drop(*_AXES, "closeness", "best", "tied_from")
    )


def _tie_threshold(scores: str) -> str:
    """Return SQL for the lowest similarity that ties with the maximum of the `scores` array."""
    return f"array_max({scores}) - {_ROUNDING_ERROR}D"


def _unit_vector_columns(point: Point) -> list[Column]:
    # Make the columns non-nullable to avoid a null check per term in the generated code.
    return alias_columns(
        **{
            axis: f"coalesce({component}, 0D)"
            for axis, component in zip(_AXES, unit_vector(point))
        }
    )


def _dot_product(site_vector: list[str]) -> str:
    """Return SQL for the dot product of a row's `_unit_vector_columns` and `site_vector`."""
    return " + ".join(
        f"{axis} * {component}" for axis, component in zip(_AXES, site_vector)
    )


def _candidate_sites(occupied_tiles: DataFrame, positions: DataFrame) -> DataFrame:
    """Pair each finest-level occupied tile with the sites that could be nearest to a point in it.

    All sites start as candidates for the coarsest occupied tiles (288 cover the globe). Each level
    prunes its candidates and passes the rest to its occupied subtiles.
    """

    def get_tiles(width: float) -> DataFrame:
        factor = width / _TILE_DEGREES[-1]
        return occupied_tiles.select(*_parent_tile_columns(factor)).distinct()

    root_tiles = (
        get_tiles(_TILE_DEGREES[0]).agg(F.collect_list(F.struct(*_TILE))).scalar()
    )
    sites = positions.select("*", *cartesian(Point("lat", "lon")))
    candidates = sites.withColumn("top", root_tiles).select(
        *sites.columns, F.inline("top")
    )
    candidates = _prune_dominated_sites(candidates, _TILE_DEGREES[0])
    for parent_width, width in zip(_TILE_DEGREES, _TILE_DEGREES[1:]):
        subtiles = get_tiles(width).select(
            *_parent_tile_columns(parent_width / width),
            F.struct(*_TILE).alias("subtile"),
        )
        subtile_candidates = subtiles.join(candidates, _TILE).select(
            "subtile.*", *sites.columns
        )
        candidates = _prune_dominated_sites(subtile_candidates, width)
    return candidates


def _parent_tile_columns(factor: float) -> list[Column]:
    return alias_columns(**{axis: f"floor(`{axis}` / {factor}D)" for axis in _TILE})


def _prune_dominated_sites(candidates: DataFrame, width: float) -> DataFrame:
    """Drop sites that are farther from every point in a tile than the site nearest its centre.

    A site is dominated when the plane bisecting the two sites is farther from the centre than the
    tile's radius: half its diagonal at the equator, where tiles are largest.
    """
    tile_center = Point(*(f"(`{axis}` + 0.5D) * {width}D" for axis in _TILE))
    tile_radius_km = 1.001 * EARTH_RADIUS_KM * math.radians(width) / math.sqrt(2)
    chord_km = "sqrt(pow(best.x - x, 2) + pow(best.y - y, 2) + pow(best.z - z, 2))"
    tolerance = 1e-6
    return (
        candidates.select("*", *cartesian(tile_center, prefix="mid_"))
        .withColumn("closeness", F.expr("x * mid_x + y * mid_y + z * mid_z"))
        .withColumn(
            "best",
            F.max(F.struct("closeness", "x", "y", "z")).over(
                Window.partitionBy(*_TILE)
            ),
        )
        .filter(
            f"best.closeness - closeness <= {tile_radius_km}D * {chord_km} + {tolerance}"
        )
        .select(*candidates.columns)
    )
