"""Geospatial helpers for coordinate validation, great-circle distance and map labels."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns

EARTH_RADIUS_KM = 6371.0088


class Point(NamedTuple):
    """Column names or SQL expressions for latitude and longitude in degrees."""

    lat: str
    lon: str


APP_POINT = Point("app_lat", "app_lon")
HOME_POINT = Point("home_lat", "home_lon")
PROVINCE_CENTER = Point("center_lat", "center_lon")
DISTRICT_SEAT = Point("seat_lat", "seat_lon")


def is_valid_point(point: Point) -> str:
    """Return a SQL predicate for in-range coordinates. NaN yields false and null yields null."""
    return f"(abs({point.lat}) <= 90 AND abs({point.lon}) <= 180)"


def haversine(a: Point, b: Point) -> str:
    """Return SQL for the haversine of two points' central angle, which increases with distance."""
    return (
        f"(pow(sin(radians({b.lat} - {a.lat}) / 2), 2) + cos(radians({a.lat}))"
        f" * cos(radians({b.lat})) * pow(sin(radians({b.lon} - {a.lon}) / 2), 2))"
    )


def distance_km(a: Point, b: Point) -> Column:
    """Return the great-circle distance in km, or null if either point is invalid."""
    arc_km = f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least({haversine(a, b)}, 1D)))"
    return F.expr(f"IF({is_valid_point(a)} AND {is_valid_point(b)}, {arc_km}, NULL)")


def unit_vector(point: Point) -> tuple[str, str, str]:
    """Return SQL for the components of a point's Earth-centred unit vector."""
    lat, lon = (f"radians({degrees})" for degrees in point)
    return f"(cos({lat}) * cos({lon}))", f"(cos({lat}) * sin({lon}))", f"sin({lat})"


def cartesian(point: Point, prefix: str = "") -> list[Column]:
    """Return Earth-centred `x`, `y` and `z` in km, avoiding pole and antimeridian edge cases."""
    axes = zip("xyz", unit_vector(point))
    return alias_columns(
        **{prefix + axis: f"{EARTH_RADIUS_KM}D * {unit}" for axis, unit in axes}
    )


def map_chart_columns(point: Point) -> list[Column]:
    """Return the `latitude`, `longitude` and `latlong` ("lat,lon") columns used by map charts."""
    label = f"concat({_format_degrees(point.lat)}, ',', {_format_degrees(point.lon)})"
    return alias_columns(latitude=point.lat, longitude=point.lon, latlong=label)


def _format_degrees(degrees: str) -> str:
    # Doubles near zero (e.g. at the equator) use scientific notation, which map tools cannot parse.
    return f"regexp_replace(CAST(CAST({degrees} AS DECIMAL(9, 6)) AS STRING), '0{{1,5}}$', '')"
