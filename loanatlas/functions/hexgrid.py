"""An equal-area hexagonal grid implemented with column expressions.

The grid tiles a cylindrical equal-area projection with hexagons, indexed by integer axial
coordinates `q` and `r`. Cell area shrinks by a factor of seven at each resolution. Odd resolutions
are rotated so that seven child cells approximately cover their parent.

Resolutions 5 to 9 have cell areas of 253, 36, 5.2, 0.74 and 0.11 square km. Cell ids are strings
of the form "resolution:q:r". The grid does not wrap at the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanatlas.functions.geo import EARTH_RADIUS_KM, Point, is_valid_point

REGION, NEIGHBORHOOD, STREET = 5, 7, 9

_BASE_CELLS = 120
_ODD_ROTATION = math.atan(math.sqrt(3) / 5)


def spacing_km(resolution: int) -> float:
    """Return the distance between adjacent cell centres on the projected plane."""
    area = 4 * math.pi * EARTH_RADIUS_KM**2 / (_BASE_CELLS * 7**resolution)
    return math.sqrt(2 * area / math.sqrt(3))


def point_to_axial(point: Point, resolution: int) -> tuple[str, str]:
    """Return SQL for the `q` and `r` of the cell containing a point. Undefined for invalid points.

    Rounds the three cube coordinates, then derives the one with the largest rounding error from
    the other two. Spark evaluates common subexpressions only once, provided the result is not
    nested in a conditional.
    """
    q, r = _fractional_axial(point, resolution)
    axes = (q, r, f"(-{q} - {r})")
    round_q, round_r, round_s = rounded = [
        f"double(floor({axis} + 0.5D))" for axis in axes
    ]
    error_q, error_r, error_s = (
        f"abs({nearest} - {axis})" for nearest, axis in zip(rounded, axes)
    )
    recompute_q = f"{error_q} > greatest({error_r}, {error_s})"
    recompute_r = f"{error_r} >= {error_q} AND {error_r} > {error_s}"
    return (
        f"floor(IF({recompute_q}, -{round_r} - {round_s}, {round_q}))",
        f"floor(IF({recompute_r}, -{round_q} - {round_s}, {round_r}))",
    )


def point_to_cell(point: Point, resolution: int) -> Column:
    """Return the id of the cell containing a point, or null if the point is invalid."""
    return cell_id(
        f"IF({is_valid_point(point)}, '{resolution}', NULL)",
        *point_to_axial(point, resolution),
    )


def cell_id(resolution: int | str, q: str = "q", r: str = "r") -> Column:
    """Return the cell id for the given axial coordinates, or null if any input is null."""
    return F.expr(f"concat({resolution}, ':', {q}, ':', {r})")


def cell_center(resolution: int) -> Point:
    """Return the centre of the cell in columns `q` and `r`, rounded to six decimal places."""
    return Point(
        *(f"round({degrees}, 6)" for degrees in _to_degrees(resolution, 0.0, 0.0))
    )


def outline(resolution: int) -> Column:
    """Return the six vertices of the cell in columns `q` and `r` as an array of (lon, lat)."""
    radius = spacing_km(resolution) / math.sqrt(3)
    angles = (math.radians(degrees) for degrees in range(30, 360, 60))
    corners = (
        _to_degrees(resolution, radius * math.cos(a), radius * math.sin(a))
        for a in angles
    )
    vertices = (
        f"named_struct('lon', {corner.lon}, 'lat', {corner.lat})" for corner in corners
    )
    return F.expr(f"array({', '.join(vertices)})")


def grid_disk_offsets(steps: int) -> Column:
    """Generate one (`dq`, `dr`) offset row per cell within `steps`, including the centre."""
    if steps < 0:
        raise ValueError(f"steps must not be negative, got {steps}")
    offset_range = range(-steps, steps + 1)
    offsets = (
        f"named_struct('dq', {dq}, 'dr', {dr})"
        for dq in offset_range
        for dr in offset_range
        if abs(dq + dr) <= steps
    )
    return F.expr(f"inline(array({', '.join(offsets)}))")


def grid_steps(dq: str, dr: str) -> Column:
    """Return the grid distance, in cells, for an axial offset."""
    return F.expr(f"greatest(abs({dq}), abs({dr}), abs(({dq}) + ({dr})))")


def center_child(child_resolution: int) -> tuple[str, str]:
    """Return SQL for the coordinates of the centre child of the cell in columns `q` and `r`."""
    return (
        ("2 * q - r", "q + 3 * r")
        if child_resolution % 2
        else ("3 * q + r", "2 * r - q")
    )


def _fractional_axial(point: Point, resolution: int) -> tuple[str, str]:
    """Return SQL for a point's unrounded axial coordinates.

    Projection, rotation and scaling are all linear in longitude and in the sine of latitude.
    """
    spacing = spacing_km(resolution)
    cos, sin = _rotation(resolution)

    def to_axial(x_km: float, y_km: float) -> tuple[float, float]:
        r = 2 * (x_km * sin + y_km * cos) / (math.sqrt(3) * spacing)
        return (x_km * cos - y_km * sin) / spacing - r / 2, r

    lon_coeffs = to_axial(math.radians(EARTH_RADIUS_KM), 0)
    lat_coeffs = to_axial(0, EARTH_RADIUS_KM)
    q, r = (
        f"({point.lon} * {lon_coeff}D + sin(radians({point.lat})) * {lat_coeff}D)"
        for lon_coeff, lat_coeff in zip(lon_coeffs, lat_coeffs)
    )
    return q, r


def _to_degrees(resolution: int, dx_km: float, dy_km: float) -> Point:
    spacing = spacing_km(resolution)
    cos, sin = _rotation(resolution)
    x = f"({spacing}D * (q + r / 2) + {dx_km}D)"
    y = f"({spacing * math.sqrt(3) / 2}D * r + {dy_km}D)"
    sin_lat = (
        f"greatest(-1D, least(1D, ({y} * {cos}D - {x} * {sin}D) / {EARTH_RADIUS_KM}D))"
    )
    lon_radians = f"({x} * {cos}D + {y} * {sin}D) / {EARTH_RADIUS_KM}D"
    return Point(f"degrees(asin({sin_lat}))", f"degrees({lon_radians})")


def _rotation(resolution: int) -> tuple[float, float]:
    angle = _ODD_ROTATION * (resolution % 2)
    return math.cos(angle), math.sin(angle)
