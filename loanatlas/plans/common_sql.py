"""SQL fragments shared by the DuckDB reference queries, independent of the Spark code."""

APPLICATIONS = "(SELECT DISTINCT * FROM fact_loan_application)"
REPAYMENTS = "(SELECT DISTINCT * FROM fact_repayment)"

FRAUD_COUNT = "count(*) FILTER (is_fraud)"
FRAUD_AMOUNT = "coalesce(sum(requested_amount) FILTER (is_fraud), 0)::BIGINT"

_EARTH_RADIUS_KM = "6371.0088::DOUBLE"


def valid(lat: str = "app_lat", lon: str = "app_lon") -> str:
    # Parquet statistics exclude NaN, so a range check alone may be optimised away.
    return f"coalesce(isfinite({lat} - {lon}) AND abs({lat}) <= 90 AND abs({lon}) <= 180, false)"


def km(lat1: str, lon1: str, lat2: str = "app_lat", lon2: str = "app_lon") -> str:
    return f"""CASE WHEN {valid(lat1, lon1)} AND {valid(lat2, lon2)} THEN
        2 * {_EARTH_RADIUS_KM} * asin(least(1, sqrt(sin(radians({lat2} - {lat1}) / 2) ^ 2
        + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ^ 2)))
    END"""


def month(date_col: str) -> str:
    return f"date_trunc('month', {date_col})::DATE"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for a ratio of integers, rounded half away from zero using integer arithmetic."""
    numerator = f"({numerator})::HUGEINT"
    denominator = f"nullif({denominator}, 0)::HUGEINT"
    unscaled = f"(2 * abs({numerator}) * {10**scale} + abs({denominator})) // (2 * abs({denominator}))"
    return f"((sign({numerator}) * sign({denominator}) * ({unscaled}))::DOUBLE / {10**scale})"


def rate(numerator: str = FRAUD_COUNT, denominator: str = "count(*)") -> str:
    """Return SQL for a ratio rounded to five decimal places and then to four."""
    return rounded_ratio(
        f"round({rounded_ratio(numerator, denominator, 5)} * 100000)", "100000", 4
    )


def at_risk(condition: str) -> tuple[str, str]:
    """Return SQL for the outstanding principal matching `condition` and for the total outstanding."""
    at_risk_principal = f"coalesce(sum(outstanding_principal) FILTER ({condition}), 0)"
    return at_risk_principal, "nullif(sum(outstanding_principal), 0)"


def latlong(lat: str, lon: str) -> str:
    def format_degrees(degrees: str) -> str:
        digits = f"rtrim(({degrees})::VARCHAR::DECIMAL(9, 6)::VARCHAR, '0')"
        return f"regexp_replace({digits}, '[.]$', '.0')"

    return f"{format_degrees(lat)} || ',' || {format_degrees(lon)}"


def with_cell(
    relation: str,
    resolution: int,
    name: str = "hex_cell",
    lat: str = "app_lat",
    lon: str = "app_lon",
) -> str:
    """Return SQL adding cell ID `name` and axial coordinates `<name>_q`, `<name>_r` to `relation`."""
    spacing = _cell_spacing(resolution)
    rotation = _grid_rotation(resolution)
    return f"""(
    SELECT * EXCLUDE (x, y, fq, fr, fs, wq, wr, ws, fix_q),
        (CASE WHEN fix_q THEN -wr - ws ELSE wq END)::BIGINT AS {name}_q,
        (CASE WHEN NOT fix_q AND abs(wr - fr) > abs(ws - fs) THEN -wq - ws ELSE wr END)::BIGINT
            AS {name}_r,
        '{resolution}:' || {name}_q || ':' || {name}_r AS {name}
    FROM (
        SELECT *, -fq - fr AS fs,
            floor(fq + 0.5) AS wq, floor(fr + 0.5) AS wr, floor(fs + 0.5) AS ws,
            abs(wq - fq) > abs(wr - fr) AND abs(wq - fq) > abs(ws - fs) AS fix_q
        FROM (
            SELECT *,
                CASE WHEN {valid(lat, lon)} THEN {_EARTH_RADIUS_KM} * radians({lon}) END AS x,
                CASE WHEN {valid(lat, lon)} THEN {_EARTH_RADIUS_KM} * sin(radians({lat})) END AS y,
                2 * (x * sin({rotation}) + y * cos({rotation})) / (sqrt(3) * {spacing}) AS fr,
                (x * cos({rotation}) - y * sin({rotation})) / {spacing} - fr / 2 AS fq
            FROM {relation})))"""


def cell_point(resolution: int, corner_angle: int | None = None) -> tuple[str, str]:
    """Return latitude and longitude SQL for the centre of `hex_cell`, or its corner at an angle."""
    spacing = _cell_spacing(resolution)
    rotation = _grid_rotation(resolution)
    x = f"{spacing} * (hex_cell_q + hex_cell_r / 2)"
    y = f"{spacing} * hex_cell_r * sqrt(3) / 2"
    if corner_angle is not None:
        x += f" + {spacing} / sqrt(3) * cos(radians({corner_angle}))"
        y += f" + {spacing} / sqrt(3) * sin(radians({corner_angle}))"
    sin_lat = (
        f"(({y}) * cos({rotation}) - ({x}) * sin({rotation})) / {_EARTH_RADIUS_KM}"
    )
    lat = f"degrees(asin(greatest(-1, least(1, {sin_lat}))))"
    lon = f"degrees((({x}) * cos({rotation}) + ({y}) * sin({rotation})) / {_EARTH_RADIUS_KM})"
    return (
        (f"round({lat}, 6)", f"round({lon}, 6)") if corner_angle is None else (lat, lon)
    )


def with_origin(applications: str) -> str:
    """Return SQL adding `app_province`, the province with the nearest centre, to `applications`."""
    return f"""(
    SELECT a.*, (
        SELECT p.province FROM dim_province p
        WHERE {valid()} AND {valid("center_lat", "center_lon")}
        ORDER BY {km("center_lat", "center_lon")}, p.province LIMIT 1) AS app_province
    FROM {applications} a)"""


def _cell_spacing(resolution: int) -> str:
    return f"sqrt(2 * (4 * pi() * {_EARTH_RADIUS_KM} ^ 2 / (120 * 7 ^ {resolution})) / sqrt(3))"


def _grid_rotation(resolution: int) -> str:
    return "atan(sqrt(3) / 5)" if resolution % 2 else "0"


LOCATED_APPLICATIONS = (
    f"(SELECT * FROM {with_cell(APPLICATIONS, 7)} WHERE hex_cell IS NOT NULL)"
)

CELLS = f"""(
    SELECT hex_cell, hex_cell_q, hex_cell_r, count(*) AS cell_applications, {FRAUD_COUNT} AS cell_fraud
    FROM {LOCATED_APPLICATIONS} GROUP BY ALL)"""

OFFSETS = "(FROM (VALUES (0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)) o(dq, dr))"

PROVINCE_MAP = f"""
    center_lat AS latitude, center_lon AS longitude,
    {latlong("center_lat", "center_lon")} AS latlong"""
