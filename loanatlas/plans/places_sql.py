"""DuckDB SQL equivalents of the plans in `places`."""

from loanatlas.plans.common_sql import (
    APPLICATIONS,
    CELLS,
    FRAUD_COUNT,
    at_risk,
    cell_point,
    km,
    latlong,
    valid,
    with_origin,
)


def _edges(polygons: str, key: str) -> str:
    """Return SQL for each edge (`p` to `q`) of every valid polygon, with the polygon's bounding box."""
    is_invalid_vertex = f"lambda v: NOT {valid('v.lat', 'v.lon')}"
    return f"""(
    SELECT *, min(p.lon) OVER w AS west, max(p.lon) OVER w AS east,
        min(p.lat) OVER w AS south, max(p.lat) OVER w AS north
    FROM (
        SELECT {key} AS polygon, unnest(boundary) AS p, unnest(boundary[2:] || boundary[:1]) AS q
        FROM {polygons} WHERE len(boundary) >= 3 AND len(list_filter(boundary, {is_invalid_vertex})) = 0)
    WINDOW w AS (PARTITION BY polygon))"""


def _orientation(a: str, b: str, c: str) -> str:
    return f"""sign(({b}.lon - {a}.lon) * ({c}.lat - {a}.lat)
        - ({b}.lat - {a}.lat) * ({c}.lon - {a}.lon))"""


def _on_segment(a: str, b: str, c: str) -> str:
    return f"""({_orientation(a, b, c)} = 0
        AND {c}.lon BETWEEN least({a}.lon, {b}.lon) AND greatest({a}.lon, {b}.lon)
        AND {c}.lat BETWEEN least({a}.lat, {b}.lat) AND greatest({a}.lat, {b}.lat))"""


def _points_in_polygons(points: str, edges: str) -> str:
    """Return SQL joining each point (ID `item`, coordinates `spot`) to every `polygon` containing it."""
    return f"""(
    SELECT item, polygon FROM {points} JOIN {edges}
        ON spot.lat >= least(p.lat, q.lat) AND spot.lat <= greatest(p.lat, q.lat)
    WHERE spot.lon BETWEEN west AND east
    GROUP BY item, polygon
    HAVING NOT bool_or({_on_segment("p", "q", "spot")}) AND count(*) FILTER (
        (p.lat > spot.lat) <> (q.lat > spot.lat)
        AND spot.lon < p.lon + (spot.lat - p.lat) / (q.lat - p.lat) * (q.lon - p.lon)) % 2 = 1)"""


def _intersecting_districts(edges: str) -> str:
    """Return SQL joining each `probe` polygon to every district it intersects or touches."""

    def representative_vertex(edge_table: str) -> str:
        return f"(SELECT polygon AS item, min(p) AS spot FROM {edge_table} GROUP BY polygon)"

    return f"""(
    WITH probes AS {edges}, districts AS {_DISTRICT_EDGES}
    SELECT a.polygon AS probe, b.polygon AS district_id FROM probes a JOIN districts b
        ON a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
    WHERE {_orientation("a.p", "a.q", "b.p")} * {_orientation("a.p", "a.q", "b.q")} < 0
            AND {_orientation("b.p", "b.q", "a.p")} * {_orientation("b.p", "b.q", "a.q")} < 0
        OR {_on_segment("a.p", "a.q", "b.p")} OR {_on_segment("b.p", "b.q", "a.p")}
    UNION SELECT item, polygon FROM {_points_in_polygons(representative_vertex("probes"), "districts")}
    UNION SELECT polygon, item FROM {_points_in_polygons(representative_vertex("districts"), "probes")})"""


_DISTRICT_EDGES = _edges("dim_district", "district_id")
_ZONE_EDGES = _edges("watch_zone", "zone_id")
_APPLICATION_POINTS = f"""(
    SELECT application_id AS item, {{lon: app_lon, lat: app_lat}} AS spot
    FROM {APPLICATIONS} WHERE {valid()})"""
_HEXAGON = ", ".join(
    f"{{lon: {lon}, lat: {lat}}}"
    for lat, lon in (cell_point(7, angle) for angle in range(30, 360, 60))
)
_FRAUD_HEXAGONS = (
    f"(SELECT hex_cell, [{_HEXAGON}] AS boundary FROM {CELLS} WHERE cell_fraud > 0)"
)

MAP_COORDINATES = f"""
SELECT application_id, if({valid()}, app_lat, NULL) AS latitude,
    if({valid()}, app_lon, NULL) AS longitude, {latlong("latitude", "longitude")} AS latlong
FROM {APPLICATIONS}"""

NEAREST_PROVINCE = (
    f"SELECT application_id, app_province FROM {with_origin(APPLICATIONS)}"
)

NEAREST_DISTRICT = f"""
WITH distances AS (
    SELECT application_id, district_id, {km("seat_lat", "seat_lon")} AS km
    FROM {APPLICATIONS}, dim_district),
shortest AS (SELECT application_id, min(km) AS km FROM distances GROUP BY application_id)
SELECT application_id, min(district_id) AS district_id, round(min(km), 2) AS seat_distance_km
FROM {APPLICATIONS} LEFT JOIN (FROM shortest NATURAL JOIN distances) USING (application_id)
GROUP BY application_id"""

POINTS_IN_DISTRICTS = f"""
SELECT item AS application_id, district_id, district_name, province
FROM {_points_in_polygons(_APPLICATION_POINTS, _DISTRICT_EDGES)} JOIN dim_district ON polygon = district_id"""

INTERSECTING_ZONES = f"""
SELECT probe AS zone_id, district_id, district_name, province
FROM {_intersecting_districts(_ZONE_EDGES)} JOIN dim_district USING (district_id)"""

HOTSPOT_DISTRICTS = f"""
SELECT hex_cell, district_id, district_name, cell_applications, cell_fraud
FROM {_intersecting_districts(_edges(_FRAUD_HEXAGONS, "hex_cell"))}
JOIN dim_district USING (district_id) JOIN {CELLS} ON probe = hex_cell"""

DISTRICT_CHOROPLETH = f"""
SELECT district_id, d.district_name, d.province, count(DISTINCT application_id) AS applications,
    count(DISTINCT application_id) FILTER (is_fraud) AS fraud_applications,
    fraud_applications / nullif(applications, 0) AS fraud_rate, count(loan_id) AS loans_funded,
    sum(outstanding_principal)::BIGINT AS outstanding_principal_idr,
    {" / ".join(at_risk("dpd >= 90"))} AS par90
FROM dim_district d LEFT JOIN ({POINTS_IN_DISTRICTS}) USING (district_id)
LEFT JOIN {APPLICATIONS} USING (application_id) LEFT JOIN fact_loan USING (application_id)
GROUP BY district_id, d.district_name, d.province"""

WATCH_ZONE_ACTIVITY = f"""
SELECT zone_id, count(item) AS applications, count(DISTINCT customer_id) AS customers,
    {FRAUD_COUNT} AS fraud_applications, min(event_ts) AS first_hit_ts
FROM watch_zone LEFT JOIN (
    FROM {_points_in_polygons(_APPLICATION_POINTS, _ZONE_EDGES)} JOIN {APPLICATIONS} ON item = application_id)
ON polygon = zone_id
    AND application_date BETWEEN valid_from AND coalesce(valid_to, 'infinity'::DATE)
GROUP BY zone_id"""
