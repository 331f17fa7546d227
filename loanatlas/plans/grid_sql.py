"""DuckDB reference queries for the `grid` plans."""

from loanatlas.plans.common_sql import (
    APPLICATIONS,
    CELLS,
    FRAUD_COUNT,
    FRAUD_AMOUNT,
    LOCATED_APPLICATIONS,
    OFFSETS,
    cell_point,
    latlong,
    with_cell,
)

INDEX_CELLS = f"""
SELECT application_id, hex_res5, hex_res6, hex_res7, hex_res8, hex_res9
FROM {APPLICATIONS} """ + " ".join(
    f"JOIN {with_cell(APPLICATIONS, res, f'hex_res{res}')} USING (application_id)"
    for res in range(5, 10)
)

CELL_CENTERS = " UNION ALL ".join(f"""
SELECT DISTINCT hex_cell, {res} AS resolution, {cell_point(res)[0]} AS latitude,
    {cell_point(res)[1]} AS longitude, {latlong("latitude", "longitude")} AS latlong
FROM {with_cell(APPLICATIONS, res)} WHERE hex_cell IS NOT NULL""" for res in (7, 9))

CELL_NEIGHBORS = f"""
SELECT a.hex_cell, neighbor_cell, steps, coalesce(cell_applications, 0) AS neighbor_applications
FROM (
    SELECT hex_cell, '7:' || (hex_cell_q + dq) || ':' || (hex_cell_r + dr) AS neighbor_cell,
        (dq <> 0 OR dr <> 0)::INT AS steps
    FROM {CELLS}, {OFFSETS}) a
LEFT JOIN {CELLS} b ON neighbor_cell = b.hex_cell"""

CELL_CHILDREN = f"""
WITH children AS (
    SELECT hex_cell, 3 * hex_cell_q + hex_cell_r + dq AS q, 2 * hex_cell_r - hex_cell_q + dr AS r
    FROM {CELLS}, {OFFSETS} WHERE cell_fraud > 0),
grandchildren AS (
    SELECT hex_cell, '9:' || (2 * q - r + dq) || ':' || (q + 3 * r + dr) AS child_cell
    FROM children, {OFFSETS})
SELECT hex_cell, child_cell, count(application_id) AS applications, {FRAUD_COUNT} AS fraud_applications
FROM grandchildren LEFT JOIN {with_cell(APPLICATIONS, 9, "child_cell")} USING (child_cell)
GROUP BY ALL"""

CELL_DISTANCE = f"""
SELECT application_id, home_cell, app_cell,
    greatest(abs(app_cell_q - home_cell_q), abs(app_cell_r - home_cell_r),
        abs(app_cell_q - home_cell_q + app_cell_r - home_cell_r)) AS grid_steps
FROM {with_cell(APPLICATIONS, 7, "app_cell")}
JOIN {with_cell("dim_customer", 7, "home_cell", "home_lat", "home_lon")} USING (customer_id)"""

_CORNERS = ", ".join(
    f"{lon}::DECIMAL(10, 7) || ' ' || {lat}::DECIMAL(10, 7)"
    for lat, lon in (cell_point(7, angle) for angle in (30, 90, 150, 210, 270, 330, 30))
)

CELL_PROFILE = f"""
SELECT hex_cell, 'POLYGON((' || concat_ws(', ', {_CORNERS}) || '))' AS cell_polygon,
    avg(app_lat) AS centroid_lat, avg(app_lon) AS centroid_lon, count(*) AS app_count,
    {FRAUD_COUNT} AS fraud_count, fraud_count / app_count AS fraud_rate
FROM {LOCATED_APPLICATIONS} GROUP BY hex_cell, hex_cell_q, hex_cell_r"""

HEATMAP_PYRAMID = " UNION ALL ".join(
    f"""
SELECT {res} AS resolution, hex_cell, count(*) AS applications,
    count(DISTINCT customer_id) AS customers, {FRAUD_COUNT} AS fraud_applications,
    {FRAUD_COUNT} / count(*) AS fraud_rate, {FRAUD_AMOUNT} AS fraud_amount_idr
FROM {with_cell(APPLICATIONS, res)} WHERE hex_cell IS NOT NULL GROUP BY hex_cell"""
    for res in range(5, 9)
)
