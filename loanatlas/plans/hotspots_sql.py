"""DuckDB reference queries for the `hotspots` plans."""

from loanatlas.plans.common_sql import (
    APPLICATIONS,
    CELLS,
    FRAUD_COUNT,
    LOCATED_APPLICATIONS,
    OFFSETS,
    cell_point,
    km,
    latlong,
    month,
    rate,
    rounded_ratio,
    valid,
)
from loanatlas.plans.signals_sql import FRAUD_SIGNALS

_LAT, _LON = cell_point(7)

_ADJACENT_CELLS = f"""(
    SELECT a.*, b.hex_cell AS neighbor, b.cell_applications AS neighbor_applications,
        b.cell_fraud AS neighbor_fraud
    FROM {CELLS} a, {OFFSETS}, {CELLS} b
    WHERE b.hex_cell_q = a.hex_cell_q + dq AND b.hex_cell_r = a.hex_cell_r + dr)"""

FRAUD_HOTSPOTS = f"""
SELECT hex_res7, max(app_province) AS province, {_LAT} AS cell_lat, {_LON} AS cell_lon,
    count(*) AS num_applications, {FRAUD_COUNT} AS num_fraud, {rate()} AS fraud_rate
FROM ({FRAUD_SIGNALS}) JOIN {CELLS} ON hex_res7 = hex_cell
GROUP BY hex_res7, hex_cell_q, hex_cell_r HAVING num_fraud > 0"""

KRING_HOTSPOTS = f"""
SELECT hex_cell, {_LAT} AS latitude, {_LON} AS longitude, {latlong(_LAT, _LON)} AS latlong,
    cell_applications, cell_fraud, count(*) AS active_neighbor_cells,
    sum(neighbor_applications)::BIGINT AS kring_applications,
    sum(neighbor_fraud)::BIGINT AS kring_fraud,
    {rounded_ratio("kring_fraud", "kring_applications", 4)} AS kring_fraud_rate
FROM {_ADJACENT_CELLS}
GROUP BY hex_cell, hex_cell_q, hex_cell_r, cell_applications, cell_fraud HAVING kring_fraud > 0"""

SIGNIFICANT_HOTSPOTS = f"""
SELECT hex_cell, kring_applications, kring_fraud, kring_applications * p AS expected_fraud,
    (kring_fraud - expected_fraud) / sqrt(expected_fraud * (1 - p)) AS z_score
FROM ({KRING_HOTSPOTS}), (SELECT {FRAUD_COUNT} / count(*) AS p FROM {LOCATED_APPLICATIONS})
WHERE p < 1 AND kring_fraud >= 3 AND z_score > 3"""

EMERGING_HOTSPOTS = f"""
WITH monthly AS (
    SELECT {month("application_date")} AS application_month, hex_cell, count(*) AS cases
    FROM {LOCATED_APPLICATIONS} WHERE is_fraud GROUP BY ALL),
rises AS (
    SELECT a.application_month, a.hex_cell, a.cases AS fraud_applications,
        coalesce(b.cases, 0) AS prev_fraud_applications, a.cases - coalesce(b.cases, 0) AS rise
    FROM monthly a LEFT JOIN monthly b
        ON a.hex_cell = b.hex_cell AND b.application_month = a.application_month - INTERVAL 1 MONTH)
SELECT application_month,
    row_number() OVER (
        PARTITION BY application_month ORDER BY rise DESC, fraud_applications DESC, hex_cell
    )::INT AS "position",
    * EXCLUDE (application_month)
FROM rises WHERE rise > 0 QUALIFY "position" <= 10"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE borders AS MATERIALIZED (
    SELECT hex_cell, neighbor FROM {_ADJACENT_CELLS} WHERE cell_fraud > 0 AND neighbor_fraud > 0),
reach(origin, hex_cell) AS (
    SELECT hex_cell, hex_cell FROM borders
    UNION SELECT origin, neighbor FROM reach JOIN borders USING (hex_cell) WHERE origin < neighbor),
regions AS (SELECT hex_cell, min(origin) AS region_id FROM reach GROUP BY hex_cell)
SELECT hex_cell, cell_fraud, region_id, count(*) OVER w AS region_cells,
    (sum(cell_applications) OVER w)::BIGINT AS region_applications,
    (sum(cell_fraud) OVER w)::BIGINT AS region_fraud
FROM regions JOIN {CELLS} USING (hex_cell) WINDOW w AS (PARTITION BY region_id)"""

FRAUD_DENSITY_CLUSTERS = f"""
WITH RECURSIVE cases AS (SELECT * FROM {APPLICATIONS} WHERE is_fraud AND {valid()}),
near AS MATERIALIZED (
    SELECT a.application_id, b.application_id AS other
    FROM cases a JOIN cases b ON b.app_lat BETWEEN a.app_lat - 0.003 AND a.app_lat + 0.003
    WHERE {km("a.app_lat", "a.app_lon", "b.app_lat", "b.app_lon")} <= 0.25),
cores AS (SELECT application_id FROM near GROUP BY ALL HAVING count(*) >= 5),
to_core AS MATERIALIZED (SELECT * FROM near WHERE other IN (FROM cores)),
reach(origin, application_id) AS (
    SELECT application_id, application_id FROM cores
    UNION SELECT origin, other FROM reach JOIN to_core USING (application_id) WHERE origin < other),
clusters AS (SELECT application_id AS other, min(origin) AS cluster_id FROM reach GROUP BY ALL),
members AS (
    SELECT application_id, min(cluster_id) AS cluster_id
    FROM to_core JOIN clusters USING (other) GROUP BY application_id)
SELECT application_id,
    CASE WHEN application_id IN (FROM cores) THEN 'core' WHEN cluster_id IS NULL THEN 'noise'
        ELSE 'border' END AS point_role,
    cluster_id, nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS cluster_size
FROM cases LEFT JOIN members USING (application_id)"""

DISTANCE_BANDS = f"""
SELECT band_order,
    ['0-10 km', '10-50 km', '50-150 km', '150-500 km', '500+ km'][band_order] AS distance_band,
    count(*) AS applications, {FRAUD_COUNT} AS fraud_applications, {rate()} AS fraud_rate,
    {rounded_ratio("sum(round(km * 100))", "100 * count(km)", 2)} AS avg_distance_km,
    max(km) AS max_distance_km
FROM (
    SELECT is_fraud, home_distance_km AS km,
        CASE WHEN km < 10 THEN 1 WHEN km < 50 THEN 2 WHEN km < 150 THEN 3 WHEN km < 500 THEN 4
            ELSE 5 END AS band_order
    FROM ({FRAUD_SIGNALS}))
GROUP BY band_order"""

COARSE_DISTANCE_BANDS = f"""
SELECT CASE WHEN km <= 10 THEN '<=10km' WHEN km <= 50 THEN '10-50km' ELSE '>50km' END
        AS distance_band,
    count(*) AS total_apps, {FRAUD_COUNT} AS fraud_count, fraud_count / total_apps AS fraud_rate
FROM (
    SELECT is_fraud, {km("home_lat", "home_lon")} AS km
    FROM {APPLICATIONS} JOIN dim_customer USING (customer_id))
GROUP BY distance_band"""
