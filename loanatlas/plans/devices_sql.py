"""DuckDB reference queries for the `devices` plans."""

from loanatlas.plans.common_sql import (
    APPLICATIONS,
    FRAUD_COUNT,
    km,
    latlong,
    rounded_ratio,
    valid,
)
from loanatlas.plans.signals_sql import FRAUD_SIGNALS

_GRAPH = """
links AS MATERIALIZED (
    SELECT DISTINCT customer_id, device_id FROM fact_loan_application
    WHERE customer_id IS NOT NULL AND device_id IS NOT NULL),
fraudsters AS MATERIALIZED (
    SELECT DISTINCT customer_id FROM fact_loan_application
    WHERE is_fraud AND customer_id IS NOT NULL)"""


def _exact_mean(degrees: str) -> str:
    total_microdegrees = f"sum({degrees}::VARCHAR::DECIMAL(18, 6) * 1000000)"
    return rounded_ratio(total_microdegrees, f"1000000 * count({degrees})", 6)


SHARED_DEVICES = f"""
SELECT device_id, count(DISTINCT customer_id) AS customer_count, {FRAUD_COUNT} AS fraud_count
FROM {APPLICATIONS} WHERE device_id IS NOT NULL GROUP BY device_id HAVING customer_count > 5"""

APPROX_HEAVY_DEVICES = f"""
SELECT device_id, count(*) AS approx_applications
FROM {APPLICATIONS} WHERE device_id IS NOT NULL
GROUP BY device_id QUALIFY 5000 * count(*) >= sum(count(*)) OVER ()"""

DEVICE_RING_CLUSTERS = f"""
SELECT device_id, count(*) AS num_applications, count(DISTINCT customer_id) AS num_customers,
    {FRAUD_COUNT} AS fraud_applications, {rounded_ratio(FRAUD_COUNT, "count(*)", 4)} AS fraud_rate,
    count(DISTINCT app_province) AS provinces_touched,
    {_exact_mean("lat")} AS latitude, {_exact_mean("lon")} AS longitude,
    {latlong("latitude", "longitude")} AS latlong,
    round({km("min(lat)", "min(lon)", "max(lat)", "max(lon)")}, 2) AS bbox_span_km,
    sum(requested_amount)::BIGINT AS total_requested_idr
FROM (
    SELECT *, if({valid()}, app_lat, NULL) AS lat, if({valid()}, app_lon, NULL) AS lon
    FROM ({FRAUD_SIGNALS}))
GROUP BY device_id HAVING num_customers >= 5"""

LINKED_CUSTOMER_PAIRS = f"""
WITH {_GRAPH},
pairs AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared_devices
    FROM links a JOIN links b USING (device_id) WHERE a.customer_id < b.customer_id
    GROUP BY ALL HAVING count(*) >= 2)
SELECT *, (customer_a IN (FROM fraudsters))::INT + (customer_b IN (FROM fraudsters))::INT
    AS fraud_customers
FROM pairs"""

FRAUD_NETWORKS = f"""
WITH RECURSIVE {_GRAPH},
labels(customer_id, network_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM links
    UNION ALL
    SELECT customer_id, min(offer)
    FROM (
        SELECT device_id, min(network_id) AS offer
        FROM labels JOIN links USING (customer_id) GROUP BY device_id)
    JOIN links USING (device_id) JOIN recurring.labels known USING (customer_id)
    WHERE offer < known.network_id GROUP BY customer_id),
networks AS (
    SELECT network_id, count(DISTINCT customer_id) AS network_customers,
        count(DISTINCT device_id) AS network_devices,
        count(DISTINCT f.customer_id) AS network_fraud_customers
    FROM labels JOIN links USING (customer_id) LEFT JOIN fraudsters f USING (customer_id)
    GROUP BY network_id)
SELECT * FROM labels JOIN networks USING (network_id)"""

HOPS_TO_FRAUD = f"""
WITH RECURSIVE {_GRAPH},
found(customer_id, hops, nearest_fraud_customer) USING KEY (customer_id) AS (
    SELECT customer_id, 0, customer_id FROM fraudsters
    UNION ALL
    SELECT customer_id, min(hops) + 1, min(nearest)
    FROM (
        SELECT device_id, min(hops) AS hops, min(nearest_fraud_customer) AS nearest
        FROM found JOIN links USING (customer_id) GROUP BY device_id)
    JOIN links USING (device_id) ANTI JOIN recurring.found USING (customer_id)
    GROUP BY customer_id)
SELECT * FROM found"""

_STEPS = ",".join(f"""
scores_{step + 1} AS (
    SELECT customer_id, is_seed, 0.85 * avg(mean) + 0.15 * is_seed::INT AS risk_score
    FROM (
        SELECT *, avg(risk_score) OVER (PARTITION BY device_id) AS mean
        FROM links JOIN scores_{step} USING (customer_id))
    GROUP BY customer_id, is_seed)""" for step in range(10))

PROPAGATE_FRAUD_RISK = f"""
WITH {_GRAPH},
seeds AS (SELECT DISTINCT customer_id, customer_id IN (FROM fraudsters) AS is_seed FROM links),
scores_0 AS (SELECT *, is_seed::DOUBLE AS risk_score FROM seeds),
{_STEPS}
SELECT * FROM scores_10"""
