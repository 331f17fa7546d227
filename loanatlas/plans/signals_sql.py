"""DuckDB SQL equivalents of the plans in `signals`."""

from loanatlas.plans.common_sql import (
    APPLICATIONS,
    FRAUD_COUNT,
    LOCATED_APPLICATIONS,
    OFFSETS,
    km,
    valid,
    with_cell,
    with_origin,
)

ANY_FLAG = """(
    impossible_travel_flag OR location_mismatch_flag OR foreign_ip_flag OR device_ring_flag)"""

FOREIGN_IP = "coalesce(ip_country <> 'ID', false) AS foreign_ip_flag"


def _home_distance_columns(home_km: int = 150) -> str:
    return f"""
    round({km("home_lat", "home_lon")}, 2) AS home_distance_km,
    coalesce({km("home_lat", "home_lon")} > {home_km}, false) AS location_mismatch_flag"""


HOME_DISTANCE_COLUMNS = _home_distance_columns()


def with_travel(applications: str, kmh: int = 400, leg_km: int = 100) -> str:
    return f"""(
    SELECT *, {km("prev_lat", "prev_lon")} AS leg_km,
        date_diff('second', prev_event_ts, event_ts) AS leg_seconds,
        (leg_seconds * 1000000 + 1800) // 3600 / 1000000 AS leg_hours,
        leg_km / nullif(leg_hours, 0) AS leg_kmh,
        round(leg_km, 2) AS travel_km_from_prev,
        ((leg_seconds * 1000000 + 1800) // 3600 + 5000) // 10000 / 100 AS hours_from_prev,
        round(leg_kmh, 2) AS implied_speed_kmh,
        coalesce(leg_kmh > {kmh} AND leg_km > {leg_km}, false) AS impossible_travel_flag
    FROM (
        SELECT *, lag(application_id) OVER w AS prev_application_id,
            lag(event_ts) OVER w AS prev_event_ts,
            lag(app_lat) OVER w AS prev_lat, lag(app_lon) OVER w AS prev_lon
        FROM {applications} WHERE customer_id IS NOT NULL
        WINDOW w AS (PARTITION BY customer_id ORDER BY event_ts, application_id)))"""


def _device_counts(applications: str, ring: int = 5) -> str:
    return f"""(
    SELECT device_id, count(*) AS device_app_count,
        count(DISTINCT customer_id) AS device_customer_count,
        device_customer_count >= {ring} AS device_ring_flag
    FROM {applications} GROUP BY device_id)"""


def build_signals_sql(
    applications: str,
    kmh: int = 400,
    leg_km: int = 100,
    home_km: int = 150,
    ring: int = 5,
) -> str:
    geocoded = with_origin(
        with_cell(with_cell(applications, 7, "hex_res7"), 9, "hex_res9")
    )
    return f"""
SELECT application_id, customer_id, product_id, application_date, event_ts, requested_amount,
    decision, channel, province, city, app_province, app_lat, app_lon, home_lat, home_lon,
    device_id, ip_country, hex_res7, hex_res9, credit_score_band, is_fraud, fraud_reason,
    home_distance_km, prev_event_ts, travel_km_from_prev, hours_from_prev, implied_speed_kmh,
    impossible_travel_flag, location_mismatch_flag, {FOREIGN_IP},
    device_app_count, device_customer_count, device_ring_flag
FROM (
    SELECT *, {_home_distance_columns(home_km)}
    FROM {with_travel(geocoded, kmh, leg_km)} JOIN dim_customer USING (customer_id))
JOIN {_device_counts(applications, ring)} USING (device_id)"""


FRAUD_SIGNALS = build_signals_sql(APPLICATIONS)

HOME_DISTANCE = f"""
SELECT application_id, customer_id, province, city, credit_score_band, {HOME_DISTANCE_COLUMNS}
FROM {APPLICATIONS} JOIN dim_customer USING (customer_id)"""

TRAVEL_VELOCITY = f"""
SELECT application_id, customer_id, event_ts, prev_event_ts, travel_km_from_prev, hours_from_prev,
    implied_speed_kmh, impossible_travel_flag
FROM {with_travel(APPLICATIONS)}"""

TRAVEL_LEGS = f"""
SELECT application_id, customer_id, prev_application_id, leg_km AS distance_km,
    leg_hours AS time_gap_hours, leg_kmh AS implied_speed_kmh,
    coalesce(leg_kmh > 900, false) AS impossible_travel_flag
FROM {with_travel(APPLICATIONS)} WHERE {valid("prev_lat", "prev_lon")}"""

FOREIGN_IP_FLAGS = (
    f"SELECT application_id, ip_country, {FOREIGN_IP} FROM {APPLICATIONS}"
)

DEVICE_RING_FLAGS = f"""
SELECT application_id, d.*
FROM {APPLICATIONS} JOIN {_device_counts(APPLICATIONS)} d USING (device_id)"""

HOME_PROVINCE_MISMATCH = f"""
SELECT application_id, customer_id, province AS home_province, app_province,
    round({km("center_lat", "center_lon")}, 2) AS center_distance_km
FROM {with_origin(APPLICATIONS)} JOIN dim_customer USING (customer_id)
JOIN dim_province USING (province)
WHERE {km("center_lat", "center_lon")} > 50"""


def _point_in_time_counts(join_key: str, distinct_column: str) -> str:
    return f"""(
    SELECT a.application_id, count(DISTINCT b.{distinct_column}) AS partners,
        count(*) FILTER (b.event_ts >= a.event_ts - INTERVAL 24 HOUR) - 1 AS recent
    FROM {APPLICATIONS} a JOIN {APPLICATIONS} b USING ({join_key})
    WHERE (b.event_ts, b.application_id) <= (a.event_ts, a.application_id)
    GROUP BY a.application_id)"""


SIGNALS_AT_SUBMISSION = f"""
SELECT application_id, c.recent AS customer_apps_24h, c.partners AS customer_devices_so_far,
    d.recent AS device_apps_24h, d.partners AS device_customers_so_far,
    coalesce(d.partners >= 5, false) AS ring_at_submission
FROM {APPLICATIONS}
LEFT JOIN {_point_in_time_counts("customer_id", "device_id")} c USING (application_id)
LEFT JOIN {_point_in_time_counts("device_id", "customer_id")} d USING (application_id)"""

_PAIR_DISTANCE_KM = km("a.app_lat", "a.app_lon", "b.app_lat", "b.app_lon")

COLOCATED_APPLICATIONS = f"""
SELECT a.application_id AS first_application_id, b.application_id AS second_application_id,
    date_diff('second', a.event_ts, b.event_ts) AS gap_seconds,
    round(1000 * {_PAIR_DISTANCE_KM}, 1) AS distance_m,
    coalesce(a.device_id = b.device_id, false) AS same_device
FROM {APPLICATIONS} a JOIN {APPLICATIONS} b
    ON b.event_ts BETWEEN a.event_ts AND a.event_ts + INTERVAL 30 MINUTE
WHERE (a.event_ts < b.event_ts OR a.application_id < b.application_id)
    AND a.customer_id <> b.customer_id AND {_PAIR_DISTANCE_KM} <= 0.25"""

APPLICATION_BURSTS = f"""
WITH gaps AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) AS gap
    FROM {APPLICATIONS} WHERE customer_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY customer_id ORDER BY event_ts) AS burst
    FROM gaps)
SELECT customer_id, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
    count(*) AS applications, count(DISTINCT device_id) AS devices,
    count(*) FILTER (decision = 'approved') AS approved,
    coalesce(sum(requested_amount), 0)::BIGINT AS requested_idr
FROM numbered GROUP BY customer_id, burst HAVING count(*) >= 2"""

SIGNAL_SCORECARD = f"""
WITH rules AS (
    SELECT unnest(['impossible_travel', 'location_mismatch', 'foreign_ip', 'device_ring', 'any'])
        AS signal),
verdicts AS (
    SELECT signal, is_fraud, requested_amount, CASE signal
        WHEN 'impossible_travel' THEN impossible_travel_flag
        WHEN 'location_mismatch' THEN location_mismatch_flag
        WHEN 'foreign_ip' THEN foreign_ip_flag
        WHEN 'device_ring' THEN device_ring_flag
        ELSE {ANY_FLAG} END AS flag
    FROM rules LEFT JOIN ({FRAUD_SIGNALS}) ON is_fraud IS NOT NULL)
SELECT signal, count(*) FILTER (flag AND is_fraud) AS true_positives,
    count(*) FILTER (flag AND NOT is_fraud) AS false_positives,
    count(*) FILTER (NOT flag AND is_fraud) AS false_negatives,
    count(*) FILTER (NOT flag AND NOT is_fraud) AS true_negatives,
    true_positives / nullif(count(*) FILTER (flag), 0) AS "precision",
    true_positives / nullif({FRAUD_COUNT}, 0) AS recall,
    coalesce(sum(requested_amount) FILTER (flag AND is_fraud), 0)::BIGINT AS caught_amount_idr
FROM verdicts GROUP BY signal"""

SIGNAL_THRESHOLD_CURVES = f"""
WITH readings AS (
    SELECT is_fraud,
        unnest(['implied_speed_kmh', 'home_distance_km', 'device_customer_count']) AS signal,
        unnest([implied_speed_kmh, home_distance_km, device_customer_count]) AS reading
    FROM ({FRAUD_SIGNALS}) WHERE is_fraud IS NOT NULL),
thresholds AS (SELECT DISTINCT signal, floor(reading)::BIGINT AS threshold FROM readings),
totals AS (SELECT signal, {FRAUD_COUNT} AS all_fraud FROM readings GROUP BY signal)
SELECT signal, threshold, count(*) AS flagged, {FRAUD_COUNT} AS fraud_flagged,
    fraud_flagged / flagged AS "precision", fraud_flagged / nullif(all_fraud, 0) AS recall
FROM thresholds JOIN readings USING (signal) JOIN totals USING (signal)
WHERE reading >= threshold GROUP BY signal, threshold, all_fraud"""

HOTSPOT_SIGNAL = f"""
WITH located AS MATERIALIZED {LOCATED_APPLICATIONS},
around AS (
    SELECT application_id, hex_cell, event_ts, hex_cell_q + dq AS q, hex_cell_r + dr AS r
    FROM located, {OFFSETS})
SELECT * FROM (SELECT application_id FROM {APPLICATIONS}) LEFT JOIN (
    SELECT a.application_id, a.hex_cell AS hex_res7, count(b.event_ts) AS prior_applications,
        count(*) FILTER (b.is_fraud) AS prior_fraud,
        prior_fraud / nullif(prior_applications, 0) AS prior_fraud_rate,
        max(b.event_ts) FILTER (b.is_fraud) AS last_fraud_ts
    FROM around a LEFT JOIN located b
        ON b.hex_cell_q = a.q AND b.hex_cell_r = a.r AND b.event_ts < a.event_ts
    GROUP BY 1, 2
) USING (application_id)"""
