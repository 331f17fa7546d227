"""DuckDB SQL equivalents of the tables in `streams` after all available input is processed."""

from loanatlas.plans.common_sql import (
    APPLICATIONS,
    FRAUD_COUNT,
    FRAUD_AMOUNT,
    LOCATED_APPLICATIONS,
    REPAYMENTS,
    month,
    with_cell,
    with_origin,
)
from loanatlas.plans.signals_sql import (
    APPLICATION_BURSTS,
    FOREIGN_IP,
    HOME_DISTANCE_COLUMNS,
    with_travel,
)

STREAM_ENRICH_APPLICATIONS = f"""
SELECT application_id, customer_id, event_ts, hex_res7, hex_res9, app_province, {HOME_DISTANCE_COLUMNS},
    {FOREIGN_IP}
FROM {with_origin(with_cell(with_cell(APPLICATIONS, 7, "hex_res7"), 9, "hex_res9"))}
LEFT JOIN dim_customer USING (customer_id)"""

STREAM_IMPOSSIBLE_TRAVEL = f"""
SELECT application_id, customer_id, event_ts, prev_application_id,
    travel_km_from_prev AS distance_km, implied_speed_kmh
FROM {with_travel(APPLICATIONS)} WHERE impossible_travel_flag"""

STREAM_DEVICE_RINGS = f"""
SELECT device_id, sum(applications)::BIGINT AS device_app_count,
    count(customer_id) AS device_customer_count,
    (list(first_ts ORDER BY first_ts) FILTER (customer_id IS NOT NULL))[5] AS ring_since_ts,
    max(last_ts) AS last_event_ts
FROM (
    SELECT device_id, customer_id, count(*) AS applications, min(event_ts) AS first_ts,
        max(event_ts) AS last_ts
    FROM {APPLICATIONS} WHERE device_id IS NOT NULL GROUP BY ALL)
GROUP BY device_id HAVING device_customer_count >= 5"""

STREAM_HOTSPOT_ALERTS = f"""
SELECT hex_cell, time_bucket(INTERVAL 6 HOUR, event_ts) - to_hours(back) AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end, count(*) AS applications,
    {FRAUD_COUNT} AS fraud_applications, {FRAUD_AMOUNT} AS fraud_amount_idr
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {LOCATED_APPLICATIONS})
GROUP BY hex_cell, window_start HAVING fraud_applications >= 3"""

STREAM_APPLICATION_BURSTS = APPLICATION_BURSTS

STREAM_FUNDING_MATCH = f"""
SELECT a.application_id, decision_date, count(loan_id) AS loans,
    min(disbursement_date - decision_date)::INT AS days_to_fund,
    sum(principal_amount)::BIGINT AS disbursed_idr
FROM {APPLICATIONS} a LEFT JOIN fact_loan l
    ON a.application_id = l.application_id AND disbursement_date - decision_date BETWEEN 0 AND 6
WHERE decision = 'approved' AND decision_date IS NOT NULL GROUP BY ALL"""

STREAM_LOAN_BOOK = """
SELECT l.* REPLACE (
        if(update_id IS NULL, l.status, u.status) AS status,
        if(update_id IS NULL, l.outstanding_principal, u.outstanding_principal)
            AS outstanding_principal,
        if(update_id IS NULL, l.dpd, u.dpd) AS dpd),
    effective_ts AS updated_ts
FROM fact_loan l LEFT JOIN (
    SELECT DISTINCT ON (loan_id) * FROM loan_updates ORDER BY effective_ts DESC, update_id DESC
) u USING (loan_id)"""

STREAM_COLLECTIONS = f"""
SELECT {month("due_date")} AS due_month, product_name, count(*) AS installments,
    count(*) FILTER (r.status = 'on_time') AS on_time, count(*) FILTER (r.status = 'late') AS late,
    count(*) FILTER (r.status = 'missed') AS missed,
    coalesce(sum(installment_amount), 0)::BIGINT AS due_idr,
    coalesce(sum(amount_paid), 0)::BIGINT AS paid_idr,
    paid_idr / nullif(due_idr, 0) AS collection_rate
FROM {REPAYMENTS} r LEFT JOIN fact_loan USING (loan_id) LEFT JOIN dim_product USING (product_id)
GROUP BY due_month, product_name"""
