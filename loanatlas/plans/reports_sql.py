"""DuckDB SQL equivalents of the plans in `reports`."""

from loanatlas.plans.common_sql import (
    APPLICATIONS,
    FRAUD_COUNT,
    FRAUD_AMOUNT,
    PROVINCE_MAP,
    at_risk,
    latlong,
    month,
    rate,
    rounded_ratio,
)
from loanatlas.plans.devices_sql import DEVICE_RING_CLUSTERS
from loanatlas.plans.hotspots_sql import DISTANCE_BANDS, FRAUD_HOTSPOTS, KRING_HOTSPOTS
from loanatlas.plans.metrics_sql import (
    ACTIVE_BORROWER_COUNT,
    APPROVED_COUNT,
    METRIC_BASE,
)
from loanatlas.plans.signals_sql import FRAUD_SIGNALS

_VOLUME = f"count(*) AS applications, {FRAUD_COUNT} AS fraud_applications, {rate()} AS fraud_rate"
_DISBURSED = "sum(principal_amount)::BIGINT AS total_disbursed_idr"
_OUTSTANDING = "sum(outstanding_principal)::BIGINT AS outstanding_principal_idr"
_LOAN_SIZE = rounded_ratio("sum(principal_amount)", "count(principal_amount)", 0)
_PAR90 = rounded_ratio(*at_risk("dpd >= 90"), 4)
_INTEREST = rounded_ratio(
    "sum(round(interest_rate_pa * 1e9))", "1e9 * count(interest_rate_pa)", 4
)

PROVINCE_CHOROPLETH = f"""
SELECT province, {PROVINCE_MAP}, {_VOLUME}, count(loan_id) AS loans_funded, {_DISBURSED},
    {_OUTSTANDING}, {_PAR90} AS par90
FROM ({METRIC_BASE}) JOIN dim_province USING (province) GROUP BY ALL"""

REPORT_PORTFOLIO_OVERVIEW = f"""
SELECT {_DISBURSED}, count(loan_id) AS loans_funded, {ACTIVE_BORROWER_COUNT} AS active_borrowers,
    {_LOAN_SIZE} AS avg_loan_size_idr, {_OUTSTANDING}, {_PAR90} AS npl_ratio,
    {rounded_ratio(*at_risk("dpd > 30"), 4)} AS par30, {_PAR90} AS par90,
    {rate(APPROVED_COUNT)} AS approval_rate,
    {rounded_ratio("sum(repay_paid)", "sum(repay_due)", 4)} AS collection_rate,
    {_INTEREST} AS avg_interest_rate_pa, {rate()} AS fraud_rate,
    {FRAUD_AMOUNT} AS fraud_amount_idr, {FRAUD_COUNT} AS flagged_applications
FROM ({METRIC_BASE})"""

REPORT_DISBURSEMENT_BY_MONTH = f"""
SELECT {month("disbursement_date")} AS disbursement_month, {_DISBURSED}, count(*) AS loans_funded,
    {_LOAN_SIZE} AS avg_loan_size_idr, {_OUTSTANDING}
FROM fact_loan GROUP BY ALL"""

REPORT_PORTFOLIO_BY_PROVINCE = f"""
SELECT province, {PROVINCE_MAP}, count(*) AS loans_funded,
    count(DISTINCT customer_id) AS borrowers, {_DISBURSED}, {_OUTSTANDING}, {_PAR90} AS npl_ratio
FROM fact_loan JOIN dim_customer USING (customer_id) JOIN dim_province USING (province)
GROUP BY ALL"""

REPORT_FRAUD_BY_PROVINCE = f"""
SELECT p.province, {PROVINCE_MAP}, {_VOLUME}, {FRAUD_AMOUNT} AS fraud_amount_idr
FROM ({FRAUD_SIGNALS}) JOIN dim_province p ON app_province = p.province GROUP BY ALL"""

REPORT_FRAUD_BY_MONTH = f"""
SELECT {month("application_date")} AS application_month, {_VOLUME},
    {FRAUD_AMOUNT} AS fraud_amount_idr
FROM {APPLICATIONS} GROUP BY ALL"""

REPORT_IMPOSSIBLE_TRAVEL = f"""
SELECT application_id, customer_id, event_ts, prev_event_ts, travel_km_from_prev AS distance_km,
    hours_from_prev AS hours_between, implied_speed_kmh, province AS home_province,
    app_province AS application_province, requested_amount AS requested_amount_idr, device_id,
    ip_country
FROM ({FRAUD_SIGNALS}) WHERE impossible_travel_flag"""

REPORT_FRAUD_HOTSPOTS = f"""
SELECT hex_res7 AS hex_cell, province, cell_lat AS latitude, cell_lon AS longitude,
    {latlong("cell_lat", "cell_lon")} AS latlong, num_applications AS applications,
    num_fraud AS fraud_applications, fraud_rate
FROM ({FRAUD_HOTSPOTS})"""

REPORT_HOTSPOTS_KRING = f"""
SELECT hex_cell, latitude, longitude, latlong, cell_applications AS applications,
    kring_applications, kring_fraud AS fraud_applications, kring_fraud_rate AS fraud_rate
FROM ({KRING_HOTSPOTS})"""

REPORT_DISTANCE_BANDS = f"""
SELECT distance_band, applications, fraud_applications, fraud_rate, avg_distance_km
FROM ({DISTANCE_BANDS})"""

REPORT_FRAUD_RINGS = f"""
SELECT device_id, num_applications, num_customers, fraud_applications, fraud_rate,
    provinces_touched, bbox_span_km, latlong, total_requested_idr
FROM ({DEVICE_RING_CLUSTERS})"""
