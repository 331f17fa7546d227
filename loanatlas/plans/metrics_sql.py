"""DuckDB SQL equivalents of the plans in `metrics`."""

from itertools import combinations

from loanatlas.plans.common_sql import (
    APPLICATIONS,
    FRAUD_COUNT,
    FRAUD_AMOUNT,
    at_risk,
    month,
    rounded_ratio,
    with_cell,
    with_origin,
)
from loanatlas.plans.loans_sql import REPAYMENT_ROLLUP

APPROVED_COUNT = "count(*) FILTER (decision = 'approved')"
ACTIVE_BORROWER_COUNT = (
    "count(DISTINCT customer_id) FILTER (loan_status IN ('current', 'delinquent'))"
)

MEASURES = f"""
    sum(principal_amount)::BIGINT AS total_disbursed, count(loan_id) AS num_loans_funded,
    {ACTIVE_BORROWER_COUNT} AS active_borrowers, avg(principal_amount) AS avg_loan_size,
    sum(outstanding_principal)::BIGINT AS total_outstanding_principal,
    {" / ".join(at_risk("dpd >= 90"))} AS npl_ratio, {" / ".join(at_risk("dpd > 30"))} AS par30,
    npl_ratio AS par90, {rounded_ratio(APPROVED_COUNT, "count(*)", 5)} AS approval_rate,
    sum(repay_paid) / nullif(sum(repay_due), 0) AS collection_rate,
    avg(interest_rate_pa) AS avg_interest_rate, {rounded_ratio(FRAUD_COUNT, "count(*)", 5)} AS fraud_rate,
    {FRAUD_AMOUNT} AS fraud_amount, {FRAUD_COUNT} AS num_flagged_applications"""
_NPL_PCT = f"100 * {' / '.join(at_risk('dpd > 90'))}"
_APPROVAL_PCT = rounded_ratio(f"100 * {APPROVED_COUNT}", "count(*)", 3)
_CUBE = ("province", "product_name", "credit_score_band", "disbursement_month")
_DIMENSIONS = (*_CUBE, "app_province", "acquisition_channel", "loan_status", "hex_res7")

METRIC_BASE = f"""
SELECT application_id, a.customer_id, product_name, province, app_province, acquisition_channel,
    credit_score_band, hex_res7, application_date, decision, is_fraud, requested_amount, loan_id,
    principal_amount, l.interest_rate_pa, status AS loan_status, outstanding_principal, dpd,
    disbursement_date, {month("disbursement_date")} AS disbursement_month,
    repay_paid, repay_due, repay_ontime, repay_total
FROM {with_origin(with_cell(APPLICATIONS, 7, "hex_res7"))} a
JOIN dim_customer USING (customer_id) JOIN dim_product USING (product_id)
LEFT JOIN fact_loan l USING (application_id) LEFT JOIN ({REPAYMENT_ROLLUP}) USING (loan_id)
WHERE device_id IS NOT NULL"""

LENDING_METRICS = f"""
WITH base AS ({METRIC_BASE})
SELECT 'total' AS dimension, NULL::VARCHAR AS member, {MEASURES} FROM base""" + "".join(
    f" UNION ALL SELECT '{dim}', {dim}::VARCHAR, {MEASURES} FROM base GROUP BY {dim}"
    for dim in _DIMENSIONS
)

METRICS_CUBE = f"WITH base AS ({METRIC_BASE}) " + " UNION ALL ".join(
    f"""
SELECT '{",".join(grouping_set) or "total"}' AS grain,
    {", ".join(dim if dim in grouping_set else f"NULL AS {dim}" for dim in _CUBE)}, {MEASURES}
FROM base GROUP BY 1, 2, 3, 4, 5"""
    for size in range(len(_CUBE), -1, -1)
    for grouping_set in combinations(_CUBE, size)
)

KPI_SNAPSHOT = f"""
SELECT sum(principal_amount) / 1e9 AS total_disbursed_bn,
    count(DISTINCT customer_id) AS active_borrowers, {_NPL_PCT} AS npl_pct,
    (SELECT {_APPROVAL_PCT} FROM {APPLICATIONS}) AS approval_pct,
    sum(outstanding_principal) / 1e9 AS outstanding_bn, avg(principal_amount) / 1e6 AS avg_loan_mn
FROM fact_loan"""

KPI_MONTHLY_DISBURSEMENT = f"""
SELECT {month("disbursement_date")} AS mth, sum(principal_amount) / 1e9 AS disbursed_bn,
    count(*) AS loans
FROM fact_loan GROUP BY mth"""

KPI_PROVINCE_EXPOSURE = """
SELECT province, sum(principal_amount) / 1e9 AS disbursed_bn,
    sum(outstanding_principal) / 1e9 AS outstanding_bn
FROM fact_loan JOIN dim_customer USING (customer_id) GROUP BY province"""

KPI_NPL_BY_PRODUCT = f"""
SELECT 'Loan ' || p.tenor_months || 'mo' AS product, {_NPL_PCT} AS npl_pct
FROM fact_loan JOIN dim_product p USING (product_id) GROUP BY p.tenor_months"""

KPI_APPROVAL_BY_CHANNEL = f"""
SELECT acquisition_channel AS channel, {_APPROVAL_PCT} AS approval_pct
FROM {APPLICATIONS} JOIN dim_customer USING (customer_id) GROUP BY acquisition_channel"""

KPI_LOAN_STATUS_MIX = "SELECT status, count(*) AS loans FROM fact_loan GROUP BY status"
