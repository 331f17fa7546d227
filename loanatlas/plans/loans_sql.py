"""DuckDB SQL equivalents of the plans in `loans`."""

from loanatlas.plans.common_sql import APPLICATIONS, FRAUD_COUNT, REPAYMENTS, month
from loanatlas.plans.signals_sql import ANY_FLAG, FRAUD_SIGNALS

INSTALLMENT_SCHEDULE = """
SELECT loan_id, i::INT AS installment_no, disbursement_date + 30 * i::INT AS due_date,
    round_even(principal_amount * (1 + interest_rate_pa * tenor_months / 12) / tenor_months, 0)
        ::BIGINT AS installment_amount,
    round_even(principal_amount / tenor_months, 0)::BIGINT AS principal_component,
    installment_amount - principal_component AS interest_component
FROM (SELECT *, unnest(range(1, tenor_months + 1)) AS i FROM fact_loan)
WHERE principal_amount IS NOT NULL AND isfinite(interest_rate_pa)
    AND due_date <= DATE '2025-12-15'"""

REPAYMENT_ROLLUP = f"""
SELECT loan_id, sum(amount_paid)::BIGINT AS repay_paid,
    sum(installment_amount)::BIGINT AS repay_due,
    count(*) FILTER (status = 'on_time') AS repay_ontime, count(*) AS repay_total
FROM {REPAYMENTS} GROUP BY loan_id"""

RECONCILE_SCHEDULE = f"""
WITH ledger AS (
    SELECT loan_id, due_date, count(*) AS postings, sum(installment_amount)::BIGINT AS ledger_amount
    FROM {REPAYMENTS} WHERE due_date <= DATE '2025-12-15' GROUP BY ALL)
SELECT loan_id, due_date,
    CASE WHEN postings IS NULL THEN 'not_posted' WHEN installment_no IS NULL THEN 'unscheduled'
        WHEN postings > 1 THEN 'multiple_postings'
        WHEN ledger_amount IS NULL OR abs(ledger_amount - installment_amount) > 1000
            THEN 'wrong_amount' END AS issue,
    installment_amount AS scheduled_amount, coalesce(postings, 0) AS ledger_rows, ledger_amount
FROM ({INSTALLMENT_SCHEDULE}) FULL JOIN ledger USING (loan_id, due_date) WHERE issue IS NOT NULL"""

VINTAGE_CURVES = f"""
WITH cohorts AS (
    SELECT loan_id, {month("disbursement_date")} AS disbursement_month,
        count(*) OVER (PARTITION BY disbursement_month) AS cohort_loans
    FROM fact_loan),
aged AS (
    SELECT *, date_diff('month', disbursement_month, due_date)::INT AS age
    FROM cohorts JOIN {REPAYMENTS} USING (loan_id) WHERE age >= 0)
SELECT disbursement_month, months_on_book, cohort_loans,
    coalesce(sum(installment_amount), 0)::BIGINT AS cum_due_idr,
    coalesce(sum(amount_paid), 0)::BIGINT AS cum_paid_idr,
    cum_paid_idr / nullif(cum_due_idr, 0) AS cum_collection_rate,
    count(DISTINCT loan_id) FILTER (status = 'missed') AS loans_ever_missed,
    loans_ever_missed / cohort_loans AS ever_missed_rate
FROM (SELECT DISTINCT disbursement_month, age AS months_on_book FROM aged)
JOIN aged USING (disbursement_month) WHERE age <= months_on_book
GROUP BY disbursement_month, months_on_book, cohort_loans"""

ARREARS_ROLL_RATES = """
WITH month_ends AS (
    SELECT last_day(range) AS month_end
    FROM range(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)),
buckets AS (
    SELECT loan_id, month_end,
        month_end - min(due_date) FILTER (
            due_date <= month_end AND (paid_date IS NULL OR paid_date > month_end)) AS days,
        CASE WHEN days >= 90 THEN '90+' WHEN days > 30 THEN '31-89' WHEN days >= 0 THEN '0-30'
            WHEN max(due_date) > month_end THEN 'clear' ELSE 'closed' END AS to_bucket
    FROM fact_repayment, month_ends GROUP BY loan_id, month_end HAVING min(due_date) <= month_end),
moves AS (
    SELECT *, lag(to_bucket) OVER (PARTITION BY loan_id ORDER BY month_end) AS from_bucket
    FROM buckets)
SELECT month_end, from_bucket, to_bucket, count(*) AS loans,
    count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_bucket) AS roll_rate
FROM moves WHERE from_bucket <> 'closed' GROUP BY month_end, from_bucket, to_bucket"""

CALENDAR_ACTIVITY = f"""
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS calendar_date, day(d) AS day,
    month(d) AS month, quarter(d) AS quarter, year(d) AS year, monthname(d) AS month_name,
    dayname(d) AS day_of_week, isodow(d) > 5 AS is_weekend, strftime(d, '%Y-%m') AS year_month,
    (SELECT count(*) FROM {APPLICATIONS} WHERE application_date = d) AS applications,
    (SELECT {FRAUD_COUNT} FROM {APPLICATIONS} WHERE application_date = d) AS fraud_applications,
    (SELECT count(*) FROM fact_loan WHERE disbursement_date = d) AS loans_funded,
    coalesce((SELECT sum(principal_amount) FROM fact_loan WHERE disbursement_date = d), 0)::BIGINT
        AS disbursed_idr,
    coalesce((SELECT sum(amount_paid) FROM {REPAYMENTS} WHERE paid_date = d), 0)::BIGINT
        AS collected_idr
FROM (SELECT DATE '2023-01-01' + range::INT AS d FROM range(1096))"""

FRAUD_EXPOSURE_BY_REASON = f"""
WITH funded AS (
    SELECT application_id, count(*) AS loans,
        count(*) FILTER (status IN ('default', 'written_off')) AS bad,
        sum(principal_amount) AS principal, sum(repay_paid) AS paid
    FROM fact_loan LEFT JOIN ({REPAYMENT_ROLLUP}) USING (loan_id) GROUP BY application_id)
SELECT fraud_reason, count(*) AS applications, count(*) FILTER (decision = 'approved') AS approved,
    coalesce(sum(requested_amount), 0)::BIGINT AS requested_idr,
    coalesce(sum(loans), 0)::BIGINT AS loans_funded, coalesce(sum(bad), 0)::BIGINT AS bad_loans,
    coalesce(sum(principal), 0)::BIGINT AS disbursed_idr,
    coalesce(sum(paid), 0)::BIGINT AS collected_idr,
    disbursed_idr - collected_idr AS unrecovered_idr
FROM {APPLICATIONS} LEFT JOIN funded USING (application_id) WHERE is_fraud GROUP BY fraud_reason"""

CUSTOMER_RISK_PROFILE = f"""
WITH applying AS (
    SELECT customer_id, province, credit_score_band, count(application_id) AS applications,
        {FRAUD_COUNT} AS fraud_applications, count(DISTINCT device_id) AS devices,
        max(event_ts) AS last_event_ts, count(*) FILTER (signalled) AS signalled_applications
    FROM dim_customer LEFT JOIN {APPLICATIONS} USING (customer_id)
    LEFT JOIN (SELECT application_id, {ANY_FLAG} AS signalled FROM ({FRAUD_SIGNALS}))
        USING (application_id)
    GROUP BY ALL),
borrowing AS (
    SELECT customer_id, count(loan_id) AS loans,
        coalesce(sum(principal_amount), 0)::BIGINT AS disbursed_idr,
        coalesce(sum(outstanding_principal), 0)::BIGINT AS outstanding_idr, max(dpd) AS max_dpd
    FROM dim_customer LEFT JOIN fact_loan USING (customer_id) GROUP BY customer_id),
repaying AS (
    SELECT customer_id, count(*) FILTER (r.status = 'missed') AS missed_installments,
        coalesce(sum(amount_paid), 0) / nullif(sum(installment_amount), 0) AS collection_rate
    FROM dim_customer LEFT JOIN fact_loan USING (customer_id)
    LEFT JOIN {REPAYMENTS} r USING (loan_id) GROUP BY customer_id)
SELECT * FROM applying JOIN borrowing USING (customer_id) JOIN repaying USING (customer_id)"""
