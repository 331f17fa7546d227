"""DuckDB SQL reference queries for the results of the `warehouse` jobs."""

import re
from itertools import combinations

from loanatlas.plans import (
    devices_sql,
    hotspots_sql,
    metrics_sql,
    reports_sql,
    streams_sql,
)
from loanatlas.plans.common_sql import (
    APPLICATIONS,
    FRAUD_COUNT,
    REPAYMENTS,
    at_risk,
    month,
    rounded_ratio,
    valid,
    with_cell,
)
from loanatlas.plans.signals_sql import FRAUD_SIGNALS, build_signals_sql

_SOURCE_COLUMNS = """
    application_id, customer_id, product_id, application_date, event_ts, requested_amount,
    decision, decision_date, rejection_reason, channel, app_lat, app_lon, device_id, ip_country"""
_FRAUD_PCT = rounded_ratio(f"100 * {FRAUD_COUNT}", "count(*)", 2)
_FLAGS = (
    "impossible_travel_flag, location_mismatch_flag, foreign_ip_flag, device_ring_flag"
)
_ORDER_BY_VALUE = "value DESC, label"

# Maps each stored table to its source relation and column count.
_TABLES = {
    "dim_customer": ("dim_customer", 14),
    "dim_date": ("range(1096)", 10),
    "dim_product": ("dim_product", 6),
    "dim_province": ("dim_province", 4),
    "fact_loan": ("fact_loan", 11),
    "fact_loan_application": (APPLICATIONS, 16),
    "fact_repayment": (REPAYMENTS, 9),
}
_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS obj, count(*) AS n, {column_count} AS column_count FROM {relation}"
    for name, (relation, column_count) in _TABLES.items()
)

VIEW_QUERIES = {
    "vw_fraud_signals": FRAUD_SIGNALS,
    "vw_fraud_hotspots": hotspots_sql.FRAUD_HOTSPOTS,
    "vw_metric_base": metrics_sql.METRIC_BASE,
    "vw_geo_hotspots_kring": hotspots_sql.KRING_HOTSPOTS,
    "vw_geo_province_choropleth": reports_sql.PROVINCE_CHOROPLETH,
    "vw_geo_distance_bands": hotspots_sql.DISTANCE_BANDS,
    "vw_geo_device_ring_clusters": devices_sql.DEVICE_RING_CLUSTERS,
    "vw_ls_portfolio_overview": reports_sql.REPORT_PORTFOLIO_OVERVIEW,
    "vw_ls_disbursement_by_month": reports_sql.REPORT_DISBURSEMENT_BY_MONTH,
    "vw_ls_portfolio_by_province": reports_sql.REPORT_PORTFOLIO_BY_PROVINCE,
    "vw_ls_fraud_by_province": reports_sql.REPORT_FRAUD_BY_PROVINCE,
    "vw_ls_fraud_hotspots": reports_sql.REPORT_FRAUD_HOTSPOTS,
    "vw_ls_hotspots_kring": reports_sql.REPORT_HOTSPOTS_KRING,
    "vw_ls_distance_bands": reports_sql.REPORT_DISTANCE_BANDS,
    "vw_ls_fraud_rings": reports_sql.REPORT_FRAUD_RINGS,
    "vw_ls_impossible_travel": reports_sql.REPORT_IMPOSSIBLE_TRAVEL,
    "vw_ls_fraud_by_month": reports_sql.REPORT_FRAUD_BY_MONTH,
}

DASHBOARD_QUERIES = {
    "kpi_snapshot": metrics_sql.KPI_SNAPSHOT,
    "kpi_monthly_disbursement": metrics_sql.KPI_MONTHLY_DISBURSEMENT,
    "kpi_province_exposure": metrics_sql.KPI_PROVINCE_EXPOSURE,
    "kpi_npl_by_product": metrics_sql.KPI_NPL_BY_PRODUCT,
    "kpi_approval_by_channel": metrics_sql.KPI_APPROVAL_BY_CHANNEL,
    "kpi_loan_status_mix": metrics_sql.KPI_LOAN_STATUS_MIX,
}

_MERGED_APPLICATIONS = f"""(
    SELECT * FROM {APPLICATIONS} ANTI JOIN application_updates USING (application_id)
    UNION ALL
    SELECT {_SOURCE_COLUMNS}, is_fraud, fraud_reason FROM (
        SELECT DISTINCT ON (application_id) * FROM application_updates
        ORDER BY received_ts DESC, update_id DESC)
    WHERE NOT is_deleted)"""


def _build_hex_indexed_sql(applications: str) -> str:
    indexed_sql = with_cell(with_cell(applications, 7, "hex_res7"), 9, "hex_res9")
    return f"SELECT {_SOURCE_COLUMNS}, hex_res7, hex_res9, is_fraud, fraud_reason FROM {indexed_sql}"


def _build_chart_sql(
    name: str, dataset: str, label: str, value: str, order: str = "label"
) -> str:
    return f"""
SELECT '{name}' AS chart, *, row_number() OVER (ORDER BY {order})::INT AS "position"
FROM (SELECT {label}::VARCHAR AS label, {value}::DOUBLE AS value FROM ({dataset}))"""


def _is_orphan_key(key: str, table: str) -> str:
    return f"NOT coalesce(t.{key} IN (SELECT {key} FROM {table}), false)"


def _is_duplicate_key(key: str, table: str) -> str:
    return f"t.{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"


def _has_application(condition: str) -> str:
    return f"""EXISTS (
    FROM fact_loan_application a WHERE a.application_id = t.application_id AND {condition})"""


INSTALL_ANALYTICS = f"SELECT obj, n FROM ({_TABLE_SIZES})" + "".join(
    f" UNION ALL SELECT '{name}', count(*) FROM ({query})"
    for name, query in VIEW_QUERIES.items()
)

UNINSTALL_NAMESPACE = f"""
SELECT obj, if(obj LIKE 'vw%', 'view', 'table') AS kind, true AS existed_before,
    false AS exists_after
FROM (SELECT unnest({[*_TABLES, *VIEW_QUERIES]}) AS obj)"""

FRAUD_PREVALENCE = f"""
SELECT count(*) AS applications, {FRAUD_COUNT} AS fraud_rows, {_FRAUD_PCT} AS fraud_pct
FROM {APPLICATIONS}"""

LOAD_STAR_SCHEMA = f"""
SELECT * EXCLUDE (applications)
FROM ({_TABLE_SIZES}) LEFT JOIN ({FRAUD_PREVALENCE}) ON obj = 'fact_loan_application'"""

REBUILD_APPLICATION_TABLE = _build_hex_indexed_sql(APPLICATIONS)

MERGE_APPLICATION_UPDATES = _build_hex_indexed_sql(_MERGED_APPLICATIONS)

REFRESH_SIGNALS = f"""
WITH before_update AS (SELECT application_id, [{_FLAGS}] AS old_flags FROM ({FRAUD_SIGNALS})),
after_update AS (SELECT *, [{_FLAGS}] AS new_flags FROM ({build_signals_sql(_MERGED_APPLICATIONS)}))
SELECT application_id,
    CASE WHEN old_flags IS NULL THEN 'added' WHEN new_flags IS NULL THEN 'removed'
        ELSE 'reflagged' END AS change,
    {_FLAGS}
FROM before_update FULL JOIN after_update USING (application_id)
WHERE old_flags IS DISTINCT FROM new_flags"""

# Maps each object to its (fraud, outstanding principal) columns, with None for an absent column.
_CONTROLS = {
    **dict.fromkeys(_TABLES, (None, None)),
    **dict.fromkeys(VIEW_QUERIES, ("fraud_applications", None)),
    "fact_loan": (None, "outstanding_principal"),
    "fact_loan_application": ("is_fraud", None),
    "vw_fraud_signals": ("is_fraud", None),
    "vw_fraud_hotspots": ("num_fraud", None),
    "vw_metric_base": ("is_fraud", "outstanding_principal"),
    "vw_geo_hotspots_kring": ("cell_fraud", None),
    "vw_geo_province_choropleth": ("fraud_applications", "outstanding_principal_idr"),
    "vw_ls_portfolio_overview": ("flagged_applications", "outstanding_principal_idr"),
    "vw_ls_disbursement_by_month": (None, "outstanding_principal_idr"),
    "vw_ls_portfolio_by_province": (None, "outstanding_principal_idr"),
    "vw_ls_impossible_travel": (None, None),
}


def _build_control_totals_sql(name: str) -> str:
    relation = _TABLES[name][0] if name in _TABLES else f"({VIEW_QUERIES[name]})"
    fraud_expr, outstanding_expr = (
        f"coalesce(sum({c}::BIGINT), 0)" if c else "NULL" for c in _CONTROLS[name]
    )
    return f"""
SELECT '{name}' AS obj, count(*) AS n, {fraud_expr}::BIGINT AS fraud, {outstanding_expr}::BIGINT AS outstanding_idr
FROM {relation}"""


_CONTROL_TOTALS = " UNION ALL ".join(map(_build_control_totals_sql, _CONTROLS))
_CORRECTED_TOTALS = re.sub(r"(?<!')\bfact_loan", "corrected_loan", _CONTROL_TOTALS)

CORRECTED_LOANS = f"SELECT * EXCLUDE (updated_ts) FROM ({streams_sql.STREAM_LOAN_BOOK})"

REFRESH_ANALYTICS = f"""
WITH corrected_loan_application AS MATERIALIZED {_MERGED_APPLICATIONS},
corrected_loan AS MATERIALIZED ({CORRECTED_LOANS})
SELECT obj, 'before' AS stage, * EXCLUDE (obj) FROM ({_CONTROL_TOTALS})
UNION ALL
SELECT obj, 'after', * EXCLUDE (obj) FROM ({_CORRECTED_TOTALS})"""

_MONTHLY_TOTALS = f"""
SELECT "month", coalesce(sum(applications), 0)::BIGINT AS applications,
    coalesce(sum(fraud), 0)::BIGINT AS fraud_applications, coalesce(sum(loans), 0)::BIGINT AS loans,
    coalesce(sum(principal_amount) / 1e9, 0) AS disbursed_bn,
    count(*) FILTER (device_ring_flag) AS ring_applications,
    coalesce(sum(repay_paid), 0)::BIGINT AS repay_paid
FROM (
    SELECT {month("application_date")} AS "month", 1 AS applications, is_fraud::INT AS fraud
    FROM {APPLICATIONS}
    UNION ALL BY NAME
    SELECT {month("disbursement_date")} AS "month", 1 AS loans, principal_amount FROM fact_loan
    UNION ALL BY NAME
    SELECT {month("application_date")} AS "month", device_ring_flag FROM ({FRAUD_SIGNALS})
    UNION ALL BY NAME
    SELECT disbursement_month AS "month", repay_paid FROM ({metrics_sql.METRIC_BASE})) figures
GROUP BY 1 HAVING count(figures.applications) + count(figures.loans) > 0"""


def _delivered(stage: int, date_filter: str) -> str:
    return f"""
SELECT {stage} AS stage, * FROM (
    WITH known_loan_application AS (FROM fact_loan_application WHERE application_date {date_filter}),
    known_loan AS (FROM fact_loan WHERE disbursement_date {date_filter}),
    known_repayment AS (FROM fact_repayment WHERE due_date {date_filter})
    {_MONTHLY_TOTALS.replace("fact_", "known_")})"""


APPEND_NEW_BUSINESS = f"""
{_delivered(0, "< DATE '2025-11-01'")} UNION ALL {_delivered(1, "< DATE '2025-12-01'")}
UNION ALL SELECT 2, * FROM ({_MONTHLY_TOTALS})"""


def _build_rule_counts_sql(
    stage: str, applications: str, ring: int, **thresholds: int
) -> str:
    return f"""(
WITH screened AS MATERIALIZED ({build_signals_sql(applications, ring=ring, **thresholds)}),
rings AS (SELECT device_id FROM screened GROUP BY 1 HAVING count(DISTINCT customer_id) >= {ring})
SELECT '{stage}' AS stage, 'impossible_travel' AS signal, count(*) AS flagged,
    {FRAUD_COUNT} AS fraud_flagged, count(*) AS listed
FROM screened WHERE impossible_travel_flag
UNION ALL
SELECT '{stage}', 'device_ring', count(*), {FRAUD_COUNT}, (SELECT count(*) FROM rings)
FROM screened WHERE device_ring_flag
UNION ALL
SELECT '{stage}', 'location_mismatch', count(*), {FRAUD_COUNT}, NULL
FROM screened WHERE location_mismatch_flag)"""


RETUNE_FRAUD_RULES = f"""
{_build_rule_counts_sql("installed", APPLICATIONS, ring=5)} UNION ALL
{_build_rule_counts_sql("retuned", APPLICATIONS, ring=6, kmh=900, leg_km=0, home_km=50)} UNION ALL
{_build_rule_counts_sql("refreshed", _MERGED_APPLICATIONS, ring=6, kmh=900, leg_km=0, home_km=50)}"""

_LAYER_DIMENSIONS = """
    province app_province product_name acquisition_channel credit_score_band disbursement_month
    loan_status hex_res7""".split()

PUBLISH_METRIC_LAYER = f"WITH base AS ({metrics_sql.METRIC_BASE})" + " UNION ALL ".join(
    f"""
SELECT '{",".join(pair)}' AS grain,
    {", ".join(name if name in pair else f"NULL AS {name}" for name in _LAYER_DIMENSIONS)},
    * EXCLUDE ({", ".join(pair)})
FROM (SELECT {", ".join(pair)}, {metrics_sql.MEASURES} FROM base GROUP BY 1, 2)"""
    for pair in combinations(_LAYER_DIMENSIONS, 2)
)

PORTFOLIO_RISK_HISTORY = f"""
WITH days AS (SELECT DATE '2025-12-15' + range::INT AS as_of_date FROM range(17)),
states AS (
    SELECT loan_id, status, outstanding_principal, dpd FROM fact_loan
    UNION ALL BY NAME FROM loan_updates),
daily AS (
    SELECT DISTINCT ON (as_of_date, loan_id) * FROM days, states
    WHERE effective_ts IS NULL OR effective_ts::DATE <= as_of_date
    ORDER BY effective_ts DESC NULLS LAST, update_id DESC)
SELECT as_of_date, province,
    count(DISTINCT customer_id) FILTER (status IN ('current', 'delinquent')) AS active_borrowers,
    sum(outstanding_principal)::BIGINT AS outstanding_principal_idr,
    {" / ".join(at_risk("dpd > 30"))} AS par30, {" / ".join(at_risk("dpd >= 90"))} AS npl_ratio
FROM daily JOIN (SELECT loan_id, customer_id FROM fact_loan) USING (loan_id)
LEFT JOIN dim_customer USING (customer_id)
GROUP BY 1, 2"""

PUBLISH_REPORT_PACK = " UNION ALL ".join(f"""
SELECT '{name}' AS view_name,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE {query})) AS column_names, count(*) AS n,
    sum(applications)::BIGINT AS applications, sum(fraud_applications)::BIGINT AS fraud_applications
FROM (
    FROM ({query}) UNION ALL BY NAME SELECT 0 AS applications, 0 AS fraud_applications WHERE false
)""" for name, query in VIEW_QUERIES.items() if name.startswith("vw_ls_"))

REFRESH_LENDING_DASHBOARD = " UNION ALL ".join(
    _build_chart_sql(*chart)
    for chart in (
        ("monthly", metrics_sql.KPI_MONTHLY_DISBURSEMENT, "mth", "disbursed_bn"),
        (
            "province",
            metrics_sql.KPI_PROVINCE_EXPOSURE,
            "province",
            "disbursed_bn",
            _ORDER_BY_VALUE,
        ),
        ("npl_product", metrics_sql.KPI_NPL_BY_PRODUCT, "product", "npl_pct"),
        (
            "channel",
            metrics_sql.KPI_APPROVAL_BY_CHANNEL,
            "channel",
            "approval_pct",
            _ORDER_BY_VALUE,
        ),
        ("status", metrics_sql.KPI_LOAN_STATUS_MIX, "status", "loans"),
    )
)

VALIDATE_APPLICATIONS = f"""
SELECT application_id, found = '' AS accepted, nullif(found, '') AS problems
FROM (
    SELECT application_id, concat_ws(',',
        if({_is_orphan_key("customer_id", "dim_customer")}, 'unknown_customer', NULL),
        if(product_name IS NULL, 'unknown_product', NULL),
        if(requested_amount IS NULL OR requested_amount NOT BETWEEN min_amount AND max_amount,
            'bad_amount', NULL),
        if({valid()}, NULL, 'bad_point'), if(device_id IS NULL, 'no_device', NULL)) AS found
    FROM {APPLICATIONS} t LEFT JOIN dim_product USING (product_id))"""

_CHECKS = {
    "fact_loan_application": {
        "application_repeated": _is_duplicate_key(
            "application_id", "fact_loan_application"
        ),
        "application_customer": _is_orphan_key("customer_id", "dim_customer"),
        "application_product": _is_orphan_key("product_id", "dim_product"),
    },
    "fact_loan": {
        "loan_customer": _is_orphan_key("customer_id", "dim_customer"),
        "loan_product": _is_orphan_key("product_id", "dim_product"),
        "loan_application": _is_orphan_key("application_id", "fact_loan_application"),
        "loan_not_approved": _has_application("decision IS DISTINCT FROM 'approved'"),
        "loan_shared_application": _is_duplicate_key("application_id", "fact_loan"),
        "loan_before_decision": _has_application("t.disbursement_date < decision_date"),
    },
    "fact_repayment": {
        "repayment_repeated": _is_duplicate_key("repayment_id", "fact_repayment"),
        "repayment_loan": _is_orphan_key("loan_id", "fact_loan"),
    },
    "dim_customer": {"customer_province": _is_orphan_key("province", "dim_province")},
}

INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{name}' AS check_name, count(*) AS rows_checked, count(*) FILTER (fails) AS violations
FROM (SELECT {violation_expr} AS fails FROM (SELECT DISTINCT * FROM {table}) t)"""
    for table, checks in _CHECKS.items()
    for name, violation_expr in checks.items()
)
