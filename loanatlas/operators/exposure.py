"""Exposure and risk summaries across applications, loans and repayments.

Each table is aggregated to its parent's grain before joining, which prevents join fan-out from
multiple instalments per loan or multiple loans per application.
"""

from pyspark.sql import DataFrame

from loanatlas.functions.columns import alias_columns, sum_columns
from loanatlas.functions.rates import APPROVED_COUNT, FRAUD_COUNT, ratio
from loanatlas.operators.signals import ANY_FLAG

BAD_LOAN = "status IN ('default', 'written_off')"


def fraud_exposure_by_reason(
    applications: DataFrame, loans: DataFrame, repayments: DataFrame
) -> DataFrame:
    """Aggregate requests, approvals, disbursements, collections and losses per fraud reason."""
    application_aggs = {
        "applications": "count(*)",
        "approved": APPROVED_COUNT,
        "requested_idr": "sum(requested_amount)",
    }
    loan_aggs = {
        "loans_funded": "count(*)",
        "bad_loans": f"count_if({BAD_LOAN})",
        "disbursed_idr": "sum(principal_amount)",
        "collected_idr": "sum(amount_paid)",
    }
    fraud_applications = applications.filter("is_fraud")
    loan_metrics = (
        loans.join(fraud_applications, "application_id", "left_semi")
        .join(
            repayments.groupBy("loan_id").agg(*sum_columns(["amount_paid"])),
            "loan_id",
            "left",
        )
        .groupBy("application_id")
        .agg(*alias_columns(**loan_aggs))
    )
    return (
        fraud_applications.join(loan_metrics, "application_id", "left")
        .groupBy("fraud_reason")
        .agg(*alias_columns(**application_aggs), *sum_columns(loan_aggs))
        .fillna(0, [*application_aggs, *loan_aggs])
        .selectExpr("*", "disbursed_idr - collected_idr AS unrecovered_idr")
    )


def customer_risk_profile(
    customers: DataFrame, flagged: DataFrame, loans: DataFrame, repayments: DataFrame
) -> DataFrame:
    """Return application, signal, loan and repayment metrics per customer, active or not.

    `flagged` is the result of `signals.with_flags`.
    """
    application_metrics = flagged.groupBy("customer_id").agg(
        *alias_columns(
            applications="count(*)",
            fraud_applications=FRAUD_COUNT,
            devices="count(DISTINCT device_id)",
            last_event_ts="max(event_ts)",
            signalled_applications=f"count_if(device_id IS NOT NULL AND {ANY_FLAG})",
        )
    )
    repayment_metrics = repayments.groupBy("loan_id").agg(
        *sum_columns(["amount_paid", "installment_amount"]),
        *alias_columns(missed="count_if(status = 'missed')"),
    )
    loan_metrics = (
        loans.join(repayment_metrics, "loan_id", "left")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                loans="count(*)",
                disbursed_idr="sum(principal_amount)",
                outstanding_idr="sum(outstanding_principal)",
                max_dpd="max(dpd)",
                missed_installments="sum(missed)",
                collection_rate=ratio(
                    "coalesce(sum(amount_paid), 0)", "sum(installment_amount)"
                ),
            )
        )
    )
    profile = (
        customers.select("customer_id", "province", "credit_score_band")
        .join(application_metrics, "customer_id", "left")
        .join(loan_metrics, "customer_id", "left")
    )
    zero_fill_columns = [
        name
        for name, dtype in profile.dtypes
        if dtype == "bigint" and name != "max_dpd"
    ]
    return profile.fillna(0, zero_fill_columns)
