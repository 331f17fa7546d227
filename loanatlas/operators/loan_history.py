"""Loan state history (SCD Type 2) and daily portfolio risk snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns, sum_columns
from loanatlas.operators.metrics import NON_PERFORMING
from loanatlas.operators.sequences import with_next
from loanatlas.operators.skew import lookup
from loanatlas.operators.updates import LOAN_STATE

# A loan state's contribution to the portfolio totals during its validity interval.
_CONTRIBUTIONS = {
    "active": "IF(status IN ('current', 'delinquent'), 1, 0)",
    "balances": "IF(outstanding_principal IS NULL, 0, 1)",
    "outstanding": "coalesce(outstanding_principal, 0)",
    "over_30_days": "IF(dpd > 30, coalesce(outstanding_principal, 0), 0)",
    "non_performing": f"IF({NON_PERFORMING}, coalesce(outstanding_principal, 0), 0)",
}


def state_history(loans: DataFrame, loan_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per loan state, valid over [valid_from, valid_to).

    The initial state from `loans` has a null `valid_from`, and the latest state a null `valid_to`.
    Updates with the same loan and timestamp are deduplicated, keeping the highest `update_id`.
    Updates for unknown loans are ignored.
    """
    deduplicated_updates = (
        loan_updates.groupBy("loan_id", F.col("effective_ts").alias("valid_from"))
        .agg(F.max_by(F.struct(*LOAN_STATE), "update_id").alias("state"))
        .transform(with_next, "loan_id", ["valid_from"], ["valid_from"])
    )
    updated_states = lookup(
        deduplicated_updates, loans.select("loan_id", "customer_id"), ["loan_id"]
    ).selectExpr(
        "loan_id", "customer_id", "state.*", "valid_from", "next.valid_from AS valid_to"
    )
    first_updates = loan_updates.groupBy("loan_id").agg(
        F.min("effective_ts").alias("valid_to")
    )
    initial_states = loans.select("loan_id", "customer_id", *LOAN_STATE)
    return updated_states.unionByName(
        initial_states.join(first_updates, "loan_id", "left"), True
    )


def daily_risk(
    history: DataFrame, customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute end-of-day active borrowers, outstanding principal and risk ratios by home province.

    Each state emits a positive delta on its start date and a negative delta on its end date, so
    the cost scales with the number of states rather than with loans times days.
    """
    start = f"DATE '{start_date}'"
    end = f"DATE '{end_date}'"
    signed_bounds = (
        f"1, date(valid_from), -1, coalesce(date(valid_to), date_add({end}, 1))"
    )
    deltas = {name: f"sum(sign * {expr})" for name, expr in _CONTRIBUTIONS.items()}
    active_loans = F.sum("active").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    active_borrower_delta = "int(active_loans > 0) - int(active_loans - active > 0)"
    return (
        history.selectExpr("*", f"stack(2, {signed_bounds}) AS (sign, since)")
        .withColumn("day", F.expr(f"greatest(since, {start})"))
        .filter(f"day <= {end}")
        .groupBy("customer_id", "day")
        .agg(*alias_columns(**deltas))
        .withColumn("active_loans", active_loans)
        .withColumn(
            "active", F.expr(f"IF(customer_id IS NULL, 0, {active_borrower_delta})")
        )
        .join(customers.select("customer_id", "province"), "customer_id", "left")
        .groupBy("province", "day")
        .agg(*sum_columns(_CONTRIBUTIONS))
        .withColumn("days_left", F.expr(f"explode(sequence(0, datediff({end}, day)))"))
        .groupBy(*alias_columns(as_of_date="date_add(day, days_left)"), "province")
        .agg(
            *alias_columns(
                active_borrowers="sum(active)",
                outstanding_principal_idr="IF(sum(balances) > 0, sum(outstanding), NULL)",
                par30="try_divide(sum(over_30_days), sum(outstanding))",
                npl_ratio="try_divide(sum(non_performing), sum(outstanding))",
            )
        )
    )
