"""Instalment ledger reconciliation and aggregations by loan, cohort and month."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanatlas.functions.clock import month_number
from loanatlas.functions.columns import alias_columns, sum_columns
from loanatlas.functions.rates import ratio
from loanatlas.operators.loans import REPORTING_DATE, installment_schedule
from loanatlas.operators.skew import task_count

# Input columns required by `repayment_rollup`.
ROLLUP_INPUTS = ("loan_id", "installment_amount", "amount_paid", "status")

COLLECTION_KEY = ("due_month", "product_name")
_COLLECTION_TOTALS = {
    "installments": "count(*)",
    "on_time": "count_if(status = 'on_time')",
    "late": "count_if(status = 'late')",
    "missed": "count_if(status = 'missed')",
    "due_idr": "coalesce(sum(installment_amount), 0)",
    "paid_idr": "coalesce(sum(amount_paid), 0)",
}

# Arrears buckets, most severe first, by minimum days past due of the oldest unpaid instalment.
_ARREARS_BUCKETS = {"90+": 90, "31-89": 31, "0-30": 0}
_MONTHS_PER_PASS = 60


def repayment_rollup(repayments: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate amounts paid and due, on-time and total instalments, and `extra_aggs` by loan."""
    return repayments.groupBy("loan_id").agg(
        *alias_columns(
            repay_paid="sum(amount_paid)",
            repay_due="sum(installment_amount)",
            repay_ontime="count_if(status = 'on_time')",
            repay_total="count(*)",
            **extra_aggs,
        )
    )


def reconcile_schedule(
    loans: DataFrame,
    repayments: DataFrame,
    as_of: date = REPORTING_DATE,
    tolerance: int = 1000,
    postings: int | None = None,
) -> DataFrame:
    """Return instalments due by `as_of` that are missing, unscheduled, duplicated or misbilled.

    The default `tolerance` allows for billed amounts being rounded up to the nearest thousand.
    `postings` is an estimated row count for `repayments`. It only affects the number of partitions,
    and passing it avoids a count.
    """
    key_cols = ["loan_id", "due_date"]
    scheduled = installment_schedule(loans, as_of).selectExpr(
        *key_cols, "installment_amount AS owed"
    )
    posted = repayments.filter(f"due_date <= DATE '{as_of}'").selectExpr(
        *key_cols, "installment_amount AS billed", "true AS is_posted"
    )
    agg_exprs = {
        "scheduled_amount": "max(owed)",
        "ledger_rows": "count(is_posted)",
        "ledger_amount": "sum(billed)",
    }
    issue = f"""CASE
        WHEN ledger_rows = 0 THEN 'not_posted'
        WHEN scheduled_amount IS NULL THEN 'unscheduled'
        WHEN ledger_rows > 1 THEN 'multiple_postings'
        WHEN (abs(ledger_amount - scheduled_amount) <= {tolerance}) IS NOT TRUE THEN 'wrong_amount'
    END"""
    row_count = scheduled.count() + (posted.count() if postings is None else postings)
    # Keys are nearly unique on each side, so map-side partial aggregation would only waste memory.
    return (
        scheduled.unionByName(posted, allowMissingColumns=True)
        .repartition(task_count(loans.sparkSession, row_count), *key_cols)
        .groupBy(*key_cols)
        .agg(*alias_columns(**agg_exprs))
        .select(*key_cols, *alias_columns(issue=issue), *agg_exprs)
        .filter("issue IS NOT NULL")
    )


def vintage_curves(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Return cumulative collection and ever-missed rates by monthly cohort and months on book."""
    cohorts = loans.filter("disbursement_date IS NOT NULL").selectExpr(
        "loan_id", "trunc(disbursement_date, 'month') AS disbursement_month"
    )
    agg_exprs = {
        name: _COLLECTION_TOTALS[name] for name in ("due_idr", "paid_idr", "missed")
    }
    first_miss = F.min(F.expr("IF(missed > 0, months_on_book, NULL)"))
    totals_by_age = (
        # Pre-aggregate to one row per loan and month, so that pooled loans do not cause skew.
        repayments.groupBy(
            "loan_id", *alias_columns(due_month=month_number("due_date"))
        )
        .agg(*alias_columns(**agg_exprs))
        .join(cohorts, "loan_id")
        .withColumn(
            "months_on_book",
            F.expr(f"due_month - {month_number('disbursement_month')}"),
        )
        .filter("months_on_book >= 0")
        .withColumn("first_miss", first_miss.over(Window.partitionBy("loan_id")))
        .groupBy("disbursement_month", "months_on_book")
        .agg(
            *sum_columns(agg_exprs),
            *alias_columns(first_misses="count_if(months_on_book = first_miss)"),
        )
    )
    cumulative_window = Window.partitionBy("disbursement_month").orderBy(
        "months_on_book"
    )
    due, paid, missed = (
        F.sum(name).over(cumulative_window)
        for name in ("due_idr", "paid_idr", "first_misses")
    )
    cohort_sizes = cohorts.groupBy("disbursement_month").agg(
        *alias_columns(cohort_loans="count(*)")
    )
    return totals_by_age.join(cohort_sizes, "disbursement_month").select(
        "disbursement_month",
        "months_on_book",
        "cohort_loans",
        *alias_columns(
            cum_due_idr=due,
            cum_paid_idr=paid,
            cum_collection_rate=F.try_divide(paid, due),
        ),
        *alias_columns(
            loans_ever_missed=missed,
            ever_missed_rate=F.try_divide(missed, "cohort_loans"),
        ),
    )


def arrears_roll_rates(
    repayments: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute monthly roll rates between arrears buckets from `first_month` to `last_month`.

    Month-end arrears are reconstructed from due and payment dates. A loan with no arrears is
    "clear" while it has future instalments. After that it is "closed" and no longer tracked.
    """
    first, last = (month.year * 12 + month.month for month in (first_month, last_month))
    if last < first:
        raise ValueError(f"{last_month} is before {first_month}")
    transition_dfs = (
        _count_bucket_transitions(
            repayments, start - 1, min(_MONTHS_PER_PASS, last - start + 1)
        )
        for start in range(first, last + 1, _MONTHS_PER_PASS)
    )
    from_bucket_total = F.sum("loans").over(
        Window.partitionBy("month_end", "from_bucket")
    )
    return reduce(DataFrame.union, transition_dfs).withColumn(
        "roll_rate", F.col("loans") / from_bucket_total
    )


def collections(
    repayments: DataFrame, loans: DataFrame, products: DataFrame
) -> DataFrame:
    """Return status counts, amounts due and paid, and collection rate by due month and product."""
    product_names = loans.join(products, "product_id").select("loan_id", "product_name")
    return _with_collection_rate(
        repayments.join(product_names, "loan_id", "left")
        .withColumn("due_month", F.trunc("due_date", "month"))
        .groupBy(*COLLECTION_KEY)
        .agg(*alias_columns(**_COLLECTION_TOTALS))
    )


def merge_collections(totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Merge two `collections` results computed over disjoint sets of instalments."""
    combined = (
        totals.unionByName(new_totals)
        .groupBy(*COLLECTION_KEY)
        .agg(*sum_columns(_COLLECTION_TOTALS))
    )
    return _with_collection_rate(combined)


def _with_collection_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn("collection_rate", ratio("paid_idr", "due_idr"))


def _count_bucket_transitions(
    repayments: DataFrame, base_month: int, num_months: int
) -> DataFrame:
    """Count bucket transitions in each of the `num_months` months after month number `base_month`.

    Sets of month ends are encoded as bitmasks, with bit 0 for the base month. A loan's history is
    then a single bitwise OR aggregate, regardless of how many instalments it has.
    """

    def build_mask_from(date_expr: str) -> str:
        offset = f"coalesce({month_number(date_expr)} - {base_month}, {num_months + 1})"
        return f"shiftleft(-1L, least(greatest({offset}, 0), {num_months + 1}))"

    def build_bucket_expr(bit: str) -> str:
        overdue_cases = " ".join(
            f"WHEN getbit(overdue_{days}, {bit}) = 1 THEN '{name}'"
            for name, days in _ARREARS_BUCKETS.items()
        )
        return f"CASE {overdue_cases} WHEN getbit(to_come, {bit}) = 1 THEN 'clear' ELSE 'closed' END"

    masks = {
        "started": build_mask_from("due_date"),
        "to_come": f"~{build_mask_from('due_date')}",
        **{
            f"overdue_{days}": f"{build_mask_from(f'due_date + {days}')} & ~{build_mask_from('paid_date')}"
            for days in _ARREARS_BUCKETS.values()
        },
    }
    month_end = f"last_day(add_months(DATE '0000-01-01', {base_month - 1} + bit))"
    return (
        repayments.groupBy("loan_id")
        .agg(
            *alias_columns(**{name: f"bit_or({mask})" for name, mask in masks.items()})
        )
        .selectExpr("*", f"explode(sequence(1, {num_months})) AS bit")
        .filter("getbit(started & (to_come | overdue_0), bit - 1) = 1")
        .groupBy(
            "bit",
            *alias_columns(
                from_bucket=build_bucket_expr("bit - 1"),
                to_bucket=build_bucket_expr("bit"),
            ),
        )
        .agg(*alias_columns(loans="count(*)"))
        .selectExpr(f"{month_end} AS month_end", "* EXCEPT (bit)")
    )
