"""Incremental view maintenance for the large layers, driven by signed changes to their sources.

Each `of_*` function takes the materialized layer and `changes` keyed by source name, and returns
the layer's own signed changes. The changes must already have been applied to the sources.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns, sum_columns
from loanatlas.functions.signed import SIGN, compute_changes
from loanatlas.jobs.rules import load_rules
from loanatlas.jobs.star_schema import fact_table
from loanatlas.operators import metrics
from loanatlas.operators.ledger import repayment_rollup
from loanatlas.operators.signals import (
    FraudRules,
    device_usage,
    fraud_signals,
    with_device_ring,
)
from loanatlas.operators.subtotals import Subtotals
from loanatlas.scratch import write_through
from loanatlas.sources.lookups import KeyPrefilter, filter_by_keys
from loanatlas.sources.monthly import MonthlyTable
from loanatlas.sources.schemas import APPLICATIONS, CUSTOMERS, LOANS, REPAYMENTS
from loanatlas.sources.tables import LendingTables

REPAYMENT_TOTALS = "repayment_totals"
LAST_DUE = "last_due_date"

Changes = Mapping[str, DataFrame]


def of_signals(signals: MonthlyTable, changes: Changes) -> DataFrame:
    """Compute fraud signal changes for the affected customers and devices.

    A changed application also affects its customer's next journey and its device's counts. Only
    those customers are resequenced. A device's other rows are compared only if its usage changed,
    so relabelling an application with a default fingerprint skips them. The few false positives
    from `KeyPrefilter` produce no changes, so no join is needed to remove them.
    """
    tables = LendingTables.in_namespace(signals.namespace)
    rules = load_rules(signals.namespace)
    usage_deltas = (
        changes[APPLICATIONS]
        .groupBy("device_id", "customer_id")
        .agg(*sum_columns([SIGN]))
    )
    customer_filter = KeyPrefilter(
        _materialize_distinct("customer_id", changes[APPLICATIONS])
    )
    changed_device_ids = _materialize_distinct(
        "device_id", usage_deltas.filter(f"{SIGN} != 0")
    )
    affected_applications = write_through(
        customer_filter.passing(tables.applications())
    )
    device_filter = KeyPrefilter(
        _materialize_distinct("device_id", changed_device_ids, affected_applications)
    )
    usage = write_through(device_usage(device_filter.passing(tables.applications())))
    shared_device_signals = customer_filter.stopped(
        KeyPrefilter(changed_device_ids).passing(signals.read())
    )
    affected_customers = write_through(customer_filter.passing(tables.customers()))
    new_signals = fraud_signals(
        affected_applications, affected_customers, tables.provinces(), usage, rules
    )
    old_signals = customer_filter.passing(signals.read())
    return compute_changes(old_signals, new_signals).unionByName(
        _usage_signal_changes(shared_device_signals, usage, rules)
    )


def of_metric_base(base: MonthlyTable, changes: Changes) -> DataFrame:
    """Compute metric base changes by rejoining only the affected applications.

    An application is affected if it, its loan or that loan's repayment totals changed.
    """
    namespace = base.namespace
    tables = LendingTables.in_namespace(namespace)
    loans = fact_table(namespace, LOANS)
    affected_dfs = [changes[name] for name in (APPLICATIONS, LOANS) if name in changes]
    if REPAYMENT_TOTALS in changes:
        affected_dfs.append(
            loans.matching(_materialize_distinct("loan_id", changes[REPAYMENT_TOTALS]))
        )
    affected_ids = _materialize_distinct("application_id", *affected_dfs)
    affected_loans = write_through(loans.matching(affected_ids))
    applications = write_through(
        fact_table(namespace, APPLICATIONS).matching(affected_ids)
    )
    new_base = metrics.base_from_totals(
        applications,
        tables.customers().transform(
            filter_by_keys(_materialize_distinct("customer_id", applications))
        ),
        tables.products(),
        tables.provinces(),
        affected_loans,
        namespace.read(REPAYMENT_TOTALS).transform(
            filter_by_keys(affected_loans.select("loan_id"))
        ),
    )
    return compute_changes(base.matching(affected_ids), new_base)


def repayment_totals(repayments: DataFrame) -> DataFrame:
    """Aggregate repayments per loan.

    Totals are dated by the last instalment's due date, so new batches do not rewrite closed loans.
    """
    return repayment_rollup(repayments, **{LAST_DUE: "max(due_date)"})


def of_repayment_totals(totals: MonthlyTable, changes: Changes) -> DataFrame:
    """Compute changes to per-loan repayment totals.

    New instalments are added to the existing totals. The ledger is read only if rows were removed.
    """
    repayment_changes = changes[REPAYMENTS]
    affected_ids = _materialize_distinct("loan_id", repayment_changes)
    old_totals = totals.matching(affected_ids)
    if repayment_changes.filter(f"{SIGN} < 0").isEmpty():
        partial_totals = old_totals.unionByName(repayment_totals(repayment_changes))
        sum_exprs = sum_columns(old_totals.drop("loan_id", LAST_DUE).columns)
        new_totals = partial_totals.groupBy("loan_id").agg(
            *sum_exprs, F.max(LAST_DUE).alias(LAST_DUE)
        )
    else:
        new_totals = repayment_totals(
            fact_table(totals.namespace, REPAYMENTS).matching(affected_ids)
        )
    return compute_changes(old_totals, new_totals)


def of_groups(
    build: Callable[[DataFrame, FraudRules], DataFrame],
    view: MonthlyTable,
    changes: Changes,
) -> DataFrame:
    """Compute changes to a grouped aggregate view by recomputing only the changed keys.

    This supports maxima and distinct counts, which cannot retract a removed row incrementally.
    """
    ((source_name, source_changes),) = changes.items()
    changed_keys = _materialize_distinct(*view.key, source_changes)
    source_df = view.namespace.read(source_name).transform(filter_by_keys(changed_keys))
    return compute_changes(
        view.matching(changed_keys), build(source_df, load_rules(view.namespace))
    )


def of_subtotals(
    subtotals: Subtotals, stored: MonthlyTable, changes: Changes
) -> DataFrame:
    """Compute changes to the stored subtotals.

    The source is queried only for customers who may have entered or left a distinct count.
    """
    ((source_name, source_changes),) = changes.items()
    read_table = stored.namespace.read
    affected_customers = None
    if subtotals.trait:
        customer_ids = _materialize_distinct("customer_id", source_changes)
        affected_customers = read_table(CUSTOMERS).transform(
            filter_by_keys(customer_ids)
        )
    return subtotals.changes(
        stored.read(), source_changes, read_table(source_name), affected_customers
    )


def _usage_signal_changes(
    signals: DataFrame, usage: DataFrame, rules: FraudRules
) -> DataFrame:
    """Compute the signal changes caused by updated device `usage`.

    Old and new values are compared within each row, which avoids an aggregation.
    """
    usage_cols = [*usage.columns[1:], "device_ring_flag"]
    old_struct, new_struct = (
        F.struct(*usage_cols, *alias_columns(**{SIGN: f"{sign}L"})) for sign in (-1, 1)
    )
    return (
        with_device_ring(
            signals.withColumn("old", old_struct).drop(*usage_cols), usage, rules
        )
        .filter(
            " OR ".join(f"old.{name} IS DISTINCT FROM {name}" for name in usage_cols)
        )
        .select(
            *signals.drop(*usage_cols).columns, F.inline(F.array("old", new_struct))
        )
    )


def _materialize_distinct(column: str, *dfs: DataFrame) -> DataFrame:
    """Materialize the distinct values of `column` across `dfs`.

    This gives Spark accurate size statistics, so it broadcasts the result only if it is small.
    """
    values = reduce(DataFrame.union, (df.select(column) for df in dfs))
    return write_through(values.distinct())
