"""Update the fraud thresholds of a live namespace."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.functions.rates import FRAUD_COUNT
from loanatlas.jobs import views
from loanatlas.jobs.definitions import SIGNALS
from loanatlas.jobs.rules import store_rules
from loanatlas.jobs.steps import step
from loanatlas.operators.signals import FraudRules
from loanatlas.scratch import checkpoint
from loanatlas.sources.namespace import Namespace

# Maps each threshold-based rule to the view that lists its cases for investigators, if any.
_CASE_VIEWS_BY_RULE = {
    "impossible_travel": "vw_ls_impossible_travel",
    "device_ring": "vw_ls_fraud_rings",
    "location_mismatch": None,
}


def retune(namespace: Namespace, rules: FraudRules) -> dict[str, str]:
    """Save `rules` to the namespace and return the `refresh_views` results.

    Facts and labels are not modified, so restoring the previous rules rolls back the change.
    Subsequent feeds and deliveries use the new rules. If interrupted, running this or any other
    job completes the change.
    """
    with step("store the rules"):
        store_rules(namespace, rules)
    return views.refresh_views(namespace)


def summarize_rule_impact(namespace: Namespace) -> DataFrame:
    """Return per-rule counts of flagged applications, flagged fraud and listed cases."""
    summary_dfs = []
    for signal, case_view in _CASE_VIEWS_BY_RULE.items():
        case_count = F.lit(None).cast("long")
        if case_view:
            case_count = namespace.read(case_view).agg(F.count("*")).scalar()
        agg_exprs = alias_columns(flagged="count(*)", fraud_flagged=FRAUD_COUNT)
        counts_df = namespace.read(SIGNALS).filter(f"{signal}_flag").agg(*agg_exprs)
        summary_dfs.append(
            counts_df.select(
                F.lit(signal).alias("signal"), "*", *alias_columns(listed=case_count)
            )
        )
    return checkpoint(reduce(DataFrame.union, summary_dfs))
