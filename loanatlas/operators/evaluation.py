"""Evaluate fraud rules against investigator labels. Unlabelled rows are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.functions.rates import FRAUD_COUNT, ratio
from loanatlas.operators.sequences import running_totals
from loanatlas.operators.signals import ANY_FLAG, FLAGS
from loanatlas.scratch import checkpoint

TUNABLE_SIGNALS = ("implied_speed_kmh", "home_distance_km", "device_customer_count")

_THRESHOLDS_PER_TASK = 4096


def signal_scorecard(signals: DataFrame) -> DataFrame:
    """Return confusion counts, precision, recall and detected fraud amount per rule and combined."""
    rules = {flag.removesuffix("_flag"): flag for flag in FLAGS} | {"any": ANY_FLAG}
    metric_structs = (
        f"""named_struct(
            'signal', '{name}',
            'true_positives', count_if({flag} AND is_fraud),
            'false_positives', count_if({flag} AND NOT is_fraud),
            'false_negatives', count_if(NOT {flag} AND is_fraud),
            'true_negatives', count_if(NOT {flag} AND NOT is_fraud),
            'caught', coalesce(sum(IF({flag} AND is_fraud, requested_amount, NULL)), 0))"""
        for name, flag in rules.items()
    )
    return (
        signals.filter("is_fraud IS NOT NULL")
        .selectExpr(f"inline(array({', '.join(metric_structs)}))")
        .select(
            "*",
            *alias_columns(
                precision=ratio("true_positives", "true_positives + false_positives"),
                recall=ratio("true_positives", "true_positives + false_negatives"),
                caught_amount_idr="caught",
            ),
        )
        .drop("caught")
    )


def signal_threshold_curves(signals: DataFrame) -> DataFrame:
    """Return the precision and recall of `value >= threshold` at each observed integer threshold."""
    stack_args = ", ".join(f"'{signal}', floor({signal})" for signal in TUNABLE_SIGNALS)
    histogram = checkpoint(
        signals.filter("is_fraud IS NOT NULL")
        .selectExpr(
            "is_fraud",
            f"stack({len(TUNABLE_SIGNALS)}, {stack_args}) AS (signal, threshold)",
        )
        .groupBy("signal", "threshold")
        .agg(*alias_columns(flagged="count(*)", fraud_flagged=FRAUD_COUNT))
    )
    total_fraud = histogram.filter(f"signal = '{TUNABLE_SIGNALS[0]}'").agg(
        F.sum("fraud_flagged")
    )
    bins = histogram.filter("threshold IS NOT NULL").withColumn(
        "block", F.expr(f"-(threshold div {_THRESHOLDS_PER_TASK})")
    )
    count_columns = ["flagged", "fraud_flagged"]
    return running_totals(
        bins, ["signal"], "block", [F.desc("threshold")], count_columns
    ).select(
        "signal",
        "threshold",
        *count_columns,
        *alias_columns(
            precision=ratio("fraud_flagged", "flagged"),
            recall=F.try_divide("fraud_flagged", total_fraud.scalar()),
        ),
    )
