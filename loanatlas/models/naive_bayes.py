"""Bernoulli naive Bayes on feature bitmasks, stored as a DataFrame to allow any number of labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.operators.skew import lookup
from loanatlas.scratch import checkpoint

_PRIOR_EXAMPLES = 1


def classify(df: DataFrame, train_df: DataFrame, num_features: int) -> DataFrame:
    """Predict the most likely `label` and its `confidence` for each distinct `pattern` in `df`.

    `train_df` must have `pattern` and `label` columns. Per-label feature rates are smoothed towards
    the overall rate, so that rare labels are neither ruled out nor favored.
    """
    counts = checkpoint(
        _explode_features(train_df.groupBy("pattern", "label").count(), num_features)
        .groupBy("trait", "label")
        .agg(*alias_columns(size="sum(count)", yes="sum(count * answer)"))
    )
    base_rates = counts.groupBy("trait").agg(
        *alias_columns(usual="(sum(yes) + 1) / (sum(size) + 2)")
    )
    smoothed_rate = f"(yes + {_PRIOR_EXAMPLES} * usual) / (size + {_PRIOR_EXAMPLES})"
    log_likelihood = _exact_sum(
        f"ln(IF(answer = 1, {smoothed_rate}, 1 - {smoothed_rate}))"
    )
    scores = checkpoint(
        _explode_features(df.select("pattern").distinct(), num_features)
        .join(counts.join(base_rates, "trait"), "trait")
        .groupBy("pattern", "label")
        .agg(*alias_columns(score=f"ln(max(size)) + {log_likelihood}"))
    )
    best_scores = scores.groupBy("pattern").agg(
        *alias_columns(best="max(struct(score, label))")
    )
    normalizer = _exact_sum("exp(score - best.score)")
    return (
        lookup(scores, best_scores, ["pattern"])
        .groupBy("pattern")
        .agg(*alias_columns(label="max(best.label)", confidence=f"1 / {normalizer}"))
    )


def _explode_features(patterns: DataFrame, num_features: int) -> DataFrame:
    exploded = patterns.selectExpr(
        "*", f"explode(sequence(0, {num_features - 1})) AS trait"
    )
    return exploded.withColumn("answer", F.expr("getbit(pattern, trait)"))


def _exact_sum(expr: str) -> str:
    return f"double(sum(CAST({expr} AS DECIMAL(18, 12))))"
