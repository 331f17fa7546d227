"""Logistic regression on binary features, fitted on row counts per feature bitmask (`pattern`).

Most features are thresholds on a few numeric columns, which bounds the number of distinct patterns.
The counts are sufficient statistics for the regression, so its iterations never rescan the input.
"""

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.operators.skew import lookup
from loanatlas.scratch import checkpoint

_MAX_FEATURES = 63
_PRIOR_WEIGHT = 0.01


def steps(expr: str, thresholds: Iterable[float]) -> list[str]:
    """Build one `expr >= threshold` feature per threshold, so the model can fit nonlinear effects."""
    return [f"{expr} >= {threshold}" for threshold in thresholds]


def pattern(features: Sequence[str]) -> Column:
    """Build the `pattern` bitmask column with one bit per SQL condition, treating null as false."""
    if len(features) > _MAX_FEATURES:
        raise ValueError(
            f"At most {_MAX_FEATURES} traits fit a pattern, got {len(features)}"
        )
    bits = (
        f"IF({feature}, {1 << position}L, 0L)"
        for position, feature in enumerate(features)
    )
    return F.expr(" | ".join(bits)).alias("pattern")


def fit(
    train_df: DataFrame, num_features: int, num_classes: int = 2
) -> LogisticRegressionModel:
    """Fit a model that predicts the class index `label` from `pattern`, ignoring unlabeled rows.

    Every class gets a small prior weight, so fitting succeeds even if a class has no examples.
    """
    counts = train_df.filter("label IS NOT NULL").groupBy("pattern", "label").count()
    prior = train_df.sparkSession.range(num_classes, numPartitions=1).selectExpr(
        "0L", "int(id)", f"{_PRIOR_WEIGHT}D"
    )
    # A single sorted partition fixes the summation order, making the model exactly reproducible.
    weighted = (
        counts.union(prior)
        .repartition(1)
        .sortWithinPartitions("pattern", "label", "count")
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-3, tol=1e-5, maxIter=100
    )
    return regression.fit(checkpoint(_with_features(weighted, num_features)))


def with_probabilities(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add a per-class `probabilities` array, scoring each distinct `pattern` only once."""
    patterns = _with_features(df.select("pattern").distinct(), model.numFeatures)
    scores = model.transform(patterns).select(
        "pattern", vector_to_array(F.col("probability")).alias("probabilities")
    )
    return lookup(df, scores, ["pattern"])


def _with_features(patterns: DataFrame, num_features: int) -> DataFrame:
    feature_values = F.expr(
        f"transform(sequence(0, {num_features - 1}), i -> double(getbit(pattern, i)))"
    )
    return patterns.withColumn("features", array_to_vector(feature_values))
