"""Unsupervised anomaly detection for applications using a histogram-based outlier score (HBOS)."""

import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.operators.sequences import flag_leading
from loanatlas.scratch import checkpoint


def _log_bin(expr: str) -> str:
    """Return SQL for the base-3 log bin of `expr`. There are under 50 bins, and null maps to -1."""
    return f"IF({expr} IS NULL, -1, int(log(3, 1 + greatest({expr}, 0))))"


_BINNED_FEATURES = {
    "place": _log_bin("home_distance_km"),
    "travel": _log_bin("coalesce(implied_speed_kmh, 0) / 50"),
    "device": _log_bin("device_customer_count - 1"),
    "country": "int(foreign_ip_flag)",
    "amount": _log_bin("requested_amount / 1e6"),
}


def application_anomalies(signals: DataFrame, review_percent: float = 1) -> DataFrame:
    """Compute each application's `anomaly_score` and flag the top `review_percent` for review.

    The score sums the surprisal, -ln(bin frequency), of the place, travel, device, country and amount
    features. The review queue size is rounded up, and ties are broken by ascending application ID.
    """
    binned = checkpoint(
        signals.select("application_id", *alias_columns(**_BINNED_FEATURES))
    )
    histograms = defaultdict(dict)
    counts = (
        binned.unpivot([], list(_BINNED_FEATURES), "aspect", "bin")
        .groupBy("aspect", "bin")
        .count()
    )
    for feature, bin_id, count in sorted(counts.collect()):
        histograms[feature][bin_id] = count
    surprisals = (
        _surprisal(feature, histogram) for feature, histogram in histograms.items()
    )
    scored = binned.select(
        "application_id", *alias_columns(anomaly_score=" + ".join(["0D", *surprisals]))
    )
    review_fraction = Fraction(str(review_percent)) / 100
    return flag_leading(
        scored,
        [F.desc("anomaly_score"), "application_id"],
        lambda row_count: math.ceil(row_count * review_fraction),
        "for_review",
    )


def _surprisal(feature: str, histogram: dict[int, int]) -> str:
    total = sum(histogram.values())
    cases = (
        f"WHEN {bin_id} THEN {math.log(total / count)}D"
        for bin_id, count in histogram.items()
    )
    return f"CASE {feature} {' '.join(cases)} END"
