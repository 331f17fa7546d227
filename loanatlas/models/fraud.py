"""Models trained on reviewed applications to predict fraud and its reason for newer ones.

Training only uses labels from before the cutoff date.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanatlas.functions.clock import month_number
from loanatlas.functions.columns import alias_columns
from loanatlas.functions.geo import APP_POINT
from loanatlas.functions.hexgrid import NEIGHBORHOOD, point_to_cell
from loanatlas.models import naive_bayes, patterns
from loanatlas.models.patterns import steps
from loanatlas.operators.signals import FLAGS
from loanatlas.operators.skew import lookup
from loanatlas.scratch import checkpoint

CUTOFF = date(2025, 1, 1)

SIGNAL_FEATURES = (
    "home_distance_km IS NULL",
    *steps("home_distance_km", (5, 15, 50, 150, 500)),
    "prev_event_ts IS NULL",
    *steps("implied_speed_kmh", (10, 100, 400, 900)),
    "travel_km_from_prev > 100",
    "impossible_travel_flag",
    "foreign_ip_flag",
    "foreign_ip_flag AND location_mismatch_flag",
    *steps("device_customer_count", (2, 3, 4, 5, 8, 12, 25, 100)),
    *steps("try_divide(device_app_count, device_customer_count)", (1.5, 3)),
    *steps("requested_amount", (3e6, 8e6, 20e6)),
)
_LOCATION_FEATURES = steps(
    "earlier_fraud / (earlier_reviewed + 10)", (0.02, 0.05, 0.1, 0.2, 0.4)
)


def fraud_scores(signals: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Return the fraud probability and raised flag count for applications on or after `cutoff`.

    Features are the signals and the fraud rate of the application's grid cell in prior months.
    """
    is_new = f"event_ts >= TIMESTAMP_NTZ '{cutoff}'"
    dataset = checkpoint(
        signals.select(
            "application_id",
            patterns.pattern(SIGNAL_FEATURES),
            *alias_columns(
                flags_raised=" + ".join(f"int({flag})" for flag in FLAGS),
                is_new=is_new,
                label=f"IF({is_new}, NULL, int(is_fraud))",
                cell=point_to_cell(APP_POINT, NEIGHBORHOOD),
                month=month_number("event_ts"),
            ),
        )
    )
    combined_pattern = F.shiftleft(
        "pattern", len(_LOCATION_FEATURES)
    ) + patterns.pattern(_LOCATION_FEATURES)
    dataset = checkpoint(
        lookup(dataset, _cell_fraud_history(dataset), ["cell", "month"], "left").select(
            "application_id",
            "flags_raised",
            "is_new",
            "label",
            combined_pattern.alias("pattern"),
        )
    )
    model = patterns.fit(dataset, len(SIGNAL_FEATURES) + len(_LOCATION_FEATURES))
    return patterns.with_probabilities(dataset.filter("is_new"), model).selectExpr(
        "application_id", "flags_raised", "probabilities[1] AS fraud_score"
    )


def fraud_reasons(signals: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Predict the most likely reason and its probability for confirmed fraud on or after `cutoff`.

    Any reason seen before `cutoff` can be predicted. If there are none, both outputs are null.
    """
    fraud_cases = checkpoint(
        signals.filter("is_fraud").select(
            "application_id",
            "fraud_reason",
            patterns.pattern(SIGNAL_FEATURES),
            *alias_columns(is_new=f"event_ts >= TIMESTAMP_NTZ '{cutoff}'"),
        )
    )
    labeled_cases = fraud_cases.filter("NOT is_new AND fraud_reason IS NOT NULL")
    new_cases = fraud_cases.filter("is_new")
    train_df = labeled_cases.select("pattern", F.col("fraud_reason").alias("label"))
    predictions = naive_bayes.classify(new_cases, train_df, len(SIGNAL_FEATURES))
    return lookup(new_cases, predictions, ["pattern"], "left").selectExpr(
        "application_id", "fraud_reason", "label AS predicted_reason", "confidence"
    )


def _cell_fraud_history(applications: DataFrame) -> DataFrame:
    """Count the reviewed and fraudulent applications in all prior months, per cell and month."""
    prior_months = (
        Window.partitionBy("cell")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        applications.groupBy("cell", "month")
        .agg(*alias_columns(reviewed="count(label)", fraud="sum(label)"))
        .select(
            "cell",
            "month",
            F.sum("reviewed").over(prior_months).alias("earlier_reviewed"),
            F.sum("fraud").over(prior_months).alias("earlier_fraud"),
        )
    )
