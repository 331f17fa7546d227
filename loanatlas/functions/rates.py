"""Ratio expressions and rounding for published metrics. A zero or null denominator yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aggregates over applications. Unreviewed applications have a null label and do not count as fraud.
FRAUD_COUNT = "count_if(is_fraud)"
FRAUD_AMOUNT = "coalesce(sum(IF(is_fraud, requested_amount, NULL)), 0)"
APPROVED_COUNT = "count_if(decision = 'approved')"


def ratio(numerator: str, denominator: str, scale: int | None = None) -> Column:
    """Return the ratio, optionally rounded to `scale` decimal places with ties away from zero."""
    quotient = f"try_divide({numerator}, {denominator})"
    return F.expr(quotient if scale is None else f"round({quotient}, {scale})")


def published_rate(numerator: str, denominator: str) -> Column:
    """Return a rate for reporting, rounded to five decimal places and then to four.

    Double rounding keeps reports consistent with the metric layer, which uses five places.
    For example, 5 / 11 becomes 0.4546.
    """
    return F.round(ratio(numerator, denominator, 5), 4)


def share_at_risk(arrears_condition: str) -> str:
    """Return SQL for the share of outstanding principal on loans matching `arrears_condition`."""
    return (
        f"try_divide(coalesce(sum(IF({arrears_condition}, outstanding_principal, NULL)), 0),"
        " sum(outstanding_principal))"
    )
