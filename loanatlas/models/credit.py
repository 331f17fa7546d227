"""Probability-of-default model that trains on older loans and scores newer ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.models import patterns
from loanatlas.models.patterns import steps
from loanatlas.operators.exposure import BAD_LOAN
from loanatlas.operators.skew import lookup
from loanatlas.scratch import checkpoint

CUTOFF = date(2024, 7, 1)

# Use only features known at disbursement. Age, gender and province are excluded for fair lending.
_CATEGORIES = ("credit_score_band", "income_band", "employment_type")
_LOAN_TERMS = ("principal_amount", "tenor_months", "disbursement_date", "join_date")
_LOAN_FEATURES = (
    *steps("principal_amount", (2e6, 4e6, 8e6, 16e6, 32e6)),
    *steps("tenor_months", (6, 12, 18)),
    "disbursement_date < join_date",
)
# Thresholds on the log ratio of a category value's default rate to the overall default rate.
_RISK_THRESHOLDS = (-1.2, -0.8, -0.5, -0.25, -0.1, 0.1, 0.25, 0.5, 0.8)
_PRIOR_LOANS = 50


def default_scores(
    loans: DataFrame, customers: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the default probability of loans disbursed to known customers on or after `cutoff`.

    The model is trained on earlier loans with a final outcome: paid off, defaulted or written off.
    """
    is_new = f"disbursement_date >= DATE '{cutoff}'"
    outcome = f"CASE WHEN {BAD_LOAN} THEN 1 WHEN status = 'paid_off' THEN 0 END"
    disbursed_loans = checkpoint(
        loans.filter("disbursement_date IS NOT NULL")
        .join(customers, "customer_id")
        .select(
            "loan_id",
            *_CATEGORIES,
            *_LOAN_TERMS,
            *alias_columns(is_new=is_new, label=f"IF({is_new}, NULL, {outcome})"),
        )
    )
    encoded = disbursed_loans
    features = list(_LOAN_FEATURES)
    for category in _CATEGORIES:
        encoded = lookup(
            encoded, _relative_risks(disbursed_loans, category), [category], "left"
        )
        features += steps(f"coalesce({category}_risk, 0)", _RISK_THRESHOLDS)
    dataset = checkpoint(
        encoded.select(
            "loan_id",
            "credit_score_band",
            "is_new",
            "label",
            patterns.pattern(features),
        )
    )
    model = patterns.fit(dataset, len(features))
    return patterns.with_probabilities(dataset.filter("is_new"), model).selectExpr(
        "loan_id", "credit_score_band", "probabilities[1] AS default_score"
    )


def _relative_risks(loans: DataFrame, category: str) -> DataFrame:
    """Target-encode each value of `category` as the log ratio of its default rate to the overall rate.

    Rates are smoothed with `_PRIOR_LOANS` average loans, so rare values (e.g. typos) score as average.
    """
    overall_rate = loans.agg(F.expr("(sum(label) + 1) / (count(label) + 2)")).scalar()
    smoothed_rate = f"(bad + {_PRIOR_LOANS} * overall) / (ended + {_PRIOR_LOANS})"
    return (
        loans.groupBy(category)
        .agg(*alias_columns(bad="sum(label)", ended="count(label)"))
        .withColumn("overall", overall_rate)
        .selectExpr(category, f"ln({smoothed_rate} / overall) AS {category}_risk")
    )
