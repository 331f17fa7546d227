"""Per-namespace fraud thresholds, persisted as the single-row table `fraud_rules`.

The table is a regular upstream dependency of the views, so all later jobs use it across sessions,
and a change invalidates only the views that depend on it.
"""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanatlas.operators.signals import DEFAULT_RULES, FraudRules
from loanatlas.sources.namespace import Namespace

RULES = "fraud_rules"

_SQL_TYPES = {float: "double", int: "int", str: "string"}


def load_rules(namespace: Namespace | None) -> FraudRules:
    """Load the namespace's rules, or the defaults if it is None or has no stored rules."""
    if namespace is None or not namespace.details(RULES):
        return DEFAULT_RULES
    return FraudRules(**namespace.read(RULES).first().asDict())


def store_rules(namespace: Namespace, rules: FraudRules | None = None) -> None:
    """Persist `rules` (default: the current rules), skipping the write if already stored."""
    current_rules = load_rules(namespace)
    if rules not in (None, current_rules) or not namespace.details(RULES):
        rules_df = _rules_to_df(namespace.spark, rules or current_rules)
        namespace.replace_table(
            RULES, rules_df, "The thresholds by which the views flag applications."
        )


def _rules_to_df(spark: SparkSession, rules: FraudRules) -> DataFrame:
    columns = [
        F.lit(getattr(rules, field.name)).cast(_SQL_TYPES[field.type]).alias(field.name)
        for field in fields(rules)
    ]
    return spark.range(1, numPartitions=1).select(columns)
