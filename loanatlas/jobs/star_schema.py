"""Jobs that load the star schema and index and validate its applications table."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import with_column_comments, alias_columns
from loanatlas.jobs.sizing import tune_for_tables
from loanatlas.jobs.steps import run_together, step
from loanatlas.operators import updates
from loanatlas.operators.dimensions import calendar_dim
from loanatlas.operators.quality import FRAUD_PREVALENCE, with_problems
from loanatlas.scratch import checkpoint
from loanatlas.sources import descriptions
from loanatlas.sources.monthly import BucketedTable, MonthlyTable
from loanatlas.sources.namespace import Namespace
from loanatlas.sources.schemas import APPLICATIONS, CALENDAR, FACTS, LOANS, REPAYMENTS
from loanatlas.sources.tables import LendingTables

STAR_TABLES = tuple(descriptions.TABLES)
ACCEPTED = "accepted_applications"
QUARANTINE = "quarantined_applications"

# The timestamp column in each feed that records when an update was issued.
_VERSION_TIMESTAMP_COLUMNS = {APPLICATIONS: "received_ts", LOANS: "effective_ts"}


def fact_table(namespace: Namespace, name: str) -> MonthlyTable:
    """Return the applications, loans or repayments table. Repayments are bucketed by loan."""
    key_col, date_col = FACTS[name]
    table_args = (
        namespace,
        name,
        (key_col,),
        date_col,
        descriptions.TABLES[name],
        _get_column_comments(name),
    )
    return (
        BucketedTable(*table_args, owner="loan_id")
        if name == REPAYMENTS
        else MonthlyTable(*table_args)
    )


def version_log_name(name: str) -> str:
    """Return the name of the table with each key's latest update since the fact table's load."""
    return f"{name}__versions"


def version_table(namespace: Namespace, name: str) -> MonthlyTable:
    """Return a fact table's version log.

    It is partitioned by update month so that applying a feed does not rewrite older months.
    """
    return MonthlyTable(
        namespace,
        version_log_name(name),
        (FACTS[name][0],),
        _VERSION_TIMESTAMP_COLUMNS.get(name),
    )


def load_tables(
    inputs: LendingTables, namespace: Namespace, names: tuple[str, ...] = STAR_TABLES
) -> None:
    """Overwrite star schema tables with the source data, unchanged except for deduplication."""

    def load_table(name: str) -> None:
        df = calendar_dim(namespace.spark) if name == CALENDAR else inputs.read(name)
        if name in FACTS:
            version_table(namespace, name).remove()
            table = fact_table(namespace, name)
            write = (
                table.load
                if name == APPLICATIONS and inputs.has_copies
                else table.replace
            )
            write(df)
        else:
            df = with_column_comments(df, _get_column_comments(name))
            namespace.replace_table(name, df, descriptions.TABLES[name])

    with step(f"create {namespace.name}"):
        namespace.create()
    run_together(
        namespace.spark, {f"load {name}": partial(load_table, name) for name in names}
    )


def load_missing_tables(
    inputs: LendingTables, namespace: Namespace, names: Collection[str]
) -> None:
    """Load the named tables that do not exist yet, and index applications if needed."""
    namespace.create()
    load_tables(
        inputs, namespace, tuple(name for name in names if not namespace.can_read(name))
    )
    if APPLICATIONS in names and not updates.is_indexed(namespace.read(APPLICATIONS)):
        index_applications(namespace)


def summarize_tables(namespace: Namespace) -> DataFrame:
    """Return row and column counts for each table, plus the fraud rate for applications."""
    summaries = []
    for name in sorted(STAR_TABLES):
        df = namespace.read(name)
        size_cols = alias_columns(
            obj=F.lit(name), n="count(*)", column_count=F.lit(len(df.columns))
        )
        fraud_cols = alias_columns(**FRAUD_PREVALENCE) if name == APPLICATIONS else []
        summaries.append(df.agg(*size_cols, *fraud_cols))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)


def index_applications(namespace: Namespace) -> None:
    """Rewrite the applications table with cell index columns on every row."""
    with step(f"index {APPLICATIONS}"), tune_for_tables(namespace, [APPLICATIONS]):
        fact_table(namespace, APPLICATIONS).rewrite(updates.indexed_applications)


def quarantine_applications(inputs: LendingTables, namespace: Namespace) -> None:
    """Write valid applications to `ACCEPTED` and invalid ones, with reasons, to `QUARANTINE`."""
    with step("check applications"):
        namespace.create()
        checked_df = checkpoint(
            with_problems(inputs.applications(), inputs.customers(), inputs.products())
        )
    outputs = {
        ACCEPTED: checked_df.filter("problems IS NULL").drop("problems"),
        QUARANTINE: checked_df.filter("problems IS NOT NULL"),
    }
    writes = {
        f"write {name}": partial(namespace.replace_table, name, df)
        for name, df in outputs.items()
    }
    run_together(namespace.spark, writes)


def _get_column_comments(table_name: str) -> dict[str, str]:
    return descriptions.COLUMNS.get(table_name, {})
