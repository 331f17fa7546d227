"""Test that jobs overwrite their output, report the step that failed, and complete on retry."""

import pytest

from loanatlas import LendingTables, Namespace
from loanatlas.jobs.definitions import METRIC_BASE, SIGNALS
from loanatlas.operators import signals
from loanatlas.operators.metrics import MEASURES
from loanatlas.plans import warehouse, warehouse_sql
from loanatlas.sources.schemas import APPLICATIONS, LOANS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    stop,
    stopped_at_change_of,
)


def assert_signals_are_current(namespace):
    tables = LendingTables.in_namespace(namespace)
    recomputed_df = signals.fraud_signals(
        tables.applications(), tables.customers(), tables.provinces()
    )
    assert_same_rows(namespace.read(SIGNALS).collect(), recomputed_df.collect())


def test_refresh_reports_all_changes_after_repeated_failures(
    spark, namespace, awkward_sample
):
    for table_name, after_commit in (
        (APPLICATIONS, True),
        (SIGNALS, False),
        (SIGNALS, True),
    ):
        with stopped_at_change_of(table_name, after_commit):
            warehouse.refresh_signals(spark, awkward_sample, namespace.name)
    changes_df = warehouse.refresh_signals(spark, awkward_sample, namespace.name)
    assert_matches_sql(changes_df, awkward_sample, warehouse_sql.REFRESH_SIGNALS)
    merged_df = namespace.read(APPLICATIONS)
    assert_matches_sql(
        merged_df, awkward_sample, warehouse_sql.MERGE_APPLICATION_UPDATES
    )
    assert_signals_are_current(namespace)
