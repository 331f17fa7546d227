"""Test that change feeds, deliveries and rule changes are applied exactly and incrementally.

The tests share one installation. Each leaves it up to date and using the default rules.
"""

import uuid
from dataclasses import replace
from datetime import date, datetime

import pytest

from loanatlas import LendingTables, Namespace
from loanatlas.cli import main
from loanatlas.jobs.definitions import BUILT_IN_VIEWS, METRIC_BASE, SIGNALS
from loanatlas.jobs.deliveries import append_delivery
from loanatlas.jobs.upkeep import REPAYMENT_TOTALS
from loanatlas.operators.signals import DEFAULT_RULES, FraudRules
from loanatlas.plans import warehouse_sql
from loanatlas.sources.schemas import APPLICATIONS, FACTS, LOANS, REPAYMENTS
from tests import awkward
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    stop,
)

TABLES = awkward.tables(seed=3)
LATER = datetime(2030, 1, 1)


@pytest.fixture
def tables(spark, source):
    return lambda **rows_by_table: LendingTables.in_folder(
        spark, source(**rows_by_table)
    )


def assert_views_equal_their_queries(namespace, folder):
    for view, query in (
        warehouse_sql.VIEW_QUERIES | warehouse_sql.DASHBOARD_QUERIES
    ).items():
        assert_matches_sql(namespace.read(view), folder, query)
    speeds = [
        row.implied_speed_kmh
        for row in namespace.read("vw_ls_impossible_travel").collect()
    ]
    assert speeds == sorted(speeds, reverse=True)


def get_versions(namespace):
    return {name: namespace.version(name) for name in namespace.names()}


def corrected(row, update_id, **overrides):
    return {
        **row,
        "update_id": update_id,
        "received_ts": LATER,
        "is_deleted": False,
        **overrides,
    }


def test_no_view_requires_full_refresh_from_large_table():
    large_tables = {*FACTS, SIGNALS, METRIC_BASE, REPAYMENT_TOTALS}
    full_refresh_views = {
        name: view for name, view in BUILT_IN_VIEWS.items() if not view.upkeep
    }
    assert [
        name
        for name, view in full_refresh_views.items()
        if large_tables.intersection(view.inputs)
    ] == []


@pytest.mark.parametrize(
    "name", ["travel_speed_kmh", "home_distance_km", "ring_customers"]
)
def test_rejects_negative_threshold(name):
    with pytest.raises(ValueError):
        replace(DEFAULT_RULES, **{name: -1})
