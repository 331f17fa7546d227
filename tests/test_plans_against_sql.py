"""Check that every plan expressible in SQL returns the same result as its reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from loanatlas.plans.catalog import all_plans
from tests.support import assert_matches_sql

PLANS = all_plans()
MAX_CONCURRENT_PLANS = 6


def get_reference_sql(plan):
    module = f"{plan.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), plan.__name__.upper(), None
    )


PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]
PLANS_WITHOUT_SQL = [name for name in PLANS if name not in PLANS_WITH_SQL]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward_sample, empty_sample):
    """Run the selected comparisons concurrently, since one small query underutilizes Spark."""
    folders = {"sample": sample, "awkward": awkward_sample, "empty": empty_sample}

    def compare(name, data):
        plan, folder = PLANS[name], folders[data]
        assert_matches_sql(plan(spark, folder), folder, get_reference_sql(plan))

    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_PLANS) as pool:
        yield {test: pool.submit(compare, **test.callspec.params) for test in tests}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql(request, comparisons, name, data):
    comparisons[request.node].result()


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_plan_without_sql_handles_edge_cases_and_empty_tables(
    spark, awkward_sample, empty_sample, name
):
    edge_case_df, empty_df = (
        PLANS[name](spark, folder) for folder in (awkward_sample, empty_sample)
    )
    assert empty_df.dtypes == edge_case_df.dtypes
    assert len(empty_df.collect()) < len(edge_case_df.collect())
