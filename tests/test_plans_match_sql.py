"""Check that every plan with a reference SQL query returns the same result as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from feedgauge.plans.catalog import discover_plans
from tests.compare import assert_matches_sql


def get_reference_sql(plan):
    return getattr(import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None)


PLANS = discover_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since a single comparison leaves most cores idle."""

    def compare(name, folder):
        assert_matches_sql(
            PLANS[name](spark, folder), get_reference_sql(PLANS[name]), folder
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_plan_matches_sql
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                compare, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }


@pytest.mark.parametrize("name", [name for name in PLANS if name not in PLANS_WITH_SQL])
def test_plan_without_sql_handles_empty_logs(spark, empty_dir, name):
    expected_counts = {
        "aa_pvalues": 10_000,
        "aa_test_job": 1,
        "bootstrap_lift_interval": 2,
        "bucket_forecast": 2016,
    }
    assert len(PLANS[name](spark, empty_dir).collect()) == expected_counts.get(name, 0)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
def test_plan_matches_sql(comparisons, name, folder):
    comparisons[name, folder].result()
