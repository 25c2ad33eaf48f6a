"""Check that each plan with a reference SQL query returns the same rows as that query."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cabstand.plans.catalog import all_plans, plan_sql
from tests.comparing import assert_matches_sql

PLANS = all_plans()
WITH_SQL = [name for name, plan in PLANS.items() if plan_sql(plan)]

# Plans that return rows even with no input trips: one per service, zone, day, column or scope.
EMPTY_INPUT_ROW_COUNTS = {
    "enriched_trips_shape": 26 + 27,
    "mean_daily_trips": 1,
    "mean_fare_per_mile": 1,
    "duration_distance_correlation": 2,
    "service_outages": 2,
    "zone_demand_trend": 10 * 365,
    "zone_demand_forecast": 10 * 14,
    "zone_flow_rank": 10,
    "zone_catchment_regions": 10,
}


def run_plans(spark, folder: str, plan_names: Iterable[str]) -> dict[str, Future]:
    """Run plans concurrently to save time, since query planning dominates on small inputs."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda plan: plan(spark, folder).toArrow(), PLANS[name])
            for name in plan_names
        }


@pytest.fixture(scope="module", params=["medium_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, tables) -> dict[str, Future]:
    return run_plans(spark, tables, WITH_SQL)


@pytest.fixture(scope="module")
def results_without_trips(spark, empty_tables) -> dict[str, Future]:
    return run_plans(spark, empty_tables, PLANS)


@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_reference_sql(results, tables, name):
    assert_matches_sql(results[name].result(), plan_sql(PLANS[name]), tables)
