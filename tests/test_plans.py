"""Check that every plan matches its SQL definition on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pytest

from starkeep.plans.definitions import get_definition_file, read_sql_definition
from starkeep.plans.index import discover_plans
from tests.support import STRESS_SETTINGS, assert_matches_sql, configured

PLANS = discover_plans()
DEFINITIONS = {
    name: read_sql_definition(plan)
    for name, plan in PLANS.items()
    if get_definition_file(plan).is_file()
}
# When its input streams stay in sync, the streaming star refresh matches the batch job.
DEFINITIONS["stream_star_refresh"] = DEFINITIONS["retail_star_refresh"]

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def comparisons(
    request, spark, awkward_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    with suppress(pytest.skip.Exception):
        data_dirs["sample"] = str(request.getfixturevalue("data_root") / "sf0.001")

    def check_plan(name: str, dataset: str) -> None:
        session = spark.newSession()
        with configured(session, STRESS_SETTINGS if dataset == "awkward" else {}):
            result_df = PLANS[name](session, data_dirs[dataset])
            assert_matches_sql(result_df, DEFINITIONS[name], data_dirs[dataset])
            executed_plan = result_df._jdf.queryExecution().executedPlan().toString()
            assert not [
                operator
                for operator in UNSCALABLE_OPERATORS
                if operator in executed_plan
            ]

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(check_plan, *case)
        for case in selected_cases
        if case[1] in data_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_plan_matches_sql_definition(request, comparisons, name, tables):
    if tables == "sample":
        request.getfixturevalue("data_root")
    comparisons[name, tables].result()
