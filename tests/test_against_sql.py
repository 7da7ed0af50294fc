"""Check that every query with a reference SQL file returns the same columns, types and rows as that SQL."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from stallwatch import crosscheck, scratch
from stallwatch.registry import get_all_queries
from tests.support import assert_same_rows, get_executed_plan, run_sql

QUERY_NAMES = [name for name in get_all_queries() if name in crosscheck.definitions()]
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle on small datasets."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    }

    thread_state = threading.local()
    original_write = scratch._write_and_read

    def record_plan_and_write(df, *args):
        getattr(thread_state, "plans", []).append(get_executed_plan(df))
        return original_write(df, *args)

    def run_query(name: str):
        thread_state.plans = []
        result_df = get_all_queries()[name](spark, data_dir)
        return (
            result_df.dtypes,
            result_df.collect(),
            "".join([*thread_state.plans, get_executed_plan(result_df)]),
        )

    pool = ThreadPoolExecutor(6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "_write_and_read", record_plan_and_write)
        yield {
            name: pool.submit(run_query, name)
            for name in QUERY_NAMES
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(results, data_dir, name):
    expected_columns, expected_rows = run_sql(data_dir, crosscheck.statement(name))
    columns, rows, plan = results[name].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
