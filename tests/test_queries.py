"""Check each deterministic query against its reference SQL."""

import re
from functools import partial

import pytest

from holdlake.analytics import sql as analytics_sql
from holdlake.audits import sql as audits_sql
from holdlake.plans import sql as plans_sql
from holdlake.registry import discover_queries
from holdlake.tracing import sql as tracing_sql
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    get_physical_plan,
    settings,
    run_checks_concurrently,
)

QUERIES = discover_queries()
EXPECTED_SQL = {
    name: getattr(sql_module, name.upper())
    for sql_module in (plans_sql, audits_sql, analytics_sql, tracing_sql)
    for name in QUERIES
    if hasattr(sql_module, name.upper())
}
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in EXPECTED_SQL]
QUERIES_WITH_FIXED_ROWS = [
    "create_hold_store",
    "hold_lookups",
    "hold_share_by_audience",
    "hold_share_by_year",
    "holds_report_lines",
    "missing_batch_days",
    "purge_size",
]


def compare(spark, folder: str, name: str) -> None:
    result = QUERIES[name](spark, folder)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas", get_physical_plan(result)
    )
    assert_matches_sql(result, folder, EXPECTED_SQL[name])


@pytest.fixture(scope="module")
def compared_on_samples(request, spark):
    return run_checks_concurrently(
        request, partial(compare, spark, get_data_folder("sf0.001"))
    )


@pytest.fixture(scope="module")
def compared_on_hostile(request, spark, hostile_folder):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return run_checks_concurrently(request, partial(compare, spark, hostile_folder))


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_sample_tables(compared_on_samples, name):
    compared_on_samples[name].result()


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_edge_case_tables_without_auto_broadcast(
    compared_on_hostile, name
):
    compared_on_hostile[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_FIXED_ROWS)
def test_fixed_rows_are_returned_for_empty_tables(spark, empty_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_folder), empty_folder, EXPECTED_SQL[name]
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_handle_edge_case_and_empty_tables(
    spark, hostile_folder, empty_folder, name
):
    edge_case_result = QUERIES[name](spark, hostile_folder)
    empty_input_result = QUERIES[name](spark, empty_folder)
    assert edge_case_result.dtypes == empty_input_result.dtypes
    assert len(empty_input_result.collect()) <= len(edge_case_result.collect())
