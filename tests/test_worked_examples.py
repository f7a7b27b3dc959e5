"""Check queries against hand-computed results to catch errors shared with the reference SQL."""

import pytest

from holdlake.registry import discover_queries
from tests.hostile import write_tables
from tests.support import sort_rows, rows, run_checks_concurrently
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    folders = {name: tmp_path_factory.mktemp(name) for name in EXAMPLES}

    def run_example(name: str) -> list[tuple]:
        tables, _, predicate = EXAMPLES[name]
        result = discover_queries()[name](spark, write_tables(folders[name], tables))
        return rows(result.filter(predicate))

    return run_checks_concurrently(request, run_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_worked_example(results, name):
    assert results[name].result() == list(
        map(pytest.approx, sort_rows(EXAMPLES[name].expected))
    )
