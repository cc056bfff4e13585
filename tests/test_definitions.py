"""Tests that queries without a SQL definition return no rows for empty input tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbline.queries.catalog import QUERIES
from kerbline.queries.definitions import list_sql_definitions
from tests.support import get_selected_test_params

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_sql_definitions()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected case. Queries run concurrently, since planning dominates on small inputs."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in get_selected_test_params(request)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(results, name, tables):
    assert results.pop((name, tables)).result().num_rows == 0
