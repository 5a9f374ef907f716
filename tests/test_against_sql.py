"""Check every query that has a SQL equivalent against DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lodgeflow.catalog import all_queries, sql_statements
from lodgeflow.errors import LodgeflowError
from lodgeflow.operators.skew import DEFAULT_MIN_ROWS, MIN_ROWS_SETTING
from lodgeflow.session import setting
from tests.support import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = sql_statements()

# Jobs that raise on an empty collection instead of returning an empty result.
QUERIES_REQUIRING_DOCUMENTS = {
    "dimension_collection",
    "documents_to_reports",
    "run_reports",
    "run_stages_separately",
}


@pytest.fixture(scope="class")
def answers(request, spark):
    """Yield the test class's data directory and a future for each query under test.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """
    data_dir = request.getfixturevalue(request.cls.folder)
    tests = [test for test in request.session.items if test.cls is request.cls]
    query_names = [test.callspec.params["name"] for test in tests]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with setting(spark, MIN_ROWS_SETTING, request.cls.hot_key_rows), ThreadPoolExecutor(
        4
    ) as pool:
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}


class TestSampleTables:
    folder = "sample_dir"
    hot_key_rows = str(DEFAULT_MIN_ROWS)

    @pytest.mark.parametrize("name", SQL_STATEMENTS)
    def test_query_matches_reference_sql(self, answers, name):
        data_dir, futures = answers
        assert_matches_sql(futures[name].result(), data_dir, SQL_STATEMENTS[name])


class TestEdgeCaseTablesWithHotKeySplitting(TestSampleTables):
    folder = "awkward_dir"
    hot_key_rows = "4"
