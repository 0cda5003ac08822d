"""Compare every query that has a SQL equivalent with the result of running that SQL in DuckDB."""

from importlib import import_module

import pytest

from cashtide.plans.catalog import named_queries
from tests.support.compare import assert_same_rows, records, run_sql
from tests.support.side_by_side import selected_names, run_concurrently

QUERIES = named_queries()

# Each query's reference SQL is stored under its uppercased name in the sibling `_sql` module.
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    query_names = selected_names(request)
    return run_concurrently(
        lambda name: records(QUERIES[name](spark, data_dir)), query_names
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(data_dir, STATEMENTS[name])
    assert expected, "the tables should give this query something to return"
    assert_same_rows(results[name].result(), expected)
