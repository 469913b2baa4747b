"""Test each named query against its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pagetempo.catalog import discover_queries
from pagetempo.statements import has_statement
from tests.compare import assert_same_rows, run_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries in the background, four at a time, since planning dominates on small tables."""

    def run_query(name: str, site_dir: str):
        return QUERIES[name](spark, site_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["site"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["site"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("site", ["shop", "odd_site"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(results, request, name, site):
    expected = run_sql(request.getfixturevalue(site), f"SELECT * FROM ${name}")
    assert expected.num_rows > 0
    assert_same_rows(results[name, site].result(), expected)


@pytest.mark.parametrize("site", ["empty_site"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(results, name, site):
    untrained_model_term_count = 4 if name == "conversion_speed_model" else 0
    assert results[name, site].result().num_rows == untrained_model_term_count
