"""Check that every query with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from boothplan.catalog import all_queries
from boothplan.concurrency import submit
from boothplan.sql_statements import SqlStatements
from tests.comparison import assert_matches_sql

STATEMENTS = SqlStatements()
QUERIES = {name: query for name, query in all_queries().items() if name in STATEMENTS}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward):
    """Yield futures for the selected comparisons, run in a thread pool because one alone would leave most cores idle."""
    source_dirs = {"sample": sample, "awkward": awkward}

    def compare_with_sql(name: str, dataset: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, source_dirs[dataset]),
            source_dirs[dataset],
            STATEMENTS.standalone(name),
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    cases = [(params["name"], params["tables"]) for params in selected_params]
    yield {case: submit(pool, spark, compare_with_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "wrong",
    [
        "SELECT facility_name, cpa + 0.01 AS cpa FROM ({})",
        "SELECT upper(facility_name) AS facility_name, cpa FROM ({})",
        "SELECT facility_name, cpa::BIGINT AS cpa FROM ({})",
        "SELECT * FROM ({}) OFFSET 1",
    ],
)
def test_comparison_detects_mismatch(spark, awkward, wrong):
    statement = wrong.format(STATEMENTS.standalone("cpa_by_facility"))
    with pytest.raises(AssertionError):
        assert_matches_sql(
            QUERIES["cpa_by_facility"](spark, awkward), awkward, statement
        )
