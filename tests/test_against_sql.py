"""Compare deterministic queries with their DuckDB reference SQL on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crisol.queries import (
    history,
    landing,
    quality,
    streams,
    streams_sql,
    warehouse,
)
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, setups):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(query, statement, tables):
        spark, folder = setups[tables]
        assert_matches_sql(query(spark, folder), folder, statement)

    tests = request.session.items
    cases = [
        test.callspec.params for test in tests if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_stream_distinct_lines_matches_sql_ignoring_line_id(setups, tables):
    spark, folder = setups[tables]
    lines_df = streams.stream_distinct_lines(spark, folder)
    assert_matches_sql(lines_df.drop("line_id"), folder, streams_sql.DISTINCT_SAP_LINES)
    assert lines_df.select("line_id").distinct().count() == lines_df.count()
