"""Check that every query with an exact result matches its SQL definition."""

import pytest

from tests.compare import assert_matches_definition
from tests.feed_files import write_feeds
from tests.side_by_side import started_cases
from tillstream.catalog import QUERIES
from tillstream.definitions import get_sql_definition


@pytest.fixture(scope="module")
def comparisons(request, spark, strained_spark, tables, awkward, tmp_path_factory):
    datasets = {
        "given": (spark, str(tables / "sf0.01")),
        "awkward": (strained_spark, awkward),
        "empty": (spark, write_feeds(tmp_path_factory.mktemp("empty"))),
    }

    def compare(shop: str, name: str) -> None:
        (session, input_path), query = datasets[shop], QUERIES[name]
        result_df = query(session, input_path)
        if get_sql_definition(query):
            assert_matches_definition(result_df, input_path, query)
        if shop != "empty":
            assert not result_df.isEmpty()
        elif not get_sql_definition(query):
            assert result_df.isEmpty()

    with started_cases(request, compare) as cases:
        yield cases


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("shop", ["given", "awkward", "empty"])
def test_query_matches_sql_definition(shop, name, comparisons, request):
    comparisons[request.node.name].result()
