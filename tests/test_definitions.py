"""Test that every query with a SQL definition returns the same rows as that definition."""

import pytest

from priceloom.definitions import has_definition
from priceloom.registry import get_all_queries
from tests.helpers import assert_matches_definition

QUERIES = get_all_queries()

# Query packages tested on sample data by default; the rest use edge-case data. Streaming jobs
# cover the edge-case data in their own tests, with fault injection.
SAMPLE_DATA_DEFAULTS = {"steps", "streaming"}
EDGE_CASE_DATA_DEFAULTS = {
    query.__module__.split(".")[-2] for query in QUERIES.values()
} - SAMPLE_DATA_DEFAULTS
EMPTY_DATA_DEFAULTS = {
    "refresh_all_marts",
    "build_segment_marts",
    "raw_column_profile",
    "rolling_price_trend",
}


def make_query_params(defaults: set[str]) -> list:
    """Return pytest parameters for all queries that have a SQL definition.

    A query is marked ``thorough`` unless its name or package is in ``defaults``.
    """
    return [
        (
            name
            if defaults & {name, query.__module__.split(".")[-2]}
            else pytest.param(name, marks=pytest.mark.thorough)
        )
        for name, query in QUERIES.items()
        if has_definition(name)
    ]


@pytest.mark.parametrize("name", make_query_params(SAMPLE_DATA_DEFAULTS))
def test_matches_sql_on_sample_tables(spark, small_data, name):
    assert_matches_definition(QUERIES[name](spark, small_data), name, small_data)


@pytest.mark.parametrize("name", make_query_params(EDGE_CASE_DATA_DEFAULTS))
def test_matches_sql_on_edge_cases_and_skewed_keys(
    spark, awkward_data, as_if_large, name
):
    assert_matches_definition(QUERIES[name](spark, awkward_data), name, awkward_data)


@pytest.mark.parametrize("name", make_query_params(EMPTY_DATA_DEFAULTS))
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_matches_definition(QUERIES[name](spark, empty_data), name, empty_data)


@pytest.mark.thorough
@pytest.mark.parametrize("name", [name for name in QUERIES if not has_definition(name)])
def test_queries_without_sql_definition_accept_empty_tables(spark, empty_data, name):
    expected_rows = 12 if name == "forecast_monthly_releases" else 0
    assert len(QUERIES[name](spark, empty_data).collect()) == expected_rows
