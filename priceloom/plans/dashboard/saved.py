"""Batch execution of a table of saved dashboard requests.

The result for a smaller limit is a prefix of the result for a larger one. Each distinct query
therefore runs once at the maximum limit, and requests get their rows by an equi-join on row number.
"""

import logging
from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, explode, lit, sequence, struct, when

from priceloom.operators.ranking import (
    RowLimit,
    top_n_rows,
    order_by_count_desc,
    with_row_number,
    top_n_per_group,
)
from priceloom.operators.tables import aggregate, union_all
from priceloom.plans.catalogue.storage import get_row_order
from priceloom.plans.dashboard.requests import (
    RANKING_LIMIT,
    RANKING_ROUTES,
    SCATTER_LIMIT,
    SCATTER_ROUTE,
    SEARCH_LIMIT,
    SEARCH_ROUTE,
    get_pattern_error,
    select_scatter_points,
    build_search_condition,
)
from priceloom.sources.workspace import materialize

# Maximum number of distinct searches evaluated in a single scan of the catalogue.
SEARCHES_PER_PASS = 64

_RESULT_COLUMNS = ("Name", "Price", "ReviewRatio")

logger = logging.getLogger(__name__)


def run_saved_rankings(games: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the top genres or publishers for each ranking request, numbered by ``result_no``."""
    games = materialize(games.select("Genres", "Publisher", "Price", "ReviewRatio"))
    output_columns = ("label", "games_count", "avg_value", "median_value")

    def rank_at_max_limit(route: str) -> DataFrame:
        groups = RANKING_ROUTES[route](games, RANKING_LIMIT.highest).toDF(
            *output_columns
        )
        ranked = with_row_number(groups, order_by_count_desc("label"), "result_no")
        return ranked.withColumn("route", lit(route))

    rankings = union_all(map(rank_at_max_limit, RANKING_ROUTES))
    requested_rows = _explode_result_numbers(
        requests.filter(col("route").isin(*RANKING_ROUTES)), "top_n", RANKING_LIMIT
    )
    return requested_rows.join(rankings, ["route", "result_no"]).select(
        "request_id", "result_no", *output_columns
    )


def run_saved_searches(games: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the games for each search and scatter request, numbered by ``result_no``.

    A request with an invalid pattern is logged and returns no rows.
    """
    order_by = get_row_order(games)
    games = materialize(games.select(*order_by, *_RESULT_COLUMNS))

    first_points = top_n_rows(
        select_scatter_points(games), order_by, SCATTER_LIMIT.highest
    )
    points = with_row_number(first_points, order_by, "result_no")
    scatter_requests = requests.filter(col("route") == SCATTER_ROUTE)
    results = [
        _explode_result_numbers(scatter_requests, "row_limit", SCATTER_LIMIT).join(
            points, "result_no"
        )
    ]

    searches = requests.filter(col("route") == SEARCH_ROUTE).withColumn(
        "filters", struct("max_price", "name_contains")
    )
    distinct_searches = aggregate(
        searches, ["filters"], "min(request_id) AS search_id", "count(*) AS uses"
    )
    requested_rows = _explode_result_numbers(
        searches.join(distinct_searches, "filters"), "row_limit", SEARCH_LIMIT
    )
    for search_batch in batched(
        _iter_valid_searches(distinct_searches), SEARCHES_PER_PASS
    ):
        matches = _find_first_matches(games, order_by, search_batch)
        results.append(requested_rows.join(matches, ["search_id", "result_no"]))
    return union_all(
        result.select("request_id", "result_no", *_RESULT_COLUMNS) for result in results
    )


def _explode_result_numbers(
    requests: DataFrame, limit_column: str, limit: RowLimit
) -> DataFrame:
    """Explode each request into one row per ``result_no``, up to its clamped limit."""
    row_count = limit.clamp_column(col(limit_column))
    return requests.withColumn("result_no", explode(sequence(lit(1), row_count)))


def _iter_valid_searches(searches: DataFrame) -> Iterator[Row]:
    """Yield searches with a valid pattern on the driver, for use as literals in the query plan."""
    for search in searches.toLocalIterator():
        pattern = search.filters.name_contains
        if pattern and (error := get_pattern_error(searches.sparkSession, pattern)):
            logger.warning(
                "Request %d and %d equal ones have the invalid pattern %r: %s",
                search.search_id,
                search.uses - 1,
                pattern,
                error,
            )
        else:
            yield search


def _find_first_matches(
    games: DataFrame, order_by: Sequence[str], searches: Sequence[Row]
) -> DataFrame:
    """Find the first matches for several searches in one scan, compiling each pattern once."""
    matched_ids = [
        when(build_search_condition(*search.filters), search.search_id)
        for search in searches
    ]
    matches = games.withColumn("search_id", explode(array(*matched_ids))).dropna(
        subset="search_id"
    )
    return top_n_per_group(
        matches, ["search_id"], order_by, SEARCH_LIMIT.highest, "result_no"
    )
