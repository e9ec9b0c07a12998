"""The eight dashboard requests, implemented as transformations of the clean table.

They resemble the marts but apply fewer filters: zero and negative prices are included,
``Unknown`` is treated as a regular group, and there is no minimum review count.
"""

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from priceloom.errors import InvalidPatternError
from priceloom.functions.dates import season_rank
from priceloom.functions.predicates import (
    costs_at_most,
    has_known_season,
    name_matches,
    search_pattern,
)
from priceloom.functions.text import trim
from priceloom.operators.genres import explode_genre_tokens
from priceloom.operators.ranking import (
    RowLimit,
    top_n_rows,
    sort_by_calendar,
    largest_groups,
)
from priceloom.operators.statistics import Measure, compute_rounded_stats
from priceloom.plans.catalogue.storage import get_row_order
from priceloom.plans.marts.pricing import PRICE, compute_price_stats
from priceloom.plans.marts.reviews import REVIEW_RATIO
from priceloom.plans.marts.segments import compute_free_paid_split
from priceloom.schema import CLEAN_COLUMNS, require_columns

SEARCH_LIMIT = RowLimit(default=50, lowest=1, highest=500)
SCATTER_LIMIT = RowLimit(default=2000, lowest=100, highest=20_000)
RANKING_LIMIT = RowLimit(default=25, lowest=5, highest=100)


def get_pattern_error(spark: SparkSession, pattern: str) -> str | None:
    """Return the Java regex compilation error for a search pattern, or ``None`` if it is valid."""
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(search_pattern(pattern))
    except IllegalArgumentException as error:
        return str(error).splitlines()[0].partition(" near index")[0]
    return None


def build_search_condition(
    max_price: float | None, name_contains: str | None
) -> Column:
    """Combine the price and name filters. A price cap of 0 applies; an empty pattern is ignored."""
    price_filter = lit(True) if max_price is None else costs_at_most(max_price)
    return price_filter & name_matches(name_contains) if name_contains else price_filter


def search(
    games: DataFrame,
    max_price: float | None = None,
    name_contains: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the first games priced at or below ``max_price`` whose name matches a regex.

    A filter is skipped if its column is missing from the table.
    """
    if name_contains and (
        error := get_pattern_error(games.sparkSession, name_contains)
    ):
        raise InvalidPatternError(
            f"{name_contains!r} is no regular expression: {error}"
        )
    columns = [column for column in CLEAN_COLUMNS if column in games.columns]
    condition = build_search_condition(
        max_price if "Price" in columns else None,
        name_contains if "Name" in columns else None,
    )
    matches = top_n_rows(
        games.filter(condition), get_row_order(games), SEARCH_LIMIT.clamp(limit)
    )
    return matches.select(*columns)


def pricing_by_month(games: DataFrame) -> DataFrame:
    """Compute price statistics for all priced games by release month, in calendar order."""
    required = ["Price", "ReleaseMonth"]
    releases = require_columns(games, required).dropna(subset=required)
    return sort_by_calendar(
        compute_price_stats(releases, "ReleaseMonth", "games_count"), "ReleaseMonth"
    )


def pricing_by_season(games: DataFrame) -> DataFrame:
    """Compute price statistics for all priced games by release season, from Winter to Fall."""
    season = col("ReleaseSeason")
    priced = require_columns(games, ["Price", "ReleaseSeason"]).dropna(subset="Price")
    releases = priced.withColumn("ReleaseSeason", trim(season)).filter(
        has_known_season()
    )
    stats = compute_price_stats(releases, "ReleaseSeason", "games_count")
    return sort_by_calendar(stats, season_rank(season))


def select_scatter_points(games: DataFrame) -> DataFrame:
    """Return the games that have both a price and a review ratio to plot."""
    return games.dropna(subset=["Price", "ReviewRatio"])


def price_vs_ratio(games: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the first points for a scatter plot of price against review ratio, unrounded."""
    columns = ["Name", "Price", "ReviewRatio", "Genres", "Publisher"]
    points = select_scatter_points(require_columns(games, columns))
    return top_n_rows(points, get_row_order(games), SCATTER_LIMIT.clamp(limit)).select(
        *columns
    )


def free_vs_paid(games: DataFrame) -> DataFrame:
    """Split all games into free and paid. Null prices count as free, negative prices as paid."""
    return compute_free_paid_split(require_columns(games, ["IsFree"]))


def reviews_by_genre(games: DataFrame, top_n: int | None = None) -> DataFrame:
    """Compute mean and median review ratio for the top genres by reviewed game count."""
    require_columns(games, ["Genres", "ReviewRatio"])
    return _rank_groups(explode_genre_tokens(games), "Genre", REVIEW_RATIO, top_n)


def reviews_by_publisher(games: DataFrame, top_n: int | None = None) -> DataFrame:
    """Compute mean and median review ratio for the top publishers by reviewed game count."""
    require_columns(games, ["Publisher", "ReviewRatio"])
    with_publisher = games.withColumn("Publisher", trim(col("Publisher"))).filter(
        "Publisher != ''"
    )
    return _rank_groups(with_publisher, "Publisher", REVIEW_RATIO, top_n)


def avg_price_by_genre(games: DataFrame, top_n: int | None = None) -> DataFrame:
    """Compute mean and median price for the top genres by priced game count."""
    require_columns(games, ["Genres", "Price"])
    return _rank_groups(explode_genre_tokens(games), "Genre", PRICE, top_n)


def _rank_groups(
    df: DataFrame, group_column: str, measure: Measure, top_n: int | None
) -> DataFrame:
    """Return the top groups by non-null count of a measure, with its mean and median."""
    stats = compute_rounded_stats(
        df.dropna(subset=measure.column), [group_column], [measure]
    )
    top_groups = largest_groups(stats, group_column, RANKING_LIMIT.clamp(top_n))
    return top_groups.select(
        group_column, "games_count", f"avg_{measure.name}", f"median_{measure.name}"
    )


RANKING_ROUTES = {
    "by-genre": reviews_by_genre,
    "by-publisher": reviews_by_publisher,
    "avg-price-by-genre": avg_price_by_genre,
}
SEARCH_ROUTE = "games"
SCATTER_ROUTE = "price-vs-ratio"
ROUTES = {
    SEARCH_ROUTE: search,
    "by-month": pricing_by_month,
    "by-season": pricing_by_season,
    SCATTER_ROUTE: price_vs_ratio,
    "free-vs-paid": free_vs_paid,
    **RANKING_ROUTES,
}
