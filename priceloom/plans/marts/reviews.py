"""Review and price metrics per game and genre, for games that meet a minimum review count."""

from pyspark.sql import DataFrame

from priceloom.functions.numbers import round_scaled
from priceloom.functions.predicates import MIN_TOTAL_REVIEWS, has_valid_reviews
from priceloom.operators.genres import explode_known_genres
from priceloom.operators.ranking import order_by_count_desc
from priceloom.operators.statistics import Measure, compute_rounded_stats
from priceloom.plans.catalogue.storage import get_row_order
from priceloom.plans.marts.pricing import PRICE
from priceloom.schema import require_columns

REVIEW_RATIO = Measure("review_ratio", "ReviewRatio", 3)


def reviewed_games(
    games: DataFrame, min_total_reviews: int = MIN_TOTAL_REVIEWS
) -> DataFrame:
    """Filter to games with a non-null price and valid reviews that meet ``min_total_reviews``."""
    require_columns(games, ["Name", "Price", "ReviewRatio", "TotalReviews", "Genres"])
    return games.dropna(subset="Price").filter(has_valid_reviews(min_total_reviews))


def features(games: DataFrame, min_total_reviews: int = MIN_TOTAL_REVIEWS) -> DataFrame:
    """Return one row per game for plotting price against review ratio, in source file order."""
    return (
        reviewed_games(games, min_total_reviews)
        .orderBy(*get_row_order(games))
        .select(
            "Name",
            round_scaled("Price", 2).alias("Price"),
            round_scaled("ReviewRatio", 4).alias("ReviewRatio"),
            "TotalReviews",
            "Genres",
        )
    )


def by_genre(games: DataFrame, min_total_reviews: int = MIN_TOTAL_REVIEWS) -> DataFrame:
    """Aggregate review ratio, price and review volume per known genre, by descending game count."""
    exploded = explode_known_genres(reviewed_games(games, min_total_reviews))
    metrics = exploded.selectExpr(
        "Genre", "ReviewRatio", "Price", "double(TotalReviews) AS reviews"
    )
    stats = compute_rounded_stats(
        metrics, ["Genre"], [REVIEW_RATIO, PRICE], {"reviews": "sum"}
    )
    return stats.select(
        "Genre",
        "games_count",
        "avg_review_ratio",
        "median_review_ratio",
        "avg_price",
        "median_price",
        round_scaled("reviews / games_count", 1).alias("avg_total_reviews"),
    ).orderBy(*order_by_count_desc("Genre"))
