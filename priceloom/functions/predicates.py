"""Filter predicates that select rows of the clean table for reports."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

from priceloom.functions.dates import SEASONS
from priceloom.functions.prices import PREMIUM_MIN_PRICE
from priceloom.functions.text import UNKNOWN

# Below these sample sizes, review ratios and genre statistics are too noisy to publish.
MIN_TOTAL_REVIEWS = 10
MIN_GAMES_PER_GENRE = 50


def has_valid_price() -> Column:
    """Match free or paid games. Like all price predicates here, this excludes null prices."""
    return expr("Price >= 0")


def is_paid() -> Column:
    """Match games priced above zero."""
    return expr("Price > 0")


def is_premium() -> Column:
    """Match games in the premium price band."""
    return expr(f"Price >= {PREMIUM_MIN_PRICE}")


def paid_price() -> Column:
    """Return the price for paid games and null otherwise, for paid-only aggregates."""
    return when(is_paid(), col("Price"))


def costs_at_most(max_price: float) -> Column:
    """Match prices at or below the cap. A NaN cap matches none, though Spark sorts NaN highest."""
    return lit(False) if math.isnan(max_price) else col("Price") <= max_price


def search_pattern(pattern: str) -> str:
    """Make a Java regular expression case-insensitive, including for non-ASCII letters."""
    return f"(?iU){pattern}"


def name_matches(pattern: str) -> Column:
    """Match the regular expression anywhere in the name, ignoring case."""
    return col("Name").rlike(search_pattern(pattern))


def has_known_season() -> Column:
    """Match games with a known release season."""
    return col("ReleaseSeason").isin(*SEASONS)


def has_known_publisher() -> Column:
    """Match games with a known publisher."""
    return expr(f"Publisher != '{UNKNOWN}'")


def has_valid_reviews(min_total_reviews: int = MIN_TOTAL_REVIEWS) -> Column:
    """Match games with a review ratio in [0, 1] and enough reviews for it to be meaningful."""
    return expr(
        f"ReviewRatio >= 0 AND ReviewRatio <= 1 AND TotalReviews >= {min_total_reviews}"
    )


def has_valid_price_and_reviews() -> Column:
    """Match games with a valid price and valid reviews, for comparing price with review ratio."""
    return has_valid_price() & has_valid_reviews()


def has_enough_games(min_games: int = MIN_GAMES_PER_GENRE) -> Column:
    """Match aggregated rows whose ``games_count`` is large enough to publish."""
    return col("games_count") >= min_games
