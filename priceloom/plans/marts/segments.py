"""Segment games into free, cheap, mid-priced and premium price bands."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, zeroifnull

from priceloom.functions.numbers import percent, round_exact, round_scaled
from priceloom.functions.predicates import (
    MIN_GAMES_PER_GENRE,
    has_enough_games,
    has_valid_price,
    is_paid,
    is_premium,
    paid_price,
)
from priceloom.functions.prices import price_band
from priceloom.operators.genres import explode_known_genres
from priceloom.operators.ranking import order_by_count_desc
from priceloom.operators.statistics import Measure, compute_rounded_stats
from priceloom.plans.catalogue.storage import get_row_order
from priceloom.schema import require_columns


def assign_price_bands(games: DataFrame) -> DataFrame:
    """Filter to games with a valid price and derive ``PriceBand`` from the unrounded price."""
    return games.filter(has_valid_price()).withColumn(
        "PriceBand", price_band(col("Price"))
    )


def market_segments(games: DataFrame) -> DataFrame:
    """Return each game with a valid price, along with its price band, in source file order."""
    require_columns(games, ["Name", "Price", "IsFree", "Genres"])
    return (
        assign_price_bands(games)
        .orderBy(*get_row_order(games))
        .select(
            "Name",
            round_scaled("Price", 2).alias("Price"),
            "IsFree",
            "Genres",
            "PriceBand",
        )
    )


def compute_free_paid_split(games: DataFrame) -> DataFrame:
    """Return one row of counts and percentages by ``IsFree``; all zeros for empty input."""
    counts = games.selectExpr(
        "count(*) AS total_games",
        "count_if(IsFree) AS free_games",
        "count(*) - count_if(IsFree) AS paid_games",
    )
    total = col("total_games")
    return counts.withColumns(
        {
            f"{segment}_pct": zeroifnull(
                round_exact(percent(col(f"{segment}_games"), total), 2)
            )
            for segment in ("free", "paid")
        }
    )


def free_vs_paid(games: DataFrame) -> DataFrame:
    """Compute the free/paid split of games with a valid price."""
    return compute_free_paid_split(
        require_columns(games, ["Price", "IsFree"]).filter(has_valid_price())
    )


def by_genre(
    games: DataFrame, min_games_per_genre: int = MIN_GAMES_PER_GENRE
) -> DataFrame:
    """Compute free, paid and premium shares and paid prices per genre, by descending game count.

    Genres below ``min_games_per_genre`` are dropped. A single conditional aggregation computes the
    overall and paid-only metrics. The latter are null, not 0, for a genre with no paid games.
    """
    require_columns(games, ["Price", "IsFree", "Genres"])
    exploded = explode_known_genres(games.filter(has_valid_price())).select(
        "Genre",
        paid_price().alias("paid_price"),
        expr("int(IsFree) AS free_games"),
        is_paid().cast("int").alias("paid"),
        is_premium().cast("int").alias("premium"),
    )
    count_aggs = dict.fromkeys(["free_games", "paid", "premium"], "sum")
    return (
        compute_rounded_stats(
            exploded, ["Genre"], [Measure("price_paid", "paid_price", 2)], count_aggs
        )
        .filter(has_enough_games(min_games_per_genre))
        .withColumn("free_pct", round_scaled("free_games / games_count * 100", 2))
        .select(
            "Genre",
            "games_count",
            "free_games",
            "free_pct",
            round_scaled("100 - free_pct", 2).alias("paid_pct"),
            "avg_price_paid",
            "median_price_paid",
            expr("nullif(paid, 0) AS paid_games"),
            round_scaled("try_divide(premium, paid) * 100", 2).alias(
                "pct_premium_paid"
            ),
        )
        .orderBy(*order_by_count_desc("Genre"))
    )
