"""Yearly, rolling and seasonal price trends."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from priceloom.functions.dates import SEASONS, months_since_epoch, month_start
from priceloom.functions.predicates import (
    MIN_GAMES_PER_GENRE,
    has_enough_games,
    has_valid_price,
    is_paid,
    paid_price,
)
from priceloom.operators.genres import explode_known_genres
from priceloom.operators.statistics import compute_exact_stats
from priceloom.operators.tables import aggregate
from priceloom.sources.workspace import materialize


def compute_yearly_trend(games: DataFrame) -> DataFrame:
    """Compute free share, paid price statistics and year-over-year price ratio per release year."""
    releases = games.filter(has_valid_price()).dropna(subset="ReleaseYear")
    prices = releases.select(
        "ReleaseYear",
        paid_price().alias("paid_price"),
        is_paid().cast("int").alias("paid_games"),
    )
    yearly_stats = compute_exact_stats(
        prices, ["ReleaseYear"], "price_paid", "paid_price", {"paid_games": "sum"}
    )
    # An unpartitioned window is safe here: valid dates span at most 584 years.
    prior_year_window = (
        "OVER (ORDER BY ReleaseYear RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return yearly_stats.selectExpr(
        "ReleaseYear",
        "games_count",
        "paid_games",
        "(games_count - paid_games) / games_count * 100 AS free_pct",
        "avg_price_paid",
        "median_price_paid",
        f"try_divide(avg_price_paid, max(avg_price_paid) {prior_year_window}) AS ratio_to_prior_year",
    )


def compute_rolling_trend(games: DataFrame, window_months: int = 12) -> DataFrame:
    """Build a gap-filled monthly series of paid releases with trailing-window price statistics.

    Releases are pre-aggregated by month and price, so only the counts are replicated per window.
    """
    month = months_since_epoch(col("ReleaseYear"), col("ReleaseMonth"))
    releases = games.filter(is_paid()).select(month.alias("month"), "Price").dropna()
    price_counts = materialize(
        aggregate(releases, ["month", "Price"], "count(*) AS games")
    )
    replicated = price_counts.selectExpr(
        "*", f"explode(sequence(0, {window_months - 1})) AS age"
    )
    window_counts = replicated.selectExpr(
        "month + age AS month",
        "Price",
        "games",
        "IF(age = 0, games, 0) AS releases_count",
    )
    calendar = price_counts.selectExpr(
        "explode(sequence(min(month), max(month))) AS month"
    ).selectExpr("month", "0L AS games", "0L AS releases_count", "true AS in_series")
    stats = compute_exact_stats(
        window_counts.unionByName(calendar, allowMissingColumns=True),
        ["month"],
        "price",
        "Price",
        extras={"releases_count": "sum", "in_series": "max"},
        weight="games",
    )
    return stats.filter("in_series").select(
        month_start(col("month")).alias("month_start"),
        "releases_count",
        expr("games_count AS window_count"),
        expr("avg_price AS window_avg_price"),
        expr("median_price AS window_median_price"),
    )


def compute_season_price_index(
    games: DataFrame, min_games: int = MIN_GAMES_PER_GENRE
) -> DataFrame:
    """Index each genre's mean paid price by release season, with its overall mean as 100.

    Genres with fewer than ``min_games`` games are omitted from the result.
    """
    game_genres = explode_known_genres(
        games.filter(is_paid()).dropna(subset="ReleaseSeason")
    )
    return aggregate(
        game_genres,
        ["Genre"],
        "count(*) AS games_count",
        "avg(Price) AS avg_price",
        *(
            f"100 * avg(Price) FILTER (WHERE ReleaseSeason = '{season}') / avg(Price)"
            f" AS {season.lower()}_index"
            for season in SEASONS
        ),
    ).filter(has_enough_games(min_games))
