"""Estimate each factor's effect on prices and reviews, controlling for the others."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from priceloom.functions.genres import known_genres
from priceloom.functions.predicates import (
    MIN_GAMES_PER_GENRE,
    has_known_publisher,
    is_paid,
    has_valid_price_and_reviews,
)
from priceloom.operators.regression import fit_ridge
from priceloom.operators.tables import aggregate
from priceloom.plans.models.features import labels, build_regression_terms
from priceloom.sources.workspace import materialize


def estimate_month_price_effects(games: DataFrame) -> DataFrame:
    """Estimate each release month's price factor, both raw and adjusted for year and publisher."""
    releases = materialize(
        games.filter(is_paid() & has_known_publisher())
        .dropna(subset="ReleaseMonth")
        .selectExpr("Publisher", "ReleaseYear", "ReleaseMonth", "ln(Price) AS target")
    )
    month_term = "'month:' || ReleaseMonth"
    calendar_terms = build_regression_terms(
        {}, f"array({month_term}, 'year:' || ReleaseYear)"
    )
    effects = fit_ridge(releases.selectExpr("*", calendar_terms), group="Publisher")
    monthly_means = aggregate(
        releases, ["ReleaseMonth"], f"{month_term} AS term", "avg(target) AS level"
    )
    return monthly_means.join(effects, "term").selectExpr(
        "ReleaseMonth",
        "games_count AS releases_count",
        "exp(level - avg(level) OVER ()) AS raw_factor",
        "exp(coefficient) AS price_factor",
    )


def estimate_review_ratio_effects(
    games: DataFrame, min_games: int = MIN_GAMES_PER_GENRE
) -> DataFrame:
    """Regress review ratio on log price, a free flag and genres with ``min_games`` or more games."""
    rated_games = games.filter(has_valid_price_and_reviews()).withColumn(
        "known", known_genres(col("Genres"))
    )
    training_data = rated_games.selectExpr(
        "ReviewRatio AS target",
        build_regression_terms(
            {"log_price": "log1p(Price)", "is_free": "Price = 0"},
            labels("genre", "known"),
        ),
    )
    return fit_ridge(
        training_data, keep=f"term NOT LIKE 'genre:%' OR games_count >= {min_games}"
    )
