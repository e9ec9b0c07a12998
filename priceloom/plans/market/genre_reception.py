"""Review metrics by genre, for games with a valid price and enough reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, desc, explode

from priceloom.functions.genres import genre_tokens, is_known_genre
from priceloom.functions.predicates import (
    MIN_GAMES_PER_GENRE,
    has_enough_games,
    has_valid_price_and_reviews,
    has_valid_reviews,
)
from priceloom.operators.genres import explode_distinct_genres
from priceloom.operators.joins import join_lookup
from priceloom.operators.ranking import top_n_per_group
from priceloom.operators.statistics import compute_distribution, compute_exact_stats
from priceloom.operators.tables import aggregate, with_summary
from priceloom.plans.marts.segments import assign_price_bands
from priceloom.sources.workspace import (
    materialize,
    materialize_as_table,
    materialize_with_stats,
)


def compute_market_positioning(
    games: DataFrame, min_games: int = MIN_GAMES_PER_GENRE
) -> DataFrame:
    """Index each genre's median price, review volume and review ratio against the whole market.

    Genres with fewer than ``min_games`` games are omitted from the result.
    """
    # Tag every game with an empty-string sentinel for the market total. Real tokens are never empty.
    genres = array_append(genre_tokens(col("Genres")), "")
    game_genres = games.filter(has_valid_price_and_reviews()).withColumn(
        "Genre", explode(genres)
    )
    metrics = game_genres.filter(is_known_genre(col("Genre"))).selectExpr(
        "Genre", "Price", "ReviewRatio", "double(TotalReviews) AS reviews"
    )
    extra_aggs = {"ReviewRatio": "sum", "reviews": "sum"}
    genre_stats = materialize(
        compute_exact_stats(
            metrics, ["Genre"], "price", "Price", extra_aggs
        ).selectExpr(
            "Genre",
            "games_count",
            "median_price",
            "reviews / games_count AS avg_total_reviews",
            "ReviewRatio / games_count AS approval",
        )
    )
    eligible_genres = genre_stats.filter("Genre != ''").filter(
        has_enough_games(min_games)
    )
    distribution = compute_distribution(eligible_genres, [], "avg_total_reviews")
    ranked = eligible_genres.join(distribution, "avg_total_reviews")
    return with_summary(ranked, "market", genre_stats.filter("Genre = ''")).selectExpr(
        "Genre",
        "games_count",
        "median_price",
        "avg_total_reviews",
        "try_divide(median_price, market.median_price) AS price_index",
        "try_divide(avg_total_reviews, market.avg_total_reviews) AS attention_index",
        "try_divide(approval, market.approval) AS approval_index",
        "int(1 + size - below - ties) AS attention_rank",
    )


def price_review_correlation(
    games: DataFrame, min_games: int = MIN_GAMES_PER_GENRE
) -> DataFrame:
    """Compute Pearson and Spearman correlations between price and review ratio per genre.

    Genres with fewer than ``min_games`` games are omitted from the result.
    """
    # The hash distinguishes identical points so that skewed price or ratio join keys can be salted.
    rated_games = games.filter(has_valid_price_and_reviews()).selectExpr(
        "xxhash64(Name) AS game", "Genres", "Price", "ReviewRatio"
    )
    game_genres = explode_distinct_genres(materialize_as_table(rated_games)).drop(
        "Genres"
    )
    # Rank both measures in a single pass into a shared lookup table.
    measures = ["Price", "ReviewRatio"]
    unpivoted = game_genres.unpivot("Genre", measures, "measure", "value")
    ranks = materialize_with_stats(
        compute_distribution(unpivoted, ["Genre", "measure"], "value").selectExpr(
            "Genre", "measure", "value", "ties", "below + (ties + 1) / 2 AS rank"
        )
    )
    ranked = game_genres
    for measure in measures:
        measure_ranks = ranks.table.filter(col("measure") == measure).selectExpr(
            "Genre", f"value AS {measure}", "ties", f"rank AS {measure}Rank"
        )
        lookup = ranks._replace(table=measure_ranks)
        ranked = join_lookup(ranked, lookup, ["Genre", measure], matches="ties").drop(
            "ties"
        )
    return aggregate(
        ranked,
        ["Genre"],
        "count(*) AS games_count",
        f"{_safe_corr_sql('Price', 'ReviewRatio')} AS pearson",
        f"{_safe_corr_sql('PriceRank', 'ReviewRatioRank')} AS spearman",
    ).filter(has_enough_games(min_games))


def _safe_corr_sql(x: str, y: str) -> str:
    """Build SQL like ``corr``, but null for constant input and clamped to [-1, 1] for rounding."""
    correlation = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"IF({both_vary}, greatest(-1, least(1, {correlation})), NULL)"


def rank_top_games(games: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top games by review ratio per genre and price band; review count breaks ties."""
    game_genres = explode_distinct_genres(
        assign_price_bands(games).filter(has_valid_reviews())
    )
    order_by = [desc("ReviewRatio"), desc("TotalReviews"), "Name"]
    return top_n_per_group(
        game_genres, ["Genre", "PriceBand"], order_by, top_n, "place"
    ).select(
        "Genre", "PriceBand", "place", "Name", "Price", "ReviewRatio", "TotalReviews"
    )
