"""Price percentiles, outliers and sigma-clipped means for paid games within each genre."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from priceloom.functions.predicates import (
    MIN_GAMES_PER_GENRE,
    has_enough_games,
    is_paid,
)
from priceloom.operators.genres import explode_distinct_genres
from priceloom.operators.joins import can_broadcast, join_lookup, salted_join
from priceloom.operators.statistics import compute_distribution, quantile
from priceloom.operators.tables import aggregate
from priceloom.sources.workspace import materialize, materialize_with_stats

# A price must exceed a bound by more than this, so rounding errors do not produce false outliers.
TOLERANCE = 1e-6


def _explode_paid_games_by_genre(games: DataFrame) -> DataFrame:
    """Return one row per paid game and genre, materializing before the explode for reuse."""
    paid_games = materialize(games.filter(is_paid()).select("Name", "Price", "Genres"))
    return explode_distinct_genres(paid_games).drop("Genres")


def compute_percentiles(games: DataFrame) -> DataFrame:
    """Compute each paid game's price percentile in each of its genres. Ties share a percentile."""
    game_genres = _explode_paid_games_by_genre(games)
    distribution = materialize(compute_distribution(game_genres, ["Genre"], "Price"))
    medians = distribution.groupBy("Genre").agg(
        quantile("Price", 0.5).alias("median"), expr("count(*) AS prices")
    )
    price_stats = join_lookup(distribution, medians, ["Genre"], matches="prices")
    return join_lookup(
        game_genres, price_stats, ["Genre", "Price"], matches="ties"
    ).selectExpr(
        "Name",
        "Genre",
        "Price",
        "size AS genre_games",
        "below AS cheaper_games",
        "100 * (below + ties / 2) / size AS percentile",
        "Price / median AS price_to_median",
    )


def find_outliers(games: DataFrame, min_games: int = MIN_GAMES_PER_GENRE) -> DataFrame:
    """Find prices above Q3 + 3 * IQR in genres with at least ``min_games`` paid games."""
    game_genres = _explode_paid_games_by_genre(games)
    fences = (
        compute_distribution(game_genres, ["Genre"], "Price")
        .groupBy("Genre")
        .agg(
            expr("sum(ties) AS games_count"),
            quantile("Price", 0.25).alias("lower_quartile"),
            quantile("Price", 0.75).alias("upper_quartile"),
        )
        .filter(has_enough_games(min_games))
        .selectExpr(
            "*", "upper_quartile + 3 * (upper_quartile - lower_quartile) AS fence"
        )
    )
    return (
        join_lookup(game_genres, fences, ["Genre"], matches="games_count")
        .filter(f"Price - fence > {TOLERANCE}")
        .select("Name", "Genre", "Price", "lower_quartile", "upper_quartile", "fence")
    )


def compute_clipped_means(games: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute a robust mean price per genre by sigma-clipping log prices until convergence.

    The retained prices always form a contiguous range, so each iteration only narrows two bounds
    per genre over a fixed table of price counts. Converged genres are skipped in later iterations.
    """
    game_genres = explode_distinct_genres(games.filter(is_paid()))
    price_counts = aggregate(game_genres, ["Genre", "Price"], "count(*) AS n")
    log_prices = materialize(price_counts.selectExpr("*", "ln(Price) AS x"))

    initial_stats = _run_clipping_step(log_prices, ["Genre"], num_stddevs)
    initial_state = materialize_with_stats(
        initial_stats.selectExpr("*", "kept_games AS games_count", "0 AS rounds")
    )
    genre_stats = initial_state.table
    use_broadcast = can_broadcast(initial_state)
    while not (unconverged := genre_stats.filter("NOT settled")).isEmpty():
        bounds = unconverged.selectExpr(
            "Genre", "low", "high", "games_count", "rounds + 1 AS rounds"
        )
        if use_broadcast:
            with_bounds = log_prices.join(broadcast(bounds), "Genre")
        else:
            with_bounds = salted_join(log_prices, bounds, ["Genre"])
        inliers = with_bounds.filter("x >= low AND x <= high")
        updated_stats = _run_clipping_step(
            inliers, ["Genre", "games_count", "rounds"], num_stddevs
        )
        genre_stats = materialize(
            updated_stats.unionByName(genre_stats.filter("settled")).repartition(
                "Genre"
            )
        )
    return genre_stats.select(
        "Genre",
        "games_count",
        "kept_games",
        "rounds",
        "avg_price",
        "min_price",
        "max_price",
    )


def _run_clipping_step(
    log_prices: DataFrame, keys: list[str], num_stddevs: float
) -> DataFrame:
    """Compute statistics of the remaining prices, the next bounds and a convergence flag."""
    mean = "sum(n * x) / sum(n)"
    stddev = f"sqrt(greatest(sum(n * x * x) / sum(n) - power({mean}, 2), 0))"
    margin = f"({num_stddevs}D * {stddev} + {TOLERANCE})"
    return aggregate(
        log_prices,
        keys,
        "sum(n) AS kept_games",
        "sum(n * Price) / sum(n) AS avg_price",
        "min(Price) AS min_price",
        "max(Price) AS max_price",
        f"greatest(min(x), {mean} - {margin}) AS low",
        f"least(max(x), {mean} + {margin}) AS high",
        f"min(x) >= {mean} - {margin} AND max(x) <= {mean} + {margin} AS settled",
    )
