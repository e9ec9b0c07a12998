"""Genre, ownership and review metrics by price band and price decile."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from priceloom.functions.audience import (
    owner_midpoint,
    owner_range_label,
    parse_owner_range,
)
from priceloom.functions.predicates import (
    MIN_GAMES_PER_GENRE,
    MIN_TOTAL_REVIEWS,
    has_known_publisher,
    is_paid,
    has_valid_reviews,
)
from priceloom.functions.prices import PRICE_BANDS
from priceloom.functions.text import UNKNOWN, fill_unknown
from priceloom.operators.genres import explode_known_genres
from priceloom.operators.joins import join_metrics
from priceloom.operators.running import OrderedGroups
from priceloom.operators.statistics import compute_distribution, compute_exact_stats
from priceloom.operators.tables import aggregate, with_summary
from priceloom.plans.marts.segments import assign_price_bands
from priceloom.sources.workspace import materialize

CUBE_DIMENSIONS = ("release_year", "ReleaseSeason", "PriceBand")


def compute_genre_band_mix(
    games: DataFrame, min_games: int = MIN_GAMES_PER_GENRE
) -> DataFrame:
    """Count games in all four price bands, even if empty, per genre with at least ``min_games``."""
    band_structs = ", ".join(
        f"struct('{band}' AS PriceBand, count_if(PriceBand = '{band}') AS games_count)"
        for band in PRICE_BANDS
    )
    genre_counts = aggregate(
        explode_known_genres(assign_price_bands(games)),
        ["Genre"],
        "count(*) AS total",
        f"array({band_structs}) AS bands",
    )
    return (
        genre_counts.filter(col("total") >= min_games)
        .selectExpr("Genre", "total", "inline(bands)")
        .selectExpr(
            "Genre",
            "PriceBand",
            "games_count",
            "games_count / total * 100 AS share_pct",
        )
    )


def compute_owner_distribution(games: DataFrame) -> DataFrame:
    """Compute the owner range distribution per price band, merging equivalent range strings."""
    raw_counts = aggregate(
        assign_price_bands(games), ["PriceBand", "EstimatedOwners"], "count(*) AS n"
    )
    parsed = raw_counts.withColumn("owners", parse_owner_range(col("EstimatedOwners")))
    range_counts = aggregate(parsed, ["PriceBand", "owners"], "sum(n) AS games_count")
    known_count_sql = "IF(owners IS NULL, 0, games_count)"
    running_totals = OrderedGroups.of(range_counts, ["PriceBand"], ["owners"]).running(
        sum_before={"fewer": known_count_sql},
        total={"ranged": known_count_sql, "band_games": "games_count"},
    )
    labelled = running_totals.withColumn(
        "owner_range", fill_unknown(owner_range_label(col("owners")))
    )
    return labelled.selectExpr(
        "PriceBand",
        "owner_range",
        "owners.low AS owners_low",
        "owners.high AS owners_high",
        "games_count",
        "games_count / band_games * 100 AS share_pct",
        "IF(owners IS NULL, NULL, (fewer + games_count) / ranged * 100) AS cumulative_pct",
    )


def compute_review_density(games: DataFrame) -> DataFrame:
    """Compute reviews per game and per thousand owners for each price band."""
    valid_games = assign_price_bands(games).filter(
        "PositiveReviews >= 0 AND NegativeReviews >= 0"
    )
    with_owners = valid_games.withColumn(
        "owners", parse_owner_range(col("EstimatedOwners"))
    )
    metrics = with_owners.withColumn(
        "owners", owner_midpoint(col("owners"))
    ).selectExpr(
        "PriceBand",
        "TotalReviews",
        "owners",
        f"int(TotalReviews >= {MIN_TOTAL_REVIEWS}) AS reviewed_games",
        "double(PositiveReviews) AS positive",
        "double(TotalReviews) AS reviews",
        "IF(owners IS NULL, 0, double(TotalReviews)) AS by_owners",
    )
    extra_aggs = dict.fromkeys(
        ["owners", "reviewed_games", "positive", "reviews", "by_owners"], "sum"
    )
    return compute_exact_stats(
        metrics, ["PriceBand"], "total_reviews", "TotalReviews", extra_aggs
    ).selectExpr(
        "PriceBand",
        "games_count",
        "reviewed_games",
        "avg_total_reviews",
        "median_total_reviews",
        "try_divide(positive, reviews) AS pooled_ratio",
        "1000 * by_owners / owners AS reviews_per_1000_owners",
    )


def segment_cube(games: DataFrame) -> DataFrame:
    """Build a cube of game counts, publisher counts and prices by year, season and price band.

    Medians and distinct publisher counts are non-additive, so the data is first reduced to price
    counts and distinct publishers at the finest grain, and those are rolled up into subtotals.
    """
    segmented_games = materialize(
        assign_price_bands(games).selectExpr(
            f"coalesce(string(ReleaseYear), '{UNKNOWN}') AS release_year",
            f"coalesce(ReleaseSeason, '{UNKNOWN}') AS ReleaseSeason",
            "PriceBand",
            "Price",
            "Publisher",
        )
    )
    price_counts = _expand_grouping_sets(
        aggregate(segmented_games, [*CUBE_DIMENSIONS, "Price"], "count(*) AS games")
    )
    price_stats = compute_exact_stats(
        price_counts, CUBE_DIMENSIONS, "price", "Price", weight="games"
    )
    segment_publishers = _expand_grouping_sets(
        segmented_games.filter(has_known_publisher()).drop("Price").distinct()
    )
    publisher_counts = aggregate(
        segment_publishers, CUBE_DIMENSIONS, "count(DISTINCT Publisher) AS publishers"
    )
    return join_metrics(price_stats, CUBE_DIMENSIONS, publisher_counts).selectExpr(
        *CUBE_DIMENSIONS,
        "games_count",
        "coalesce(publishers, 0) AS publishers",
        "avg_price",
        "median_price",
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row into all eight grouping sets, labelling rolled-up dimensions ``All``."""
    grouping_sets = product(*((name, f"'All' AS {name}") for name in CUBE_DIMENSIONS))
    grouping_structs = ", ".join(
        f"struct({', '.join(grouping_set)})" for grouping_set in grouping_sets
    )
    return df.selectExpr(
        f"* EXCEPT ({', '.join(CUBE_DIMENSIONS)})", f"inline(array({grouping_structs}))"
    )


def reviews_by_decile(games: DataFrame) -> DataFrame:
    """Compute review statistics for paid games by price decile. Equal prices share a decile."""
    rated_games = materialize(
        games.filter(is_paid() & has_valid_reviews()).select(
            "Price", "ReviewRatio", "TotalReviews"
        )
    )
    # Cutoff n (1 to 9) is the highest price with fewer than n/10 of the games below it.
    cutoffs_sql = ", ".join(
        f"max(Price) FILTER (WHERE 10 * below < {n} * size)" for n in range(1, 10)
    )
    cutoffs = compute_distribution(rated_games, [], "Price").selectExpr(
        f"array({cutoffs_sql}) AS prices"
    )
    cutoffs_exceeded_sql = " + ".join(
        f"int(Price > borders.prices[{index}])" for index in range(9)
    )
    with_decile = with_summary(rated_games, "borders", cutoffs).selectExpr(
        f"1 + {cutoffs_exceeded_sql} AS decile",
        "ReviewRatio",
        "Price AS min_price",
        "Price AS max_price",
        "double(TotalReviews) AS reviews",
    )
    extra_aggs = {"min_price": "min", "max_price": "max", "reviews": "sum"}
    return compute_exact_stats(
        with_decile, ["decile"], "review_ratio", "ReviewRatio", extra_aggs
    ).selectExpr(
        "decile",
        "games_count",
        "min_price",
        "max_price",
        "avg_review_ratio",
        "median_review_ratio",
        "reviews / games_count AS avg_total_reviews",
    )
