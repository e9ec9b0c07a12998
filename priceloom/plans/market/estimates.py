"""Single-pass approximate aggregations using fixed-size sketches, and stratified sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from priceloom.functions.predicates import (
    has_known_publisher,
    has_valid_price_and_reviews,
    has_valid_reviews,
)
from priceloom.functions.text import normalize, fill_unknown
from priceloom.operators.genres import explode_distinct_genres, explode_known_genres
from priceloom.operators.ranking import top_n_per_group
from priceloom.operators.tables import aggregate
from priceloom.plans.marts.segments import assign_price_bands
from priceloom.sources.workspace import materialize

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2**14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
DISTINCT_SKETCH_BITS = 14

# With this many counters, an estimated frequency is off by at most 0.022% of all rows.
FREQUENCY_COUNTERS = 10_000


def estimate_genre_quantiles(games: DataFrame) -> DataFrame:
    """Estimate quartiles and the 95th percentile of price, review ratio and count per genre."""
    measures = ("Price", "ReviewRatio", "TotalReviews")
    fractions_sql = ", ".join(f"{fraction}D" for fraction in QUANTILES.values())
    genre_quantiles = aggregate(
        explode_known_genres(games.filter(has_valid_price_and_reviews())),
        ["Genre"],
        "count(*) AS games_count",
        *(
            f"percentile_approx(double({name}), array({fractions_sql}), {QUANTILE_ACCURACY}) AS {name}"
            for name in measures
        ),
    )
    return genre_quantiles.unpivot(
        ["Genre", "games_count"], measures, "measure_name", "found"
    ).selectExpr(
        "Genre",
        "measure_name",
        "games_count",
        *(f"found[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
    )


def estimate_distinct_publishers(games: DataFrame) -> DataFrame:
    """Estimate distinct publishers per genre and year, merging HLL sketches for counts to date."""
    releases = games.filter(has_known_publisher()).dropna(subset="ReleaseYear")
    yearly_sketches = aggregate(
        explode_distinct_genres(releases),
        ["Genre", "ReleaseYear"],
        "count(*) AS games_count",
        f"hll_sketch_agg(Publisher, {DISTINCT_SKETCH_BITS}) AS sketch",
    )
    cumulative_sketch_sql = (
        "hll_union_agg(sketch) OVER (PARTITION BY Genre ORDER BY ReleaseYear)"
    )
    return yearly_sketches.selectExpr(
        "Genre",
        "ReleaseYear",
        "games_count",
        "hll_sketch_estimate(sketch) AS publishers",
        f"hll_sketch_estimate({cumulative_sketch_sql}) AS publishers_to_date",
    )


def find_frequent_publishers(
    raw_games: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find publishers estimated to account for at least ``min_share`` of a raw export's rows.

    Each task emits one sketch, so the long tail is never shuffled. At the default threshold, the
    sketch's error bound guarantees that a 0.2% share is reported and one under 0.1% is not.
    """
    top_k = min(int(1 / min_share) + 1, FREQUENCY_COUNTERS)
    publishers = raw_games.select(
        fill_unknown(normalize(col("publisher"))).alias("Publisher")
    )
    sketch = publishers.selectExpr(
        f"approx_top_k(Publisher, {top_k}, {FREQUENCY_COUNTERS}) AS top",
        "count(*) AS total_rows",
    )
    return sketch.selectExpr(
        "inline(top) AS (Publisher, estimated_rows)", "total_rows"
    ).filter(col("estimated_rows") >= col("total_rows") * min_share)


def sample_scatter_points(
    games: DataFrame, samples_per_band: int = 500, seed: int = 0
) -> DataFrame:
    """Sample up to ``samples_per_band`` rated games per price band, with sampling weights.

    Selects the games with the lowest name hashes, so the sample is deterministic across storage
    layouts and task retries.
    """
    rated_games = materialize(
        assign_price_bands(games)
        .filter(has_valid_reviews())
        .select("Name", "PriceBand", "Price", "ReviewRatio")
    )
    hashed_games = rated_games.withColumn("lot", xxhash64(lit(seed), "Name"))
    sampled_games = top_n_per_group(
        hashed_games, ["PriceBand"], ["lot", "Name"], samples_per_band, "draw"
    )
    weights = aggregate(
        rated_games,
        ["PriceBand"],
        f"count(*) / least(count(*), {samples_per_band}) AS weight",
    )
    # Safe to broadcast: there are only four price bands.
    return sampled_games.join(broadcast(weights), "PriceBand").select(
        *rated_games.columns, "weight"
    )
