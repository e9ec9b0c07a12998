"""Predict a game's owner range from its review volume and price band."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, when

from priceloom.functions.audience import owner_range_label, parse_owner_range
from priceloom.functions.prices import PRICE_BANDS, price_band
from priceloom.functions.text import UNKNOWN
from priceloom.operators.ranking import deduplicate_by_key
from priceloom.operators.tables import aggregate
from priceloom.plans.models.features import split_name
from priceloom.schema import require_columns
from priceloom.sources.workspace import materialize

# Vote weight multipliers: per review level of distance, and for a different price band.
LEVEL_DECAY = 0.1
OTHER_BAND_WEIGHT = 0.02

_CELL_KEYS = ["band", "level"]


def predict_owner_ranges(games: DataFrame) -> DataFrame:
    """Return each game's ``predicted_range`` by a similarity-weighted vote of the training games.

    Review volume is bucketed into levels of width 0.5 on a log scale. Votes apply to every band and
    level with distance-decayed weights, so combinations unseen in training also get a prediction.
    """
    require_columns(games, ["row_id"])
    owners = col("owners")
    labelled = games.withColumn(
        "owners", parse_owner_range(col("EstimatedOwners"))
    ).withColumns(
        {
            "owner_range": when(owners["high"] > 0, owner_range_label(owners)),
            "band": price_band(col("Price")),
        }
    )
    game_features = materialize(
        labelled.selectExpr(
            "Name",
            split_name("owner_range IS NOT NULL"),
            "owner_range",
            "band",
            "int(2 * log1p(greatest(TotalReviews, 0))) AS level",
        )
    )
    [max_level] = game_features.selectExpr("coalesce(max(level), 0)").first()
    # Safe to broadcast: one row per band and level, so at most 440 for a 64-bit review count.
    model = broadcast(
        _predict_ranges_by_vote(game_features.filter("split_name = 'train'"), max_level)
    )
    return game_features.join(model, _CELL_KEYS, "left").drop(*_CELL_KEYS)


def _predict_ranges_by_vote(training: DataFrame, max_level: int) -> DataFrame:
    counts = aggregate(training, [*_CELL_KEYS, "owner_range"], "count(*) AS n")
    votes = (
        counts.selectExpr("owner_range", "n", "band AS own_band", "level AS own_level")
        .selectExpr("*", f"explode(array{(*PRICE_BANDS, UNKNOWN)}) AS band")
        .selectExpr("*", f"explode(sequence(0, {max_level})) AS level")
    )
    level_weight = f"power({LEVEL_DECAY}, abs(level - own_level))"
    band_weight = f"IF(band = own_band, 1, {OTHER_BAND_WEIGHT})"
    # Single precision masks summation-order noise, keeping tie-breaking deterministic.
    vote_totals = aggregate(
        votes,
        [*_CELL_KEYS, "owner_range"],
        f"float(sum(n * {level_weight} * {band_weight})) AS votes",
    )
    top_ranges = deduplicate_by_key(
        vote_totals, _CELL_KEYS, [desc("votes"), "owner_range"]
    )
    return top_ranges.selectExpr(*_CELL_KEYS, "owner_range AS predicted_range")
