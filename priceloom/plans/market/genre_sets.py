"""Genre co-occurrence analysis. Games with the same genre set are pre-aggregated into a basket."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sort_array, when

from priceloom.functions.genres import known_genres
from priceloom.functions.predicates import (
    MIN_GAMES_PER_GENRE,
    has_enough_games,
    has_valid_reviews,
    paid_price,
)
from priceloom.operators.joins import join_lookup
from priceloom.operators.tables import aggregate, with_summary
from priceloom.sources.workspace import materialize

_BASKET_AGGS = (
    "count(*) AS games",
    "count(paid_price) AS paid",
    "sum(paid_price) AS dollars",
)
_ITEMSET_AGGS = (
    "sum(games) AS games_count",
    "try_divide(sum(dollars), sum(paid)) AS avg_price_paid",
)


def _with_basket(games: DataFrame) -> DataFrame:
    basket = sort_array(known_genres(col("Genres")))
    return games.withColumns({"basket": basket, "paid_price": paid_price()})


def compute_pair_stats(games: DataFrame) -> DataFrame:
    """Compute lift, mean paid price and mean review ratio for each co-occurring genre pair."""
    review_ratio = when(has_valid_reviews(), col("ReviewRatio"))
    agg_exprs = (*_BASKET_AGGS, "count(ratio) AS rated", "sum(ratio) AS ratios")
    baskets = aggregate(
        _with_basket(games).withColumn("ratio", review_ratio), ["basket"], *agg_exprs
    )
    baskets = materialize(baskets).filter("size(basket) > 0")

    exploded = baskets.selectExpr("*", "posexplode(basket) AS (position, genre_a)")
    pairs = aggregate(
        exploded.selectExpr(
            "*", "explode(slice(basket, position + 2, size(basket))) AS genre_b"
        ),
        ["genre_a", "genre_b"],
        *_ITEMSET_AGGS,
        "try_divide(sum(ratios), sum(rated)) AS avg_review_ratio",
    )
    genre_counts = aggregate(exploded, ["genre_a"], "sum(games)")
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs,
            genre_counts.toDF(f"genre_{side}", f"games_{side}"),
            [f"genre_{side}"],
        )
    return with_summary(
        pairs, "market", baskets.selectExpr("sum(games) AS games")
    ).selectExpr(
        "genre_a",
        "genre_b",
        "games_count",
        "double(games_count) * market.games / (double(games_a) * games_b) AS lift",
        "avg_price_paid",
        "avg_review_ratio",
    )


def find_frequent_itemsets(
    games: DataFrame,
    min_games: int = MIN_GAMES_PER_GENRE,
    support_denominator: int = 200,
) -> DataFrame:
    """Find frequent genre itemsets of any size with FP-Growth.

    An itemset needs at least ``min_games`` games and support of ``1 / support_denominator`` or more.
    """
    transactions = materialize(_with_basket(games).select("basket", "paid_price"))
    total_games = transactions.count()
    min_count = max(min_games, math.ceil(total_games / support_denominator))
    # Subtract 0.5 so that FPGrowth's rounding does not drop an itemset exactly at the threshold.
    fp_growth = FPGrowth(
        itemsCol="basket", minSupport=(min_count - 0.5) / max(total_games, min_count)
    )
    itemsets = fp_growth.fit(
        transactions if total_games >= min_count else transactions.limit(0)
    ).freqItemsets

    # FPGrowth only returns counts. For prices, join each itemset to baskets on its first genre.
    baskets = aggregate(transactions, ["basket"], *_BASKET_AGGS)
    candidates = join_lookup(
        baskets.selectExpr("*", "explode(basket) AS genre"),
        itemsets.selectExpr("items", "items[0] AS genre"),
        ["genre"],
    )
    matched = candidates.filter("size(array_except(items, basket)) = 0").selectExpr(
        "*",
        "array_join(sort_array(items), ',') AS genre_set",
        "size(items) AS set_size",
    )
    itemset_stats = aggregate(matched, ["genre_set", "set_size"], *_ITEMSET_AGGS)
    return itemset_stats.filter(has_enough_games(min_count))
