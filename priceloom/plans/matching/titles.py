"""Detect near-duplicate titles that remain in the clean table after exact deduplication."""

from pyspark.sql import DataFrame

from priceloom.functions.predicates import has_known_publisher
from priceloom.operators.similarity import find_similar_pairs


def near_duplicates(games: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find same-publisher title pairs with a trigram similarity of at least ``threshold``."""
    pairs = find_similar_pairs(
        games.filter(has_known_publisher()), "Publisher", "Name", threshold
    )
    return pairs.toDF("name_a", "name_b", "Publisher", "similarity")
