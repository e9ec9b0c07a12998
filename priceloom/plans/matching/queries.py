"""Queries that match titles, listings and publishers in a data directory's exports."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.plans.catalogue.storage import read_games
from priceloom.plans.dashboard.requests import reviews_by_publisher
from priceloom.plans.matching.identities import build_identity_clusters
from priceloom.plans.matching.publishers import (
    explode_resolved_publishers,
    resolve_labels,
)
from priceloom.plans.matching.titles import near_duplicates
from priceloom.sources.tables import read_export


def _read_both_exports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_export(spark, data_dir, export) for export in ("games_raw", "games_next")
    ]


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate titles per publisher, such as case variants, typos and editions."""
    return near_duplicates(read_games(spark, data_dir))


def game_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listing ids of each game using shared names across both exports."""
    return build_identity_clusters(_read_both_exports(spark, data_dir))


def resolve_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map labels to canonical publishers, merging variants and splitting co-publisher lists."""
    return resolve_labels(_read_both_exports(spark, data_dir))


def reviews_by_resolved_publisher(
    spark: SparkSession, data_dir: str, top_n: int | None = None
) -> DataFrame:
    """Return review ratios for the ``top_n`` largest canonical publishers (25 by default)."""
    games = read_games(spark, data_dir).select("Name", "Publisher", "ReviewRatio")
    exploded = explode_resolved_publishers(games, resolve_publishers(spark, data_dir))
    return reviews_by_publisher(exploded, top_n)
