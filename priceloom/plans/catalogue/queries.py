"""Jobs that clean the full export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.operators.genres import build_genre_bridge
from priceloom.plans.catalogue.storage import (
    build_clean_table,
    export_csv,
    load_clean_csv,
    read_games,
)
from priceloom.schema import CLEAN_COLUMNS
from priceloom.sources.tables import input_path
from priceloom.sources.workspace import new_work_folder


def clean_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table deduplicated by name, export it as CSV, and return the stored rows."""
    table_path = f"{new_work_folder(spark, 'clean')}/games_clean"
    return build_clean_table(
        spark, input_path(data_dir, "games_raw"), table_path, f"{table_path}.csv"
    )


def clean_games_by_app_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table deduplicated by ``app_id``, preserving games that share a name."""
    table_path = f"{new_work_folder(spark, 'clean')}/listings_clean"
    return build_clean_table(
        spark, input_path(data_dir, "games_raw"), table_path, by_app_id=True
    )


def scan_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean table as untyped CSV, then read it back with its types restored."""
    csv_path = f"{new_work_folder(spark, 'hand-off')}/games_clean.csv"
    export_csv(read_games(spark, data_dir), csv_path)
    return load_clean_csv(spark, csv_path, CLEAN_COLUMNS).drop("row_id")


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table that dashboards slice by, with one row per game and genre token."""
    return build_genre_bridge(read_games(spark, data_dir))
