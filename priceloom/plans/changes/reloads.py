"""Append or backfill a stored clean table from a later export."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from priceloom.errors import MissingTableError
from priceloom.plans.catalogue.cleaning import clean_export
from priceloom.schema import CLEAN_COLUMNS, EXPORT_SCHEMA, LISTING_FIELDS
from priceloom.sources.locations import Location
from priceloom.sources.publishing import StagedOutput, replace
from priceloom.sources.tables import read_for_parsing, read_table, overwrite_table


def read_validated_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Read and clean an export after validating that it has every listing field.

    Cleaning alone would treat a missing field as blank, corrupting a table that has that field.
    """
    read_table(spark, export_path, required=["row_id", *LISTING_FIELDS])
    games = clean_export(read_for_parsing(spark, export_path, EXPORT_SCHEMA))
    return games.select("row_id", *CLEAN_COLUMNS)


def read_numbered_export(
    spark: SparkSession, export_path: str, export_no: int
) -> DataFrame:
    """Call :func:`read_validated_export` and add ``export_no`` as the source of each ``row_id``."""
    return read_validated_export(spark, export_path).select(
        lit(export_no).alias("export_no"), "*"
    )


def insert_new_games(games: DataFrame, table_path: str) -> DataFrame:
    """Insert the ``games`` whose name is not in the table yet, and return the updated table.

    Existing files are never rewritten. A rerun, even after a failure, only appends missing rows.
    """
    spark = games.sparkSession
    if not Location(spark, table_path).exists():
        return overwrite_table(games, table_path)
    existing = read_table(spark, table_path, required=games.columns)
    new_games = games.join(existing.select("Name"), "Name", "left_anti")
    new_games.select(*games.columns).write.mode("append").parquet(table_path)
    return spark.read.schema(existing.schema).parquet(table_path)


def store_by_year(games: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the clean table at ``table_path``, partitioning by release year."""
    return overwrite_table(
        _rebalance_by_year(games), table_path, partition_by=["ReleaseYear"]
    )


def reload_years(
    games: DataFrame, table_path: str, years: Collection[int]
) -> DataFrame:
    """Overwrite the partitions for ``years`` with the matching ``games``, and return the table.

    A requested year with no games has its partition dropped. All partitions are staged before the
    first is swapped in, and each swap is a rename, so an interrupted reload leaves only complete
    partitions and is safe to rerun. Other partitions are not touched.
    """
    spark = games.sparkSession
    location = Location(spark, table_path)
    if not location.exists() or location.contains("*.parquet"):
        raise MissingTableError(
            f"There is no table divided by release year at {table_path}"
        )
    reloaded = _rebalance_by_year(games.filter(col("ReleaseYear").isin(list(years))))
    with StagedOutput(
        location, reloaded.write.partitionBy("ReleaseYear").parquet
    ) as staged:
        for year in sorted(set(years)):
            partition = f"ReleaseYear={year}"
            staged_partition = staged.folder / partition
            replace(
                location / partition,
                staged_partition if staged_partition.exists() else None,
            )
    return spark.read.schema(games.schema).parquet(table_path)


def _rebalance_by_year(games: DataFrame) -> DataFrame:
    """Rebalance by year to avoid small files, while Spark splits skewed years across tasks."""
    return games.hint("rebalance", "ReleaseYear")
