"""Jobs that diff or update a data directory's initial export from its next export or feed."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from priceloom.operators.joins import join_metrics
from priceloom.operators.tables import aggregate, assign_batch_number
from priceloom.plans.catalogue.cleaning import clean_listings
from priceloom.plans.catalogue.storage import CLEAN_TABLE, read_games
from priceloom.plans.changes import comparison, reloads
from priceloom.plans.changes.listings import ListingCatalogue
from priceloom.plans.changes.totals import GenreTotals
from priceloom.plans.history.feed import read_updates
from priceloom.sources.tables import input_path, read_export, overwrite_table
from priceloom.sources.workspace import materialize, new_work_folder


def _read_both_exports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_games(spark, data_dir), read_games(spark, data_dir, "games_next")


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that were added, removed or changed between the two exports."""
    return comparison.diff_snapshots(*_read_both_exports(spark, data_dir))


def price_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price band transitions and like-for-like price changes between the two exports."""
    return comparison.compute_band_migration(*_read_both_exports(spark, data_dir))


def append_new_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial export, then insert the games whose names appear only in the next one.

    The merge runs twice to simulate a retry; the second run inserts nothing.
    """
    table_path = f"{new_work_folder(spark, 'append')}/{CLEAN_TABLE}"
    next_export = materialize(
        reloads.read_numbered_export(spark, input_path(data_dir, "games_next"), 2)
    )
    overwrite_table(
        reloads.read_numbered_export(spark, input_path(data_dir, "games_raw"), 1),
        table_path,
    )
    reloads.insert_new_games(next_export, table_path)
    return reloads.insert_new_games(next_export, table_path)


def backfill_release_years(
    spark: SparkSession, data_dir: str, years: Collection[int] = (2023, 2024, 2025)
) -> DataFrame:
    """Write the initial export partitioned by release year and backfill ``years`` from the next.

    Returns summary statistics per release year and source export.
    """
    table_path = f"{new_work_folder(spark, 'backfill')}/{CLEAN_TABLE}"

    def read_with_source(export: str) -> DataFrame:
        return read_games(spark, data_dir, export).withColumn(
            "source_table", lit(export)
        )

    reloads.store_by_year(read_with_source("games_raw"), table_path)
    backfilled = reloads.reload_years(read_with_source("games_next"), table_path, years)
    return aggregate(
        backfilled.selectExpr(
            "*", "coalesce(string(ReleaseYear), 'Unknown') AS release_year"
        ),
        ["release_year", "source_table"],
        "count(*) AS games_count",
        "try_sum(TotalReviews) AS total_reviews",
        "avg(Price) FILTER (WHERE Price > 0) AS avg_price_paid",
    )


def incremental_genre_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial export's genre totals, then update them incrementally from changed games.

    The change set is applied twice to simulate a retry; it takes effect only once.
    """
    old, new = _read_both_exports(spark, data_dir)
    old = materialize(old.select("Name", "Price", "Genres"))
    totals = GenreTotals(
        spark, f"{new_work_folder(spark, 'totals')}/genre_totals", compact_after=2
    )
    totals.apply(0, old.withColumn("sign", lit(1)))
    initial_counts = totals.read().selectExpr("Genre", "games_count AS games_before")
    changes = comparison.compute_signed_changes(old, new, "Price", "Genres")
    totals.apply(1, changes)
    totals.apply(1, changes)
    return join_metrics(totals.read(), ["Genre"], initial_counts).selectExpr(
        "Genre",
        "coalesce(games_before, 0) AS games_before",
        "games_count",
        "free_games",
        "premium_games",
        "avg_price_paid",
    )


def upsert_listing_updates(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Load the catalogue by ``app_id``, merge the feed in batches by arrival time, and return it.

    The first batch is replayed at the end to simulate a retry; the replay is a no-op.
    """
    catalogue = ListingCatalogue(spark, f"{new_work_folder(spark, 'upsert')}/listings")
    catalogue.load(clean_listings(read_export(spark, data_dir)))
    updates = read_updates(spark, data_dir)
    batch_col = assign_batch_number(updates, "unix_micros(received_at)", num_batches)
    for batch_index in (*range(num_batches), 0):
        catalogue.merge(batch_index + 1, updates.filter(batch_col == batch_index))
    return catalogue.read()
