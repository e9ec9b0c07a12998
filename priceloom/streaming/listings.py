"""Streaming jobs that persist the update feed and the current state of each listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from priceloom.operators.ranking import deduplicate_by_key
from priceloom.operators.tables import aggregate
from priceloom.plans.changes.listings import latest_per_listing
from priceloom.plans.changes.totals import GenreTotals
from priceloom.plans.history.feed import (
    UPDATE_ORDER,
    clean_updates,
    is_late,
    filter_with_id_and_timestamp,
    rejection_reason,
)
from priceloom.schema import UPDATES_SCHEMA
from priceloom.sources.csv_tables import publish_csv, read_csv
from priceloom.streaming.job import StreamJob, cached
from priceloom.streaming.repeats import deduplicate_stream
from priceloom.streaming.winners import upsert_batch


class CleanUpdates(StreamJob):
    """Deduplicates and validates the update feed.

    Valid updates are appended as typed rows. Invalid ones are quarantined raw, with a reason.
    """

    schema = UPDATES_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = self.output("accepted_updates")
        self.quarantine = self.output("rejected_updates")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df, ["update_id"]).withColumn(
            "reason", rejection_reason()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates:
            self.quarantine.add(batch_id, updates.filter("reason IS NOT NULL"))
            self.table.add(
                batch_id, _to_typed_updates(updates.filter("reason IS NULL"))
            )


def _to_typed_updates(updates: DataFrame) -> DataFrame:
    value_cols = ("Name", "Price", "Genres", "Publisher", "TotalReviews", "ReviewRatio")
    return clean_updates(updates).select(
        "update_id",
        "app_id",
        "observed_at",
        "delisted",
        is_late().alias("late"),
        *value_cols,
    )


class LatestListings(StreamJob):
    """Maintains each listing's latest reading, update count and lowest paid price.

    The aggregate is held in the state store, and each batch upserts only the changed listings.
    """

    schema = UPDATES_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = self.output("latest_listings", _get_latest_versions)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        reading_cols = [*UPDATE_ORDER, "delisted", "Name", "Price", "TotalReviews"]
        updates = clean_updates(filter_with_id_and_timestamp(stream_df)).select(
            "app_id", *reading_cols
        )
        return aggregate(
            deduplicate_stream(updates, ["update_id"]),
            ["app_id"],
            "count(*) AS updates",
            f"max(struct({', '.join(reading_cols)})) AS latest",
            "min(IF(Price > 0, Price, NULL)) AS lowest_paid_price",
        ).selectExpr(
            "app_id",
            "updates",
            "latest.observed_at AS last_observed_at",
            "latest.delisted",
            "latest.Name",
            "latest.Price",
            "latest.TotalReviews",
            "lowest_paid_price",
        )


def _get_latest_versions(listings: DataFrame) -> DataFrame:
    """Return the latest version of each listing, identified by the highest update count."""
    return deduplicate_by_key(listings, ["app_id"], [desc("updates")])


class GenreFreeShare(StreamJob):
    """Publishes free and premium counts by genre, based on each listing's latest update.

    When a listing is repriced, retagged or delisted, its previous contribution is retracted.
    Reapplying a duplicate update has no effect, so no deduplication state is needed.
    """

    schema = UPDATES_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = self.output("counted_listings", latest_per_listing, key="app_id")
        self.totals = GenreTotals(spark, f"{output_dir}/genre_totals")
        self.mart_path = f"{output_dir}/genre_free_share"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_updates(filter_with_id_and_timestamp(stream_df)).select(
            "app_id", *UPDATE_ORDER, "Price", "Genres"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(self.table, batch_id, batch_df, self.totals.apply)
        publish_csv(self.totals.read(), self.mart_path)

    def result(self) -> DataFrame:
        return read_csv(self.spark, self.mart_path, self.totals.read().schema)
