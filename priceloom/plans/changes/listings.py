"""The stored catalogue keyed by ``app_id``, maintained incrementally from the update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, isnull

from priceloom.operators.ranking import deduplicate_by_key
from priceloom.plans.catalogue.cleaning import clean_values, conform_to_catalogue
from priceloom.plans.history.feed import UPDATE_ORDER, rejection_reason
from priceloom.schema import CLEAN_COLUMNS
from priceloom.sources.batches import COMPACTION_THRESHOLD, BatchedTable


def latest_per_listing(versions: DataFrame) -> DataFrame:
    """Return the latest version of each listing. Rows from the initial load count as the oldest."""
    return deduplicate_by_key(
        versions, ["app_id"], [desc_nulls_last(name) for name in UPDATE_ORDER]
    )


class ListingCatalogue:
    """A table of listings that supports upserts and deletes.

    A deleted listing is kept as a tombstone with its deletion time, so that a late-arriving
    older update cannot restore it.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact_after: int = COMPACTION_THRESHOLD
    ) -> None:
        self.table = BatchedTable(
            spark, path, latest_per_listing, compact_after, key="app_id"
        )

    def load(self, listings: DataFrame) -> None:
        """Run the initial load from a full export, cleaned and deduplicated by ``app_id``."""
        null_metadata = ("timestamp(NULL) AS observed_at", "bigint(NULL) AS update_id")
        self.table.add(
            0,
            listings.selectExpr(
                "app_id", *null_metadata, "false AS delisted", *CLEAN_COLUMNS
            ),
        )

    def merge(self, batch_no: int, updates: DataFrame) -> None:
        """Merge a batch of raw updates. Batch numbers start at 1.

        Replaying a batch is a no-op. Reusing a batch number for different updates is an error.
        """
        valid_updates = updates.filter(isnull(rejection_reason())).fillna(
            {"delisted": False}
        )
        metadata_columns = ["app_id", *UPDATE_ORDER, "delisted"]
        versions = clean_values(
            conform_to_catalogue(valid_updates, metadata_columns)
        ).select(*metadata_columns, *CLEAN_COLUMNS)
        self.table.add(batch_no, latest_per_listing(versions))

    def read(self) -> DataFrame:
        """Return the active listings, each with the ``update_id`` that last changed it."""
        active = self.table.read().filter("NOT delisted")
        return active.select("app_id", "update_id", *CLEAN_COLUMNS)
