"""Streaming jobs that process catalogue exports."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.operators.joins import join_lookup
from priceloom.operators.tables import aggregate
from priceloom.plans.catalogue.cleaning import (
    clean_values,
    conform_to_catalogue,
    drop_blank_names,
)
from priceloom.plans.catalogue.storage import CLEAN_TABLE, first_per_name
from priceloom.plans.deliveries.ingestion import FILE_REPORT, DeliveryIngestor
from priceloom.plans.marts import pricing
from priceloom.plans.marts.builders import PRICING_BY_MONTH
from priceloom.schema import EXPORT_SCHEMA, FILES_SCHEMA
from priceloom.sources.csv_files import CsvTexts
from priceloom.sources.csv_tables import publish_csv, read_csv
from priceloom.sources.locations import Location
from priceloom.streaming.job import StreamJob
from priceloom.streaming.winners import upsert_batch


class ExportIngestion(StreamJob):
    """Ingests CSV files into the clean table as they are delivered.

    Rows from a file that was received earlier but processed later replace the stored rows. Each
    file's validation result goes to the ``file_report`` table. Rejected files are quarantined in
    full in ``rejected_files``, so they can be corrected and resubmitted.
    """

    schema = FILES_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = self.output(CLEAN_TABLE, first_per_name, key="Name")
        self.file_report = self.output(FILE_REPORT)
        self.rejected_files = self.output("rejected_files")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        ingestor = DeliveryIngestor(CsvTexts(batch_df))
        rejected_df = ingestor.verdicts.filter("rejected").select(
            "file_id", "conflicting_columns"
        )
        self.rejected_files.add(
            batch_id, join_lookup(batch_df, rejected_df, ["file_id"])
        )
        self.file_report.add(batch_id, ingestor.verdicts)
        self.table.add(batch_id, ingestor.games())

    def result(self) -> DataFrame:
        return self.table.read().drop("received_at")


class PricingMart(StreamJob):
    """Publishes the monthly pricing mart after every micro-batch of raw catalogue rows.

    The mart is built from stored counts by month and price, which each batch updates only for the
    names it contains. The counts allow an exact median to be computed.
    """

    schema = EXPORT_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = self.output("kept_games", first_per_name, key="Name")
        self.price_counts = self.output("price_counts", _merge_counts)
        self.mart_path = PRICING_BY_MONTH.location(Location(spark, output_dir)).path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        cleaned_df = clean_values(
            drop_blank_names(conform_to_catalogue(stream_df, ["row_id"]))
        )
        return cleaned_df.select("Name", "row_id", "Price", "ReleaseMonth")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(self.table, batch_id, batch_df, self._count)
        publish_csv(self._mart(), self.mart_path, one_file=True)

    def result(self) -> DataFrame:
        return read_csv(self.spark, self.mart_path, self._mart().schema)

    def _count(self, batch_id: int, changes: DataFrame) -> None:
        releases = changes.filter(pricing.is_priced_release()).withColumnRenamed(
            "sign", "games"
        )
        self.price_counts.add(batch_id, _merge_counts(releases))

    def _mart(self) -> DataFrame:
        return pricing.by_month(self.price_counts.read(), weight="games")


def _merge_counts(counts: DataFrame) -> DataFrame:
    return aggregate(counts, ["ReleaseMonth", "Price"], "sum(games) AS games").filter(
        "games != 0"
    )
