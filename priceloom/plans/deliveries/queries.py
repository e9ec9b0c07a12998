"""Queries over the delivered CSV files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.operators.joins import join_metrics
from priceloom.plans.catalogue.storage import CLEAN_TABLE, store_games
from priceloom.plans.deliveries.headers import build_header_map
from priceloom.plans.deliveries.ingestion import (
    FILE_REPORT,
    DeliveryIngestor,
    ReadOptions,
    ingest,
    read_delivery,
)
from priceloom.plans.deliveries.shifts import extract_catalogue_fields, validate_files
from priceloom.sources.workspace import new_work_folder


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records as text, padding short ones and skipping overlong or truncated ones."""
    return read_delivery(spark, data_dir).field_values()


def canonical_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's header fields to their catalogue columns."""
    return build_header_map(read_delivery(spark, data_dir).files())


def detect_column_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file's names and dates are shifted one column left of their headers."""
    delivery = read_delivery(spark, data_dir)
    validation_results = validate_files(extract_catalogue_fields(delivery))
    return join_metrics(
        delivery.files().select("file_id"), ["file_id"], validation_results
    ).selectExpr(
        "file_id",
        "coalesce(records_read, 0) AS records",
        "date_share",
        "letter_share",
        "shifted IS TRUE AS shifted",
    )


def repair_and_conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted records as raw text in the eight catalogue columns, with shifts repaired."""
    report_path = f"{new_work_folder(spark, 'ingest')}/{FILE_REPORT}"
    return (
        DeliveryIngestor(read_delivery(spark, data_dir), report_path)
        .records()
        .drop("received_at")
    )


def realign_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted records with all shifted columns realigned, including prices."""
    ingestor = DeliveryIngestor(
        read_delivery(spark, data_dir), reading=ReadOptions(realign=True)
    )
    return ingestor.records().drop("received_at")


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one clean table from all files, keeping the earliest received record per name."""
    folder = new_work_folder(spark, "ingest")
    games = ingest(read_delivery(spark, data_dir), folder)
    return store_games(games, f"{folder}/{CLEAN_TABLE}").drop("received_at")


def export_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records read, padded, skipped and kept per file, flagging rejects and duplicates."""
    return DeliveryIngestor(read_delivery(spark, data_dir)).report()
