"""Ingest delivered CSV files into one clean table, with a per-file report."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from priceloom.operators.joins import join_lookup, join_metrics
from priceloom.operators.tables import aggregate
from priceloom.plans.catalogue.cleaning import (
    clean_records,
    conform_to_catalogue,
    with_recovered_dates,
)
from priceloom.plans.deliveries.realignment import realign
from priceloom.plans.deliveries.shifts import (
    RECORD_ORDER,
    filter_accepted_records,
    extract_catalogue_fields,
    validate_files,
    repair_shift,
)
from priceloom.schema import (
    CATALOGUE_COLUMNS,
    CLEAN_COLUMNS,
    FILES_SCHEMA,
    HEADER_ALIASES,
    Aliases,
)
from priceloom.sources.csv_files import CsvFiles, CsvFolder, CsvTexts
from priceloom.sources.tables import (
    input_path,
    read_for_parsing,
    read_table,
    overwrite_table,
)
from priceloom.sources.workspace import materialize

FILE_REPORT = "file_report"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading deliveries: header aliases and two additional, opt-in repairs.

    ``realign`` restores all shifted columns of a file and lists them in ``moved_columns``.
    ``free_form_dates`` parses dates in any format and flags them in ``date_recovered``.
    """

    aliases: Aliases = field(default_factory=lambda: HEADER_ALIASES)
    realign: bool = False
    free_form_dates: bool = False


def read_delivery(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Read the delivered files from a data directory."""
    return _read_file_texts(spark, input_path(data_dir, "export_files"))


def open_delivery(spark: SparkSession, path: str) -> CsvFiles:
    """Open a ``.parquet`` path as a table of file contents, any other as a CSV file or folder."""
    if path.rstrip("/").endswith(".parquet"):
        read_table(spark, path, required=["file_id", "received_at", "csv_text"])
        return _read_file_texts(spark, path)
    return CsvFolder(spark, path)


def _read_file_texts(spark: SparkSession, path: str) -> CsvFiles:
    return CsvTexts(read_for_parsing(spark, path, FILES_SCHEMA))


class DeliveryIngestor:
    """Parses delivered files once and validates each one independently.

    A file that maps two columns to the same catalogue column is rejected; the others are still
    processed. If ``report_path`` is set, the validation results are written there, including each
    file's missing and conflicting columns.
    """

    def __init__(
        self,
        delivery: CsvFiles,
        report_path: str | None = None,
        reading: ReadOptions = ReadOptions(),
    ) -> None:
        self.delivery, self.reading = delivery, reading
        self.fields = materialize(
            extract_catalogue_fields(delivery, reading.aliases, reading.realign)
        )
        validation_results = validate_files(self.fields)
        self.verdicts = (
            overwrite_table(validation_results, report_path)
            if report_path
            else materialize(validation_results)
        )
        if rejected_count := self.verdicts.filter("rejected").count():
            details = f"; see {report_path}" if report_path else ""
            logger.warning(
                "Rejected %d files with conflicting headers%s", rejected_count, details
            )

    def records(self) -> DataFrame:
        """Return the accepted records, repaired, as raw strings in the eight catalogue columns."""
        accepted = filter_accepted_records(self.fields, self.verdicts)
        if self.reading.realign:
            return realign(accepted)
        return repair_shift(accepted).select(*RECORD_ORDER, *CATALOGUE_COLUMNS)

    def games(self, raw_export: DataFrame | None = None) -> DataFrame:
        """Return the clean table, deduplicated by name.

        The first record by arrival time, file and record number is kept. Rows from ``raw_export``
        are treated as one extra file that arrives last.
        """
        records = self.records()
        if raw_export is not None:
            export_records = conform_to_catalogue(raw_export, ["row_id"]).selectExpr(
                "timestamp'9999-01-01 00:00:00Z' AS received_at",
                "row_id AS record_no",
                *CATALOGUE_COLUMNS,
            )
            records = records.unionByName(export_records, allowMissingColumns=True)
        audit_columns = ["moved_columns"] if self.reading.realign else []
        games = clean_records(records, RECORD_ORDER).select(
            *RECORD_ORDER, *CLEAN_COLUMNS, *audit_columns
        )
        return with_recovered_dates(games) if self.reading.free_form_dates else games

    def report(self) -> DataFrame:
        """Return each file's status, record counts, games kept and the file it duplicates."""
        files = self.delivery.content_keys()
        game_counts = aggregate(self.games(), ["file_id"], "count(*) AS games_kept")
        count_columns = (
            "records_read",
            "records_padded",
            "records_skipped",
            "games_kept",
        )
        return join_metrics(
            _mark_duplicate_files(files), ["file_id"], self.verdicts, game_counts
        ).selectExpr(
            "file_id",
            """CASE WHEN records_read IS NULL THEN 'empty'
                    WHEN rejected THEN 'conflict'
                    WHEN array_contains(missing_columns, 'Name') THEN 'no_name'
                    WHEN shifted THEN 'repaired'
                    ELSE 'ok' END AS status""",
            *(f"coalesce({column}, 0) AS {column}" for column in count_columns),
            "nullif(original, file_id) AS copy_of",
        )


def _mark_duplicate_files(files: DataFrame) -> DataFrame:
    """Add ``original`` to duplicated files: the ID of the earliest file with the same content."""
    files = materialize(files)
    duplicates = aggregate(
        files.dropna(subset="content_key"),
        ["content_key"],
        "min(struct(received_at, file_id)).file_id AS original",
        "count(*) AS sendings",
    ).filter("sendings > 1")
    # Files without text all have a null key; give each a unique key to avoid join skew.
    keyed_files = files.selectExpr(
        "file_id", "coalesce(content_key, '#' || file_id) AS content_key"
    )
    return join_lookup(
        keyed_files, duplicates, ["content_key"], "left", matches="sendings"
    )


def ingest(
    delivery: CsvFiles,
    output_dir: str,
    reading: ReadOptions = ReadOptions(),
    raw_export: DataFrame | None = None,
) -> DataFrame:
    """Return a delivery's clean rows and write its file validation report to ``output_dir``."""
    return DeliveryIngestor(
        delivery, f"{output_dir.rstrip('/')}/{FILE_REPORT}", reading
    ).games(raw_export)
