"""Detect and repair files whose names and dates are shifted one column left of their headers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, transform

from priceloom.functions.csv_text import unquote
from priceloom.functions.dates import parse_date
from priceloom.functions.text import normalize
from priceloom.operators.joins import join_lookup, get_max_rows_per_task
from priceloom.operators.tables import aggregate
from priceloom.plans.deliveries.headers import ID_HEADER, with_header_layout
from priceloom.schema import CATALOGUE_COLUMNS, HEADER_ALIASES, Aliases
from priceloom.sources.csv_files import CsvFiles

# A file is shifted if the fraction of names that parse as dates and the fraction of IDs that
# contain a letter both exceed this threshold.
SHIFT_THRESHOLD = 0.6

# Maps each target column to the source column that holds its value in a shifted file.
SHIFT_REPAIR_MAPPING = {
    "Name": ID_HEADER,
    "ReleaseDate": "Name",
    "EstimatedOwners": "ReleaseDate",
}

RECORD_ORDER = ("received_at", "file_id", "record_no")

_FILE_METADATA_COLUMNS = (
    "file_name",
    "testable",
    "missing_columns",
    "conflicts",
    "conflicts_if_shifted",
)


def extract_catalogue_fields(
    delivery: CsvFiles,
    aliases: Aliases = HEADER_ALIASES,
    with_left_neighbours: bool = False,
) -> DataFrame:
    """Extract the ID and catalogue fields from every data record as strings.

    ``with_left_neighbours`` adds ``left_of_<column>``, the value of the preceding field, and keeps
    the column positions.
    """
    positions = {column: f"{column}_at" for column in (ID_HEADER, *CATALOGUE_COLUMNS)}
    passthrough_columns = [*RECORD_ORDER, *_FILE_METADATA_COLUMNS, "missing_fields"]
    if with_left_neighbours:
        passthrough_columns += positions.values()
        positions |= {
            f"left_of_{column}": f"{column}_at - 1" for column in CATALOGUE_COLUMNS
        }
    raw_fields_sql = ", ".join(
        f"coalesce(get(fields, {position}), '')" for position in positions.values()
    )
    return (
        delivery.records(lambda files: with_header_layout(files, aliases))
        .withColumn("texts", transform(expr(f"array({raw_fields_sql})"), unquote))
        .selectExpr(
            *passthrough_columns,
            *(f"texts[{index}] AS {name}" for index, name in enumerate(positions)),
        )
    )


def validate_files(records: DataFrame) -> DataFrame:
    """Return record counts and ``shifted``/``rejected`` flags for each file that has records."""
    normalized = records.withColumn("Name", normalize(expr("IF(testable, Name, '')")))
    counts = aggregate(
        normalized.withColumn("day", parse_date(col("Name"))),
        ["file_id", *_FILE_METADATA_COLUMNS],
        "count_if(missing_fields >= 0) AS records_read",
        "count_if(missing_fields > 0) AS records_padded",
        "count_if(missing_fields < 0) AS records_skipped",
        "count_if(missing_fields >= 0 AND day IS NOT NULL) AS dates",
        f"count_if(missing_fields >= 0 AND {ID_HEADER} RLIKE '[A-Za-z]') AS lettered",
    )
    file_stats = counts.selectExpr(
        "*",
        "IF(testable, dates / records_read, NULL) AS date_share",
        "IF(testable, lettered / records_read, NULL) AS letter_share",
    ).selectExpr(
        "*",
        f"testable AND least(date_share, letter_share) > {SHIFT_THRESHOLD}D AS shifted",
    )
    return file_stats.selectExpr(
        "file_id",
        "file_name",
        "records_read",
        "records_padded",
        "records_skipped",
        "date_share",
        "letter_share",
        "shifted",
        "array_remove(missing_columns, IF(shifted, 'EstimatedOwners', '')) AS missing_columns",
        "IF(shifted, conflicts_if_shifted, conflicts) AS conflicting_columns",
    ).selectExpr("*", "size(conflicting_columns) > 0 AS rejected")


def filter_accepted_records(
    records: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the parseable records of accepted files, with a ``shifted`` flag."""
    # Include large valid files in the lookup so the join can spread their records to avoid skew.
    is_large = f"records_read > {get_max_rows_per_task(records.sparkSession)}"
    flagged_files = validation_results.filter(
        f"shifted OR rejected OR {is_large}"
    ).select("file_id", "shifted", "rejected", "records_read")
    parseable = records.filter("missing_fields >= 0")
    joined = join_lookup(
        parseable, flagged_files, ["file_id"], "left", matches="records_read"
    )
    return joined.filter("rejected IS NOT TRUE").fillna({"shifted": False})


def repair_shift(
    records: DataFrame, column_mapping: Mapping[str, str] = SHIFT_REPAIR_MAPPING
) -> DataFrame:
    """Restore the name, date and owners of ``shifted`` records, leaving other columns unchanged."""
    return records.withColumns(
        {
            target: expr(f"IF(shifted, {source}, {target})")
            for target, source in column_mapping.items()
        }
    )
