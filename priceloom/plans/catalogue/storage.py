"""Read and write the clean table and its CSV export."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from priceloom.errors import MissingColumnsError, NoGamesError
from priceloom.functions.numbers import parse_number
from priceloom.functions.text import or_empty, parse_flag
from priceloom.operators.ranking import deduplicate_by_key
from priceloom.plans.catalogue.cleaning import (
    clean_export,
    clean_listings,
    with_recovered_dates,
)
from priceloom.schema import CLEAN_COLUMNS, CLEAN_TYPES, EXPORT_SCHEMA, require_columns
from priceloom.sources.batches import BatchedTable
from priceloom.sources.csv_tables import stage_csv, file_position, read_csv_text
from priceloom.sources.locations import Location
from priceloom.sources.publishing import StagedOutput, resolve_read_location
from priceloom.sources.tables import (
    input_path,
    read_export,
    read_for_parsing,
    read_table,
)

CLEAN_TABLE = "games_clean"

# Sort keys that restore a clean table's file order, by source type: ingested files, several
# merged exports, or a single export.
ROW_ORDERS = (
    ("received_at", "file_id", "record_no"),
    ("export_no", "row_id"),
    ("row_id",),
)


def get_row_order(games: DataFrame) -> Sequence[str]:
    """Return the columns that sort a clean table into its source order."""
    columns = set(games.columns)
    for sort_keys in ROW_ORDERS:
        if columns.issuperset(sort_keys):
            return sort_keys
    raise MissingColumnsError("The clean table lacks required columns: row_id")


def first_per_name(games: DataFrame) -> DataFrame:
    """Deduplicate clean rows by name, keeping the first in file order."""
    return deduplicate_by_key(games, ["Name"], get_row_order(games))


def read_games(
    spark: SparkSession, data_dir: str, export: str = "games_raw"
) -> DataFrame:
    """Read an export from ``data_dir`` and clean it on the fly, parsing only the columns in use.

    If the initial export is missing, fall back to the directory's stored clean table, if any.
    """
    if (
        export == "games_raw"
        and not Location(spark, input_path(data_dir, export)).exists()
    ):
        location = resolve_read_location(Location(spark, data_dir) / CLEAN_TABLE)
        if location.exists():
            return load_clean_table(spark, location.path)
    return clean_export(read_export(spark, data_dir, export))


def build_clean_table(
    spark: SparkSession,
    export_path: str,
    table_path: str,
    csv_path: str | None = None,
    by_app_id: bool = False,
    free_form_dates: bool = False,
) -> DataFrame:
    """Clean the export at ``export_path``, overwrite the table at ``table_path`` and return it.

    If ``csv_path`` is set, the table is also exported as CSV. ``by_app_id`` deduplicates by
    ``app_id`` instead of by name, and ``free_form_dates`` enables free-form date parsing.
    """
    read_table(
        spark, export_path, required=["row_id", "app_id"] if by_app_id else ["row_id"]
    )
    raw_df = read_for_parsing(spark, export_path, EXPORT_SCHEMA)
    if by_app_id:
        games = clean_listings(raw_df).select("app_id", "row_id", *CLEAN_COLUMNS)
    else:
        games = clean_export(raw_df).select("row_id", *CLEAN_COLUMNS)
    stored = store_games(
        with_recovered_dates(games) if free_form_dates else games, table_path
    )
    if csv_path:
        export_csv(stored, csv_path)
    return stored


def store_games(
    games: DataFrame,
    path: str,
    pre_publish_hook: Callable[[StagedOutput], None] | None = None,
) -> DataFrame:
    """Overwrite the clean table at ``path`` and read it back.

    Raises ``NoGamesError`` rather than overwriting an existing table with an empty one.
    """
    reader = games.sparkSession.read.schema(games.schema)
    with StagedOutput(
        Location(games.sparkSession, path), games.write.parquet
    ) as staged:
        if (
            resolve_read_location(staged.target).exists()
            and reader.parquet(f"{staged.folder.path}/*").isEmpty()
        ):
            raise NoGamesError(f"The input has no clean game, so {path} stays as it is")
        if pre_publish_hook:
            pre_publish_hook(staged)
        staged.publish()
    return reader.parquet(path)


def export_csv(games: DataFrame, path: str) -> None:
    """Overwrite the CSV export at ``path`` with the 14 clean columns, sorted in file order.

    Years and months are written as doubles, like ``2008.0``, as downstream consumers expect.
    """
    ordered = games.orderBy(*get_row_order(games)).select(*CLEAN_COLUMNS)
    formatted = ordered.withColumns(
        {
            column: col(column).cast("double")
            for column in ("ReleaseYear", "ReleaseMonth")
        }
    )
    with stage_csv(formatted, path) as staged:
        staged.publish()


def load_clean_table(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Load the clean table at ``path`` from Parquet, a CSV export or streaming batches.

    Raises a descriptive error if the table is missing, unreadable or lacks a ``required`` column.
    """
    location = resolve_read_location(Location(spark, path))
    if path.rstrip("/").endswith(".csv") or location.contains("*.csv"):
        return load_clean_csv(spark, path, required)
    if BatchedTable.is_at(location):
        batched_table = BatchedTable(spark, path, first_per_name, key="Name")
        return require_columns(batched_table.read(), required)
    return read_table(spark, path, required)


def load_clean_csv(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Load and parse the clean columns present in a CSV export, adding file order as ``row_id``."""
    raw_df = read_csv_text(spark, path, required)
    present_columns = [column for column in CLEAN_COLUMNS if column in raw_df.columns]
    typed_columns = (
        _reader(column)(col(column)).alias(column) for column in present_columns
    )
    return raw_df.select(file_position().alias("row_id"), *typed_columns)


def _reader(column: str) -> Callable[[Column], Column]:
    """Return the parser that restores a clean column's type. Empty CSV fields are read as null."""
    data_type = CLEAN_TYPES[column]
    if column == "ReleaseSeason":
        return lambda text: text
    if data_type == "string":
        return or_empty
    if data_type == "boolean":
        return parse_flag
    return lambda text: parse_number(text).try_cast(data_type)
