"""CSV I/O for spreadsheet and dashboard tools, with a header row and standard double quoting."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from priceloom.schema import require_columns
from priceloom.sources.locations import Location
from priceloom.sources.publishing import StagedOutput, StagedFile
from priceloom.sources.tables import opening

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def stage_csv(df: DataFrame, path: str, one_file: bool = False) -> StagedOutput:
    """Stage ``df`` as the next version of the CSV table at ``path``, without publishing it.

    Sort order is preserved across part files read in name order. Each part includes the header.
    Booleans are written as ``True`` and ``False``. ``one_file`` is for small, fixed-size results,
    and makes ``path`` a file instead of a folder.
    """
    boolean_cols = {
        name: expr(f"CASE `{name}` WHEN true THEN 'True' WHEN false THEN 'False' END")
        for name, data_type in df.dtypes
        if data_type == "boolean"
    }
    formatted_df = df.withColumns(boolean_cols)
    writer = (formatted_df.coalesce(1) if one_file else formatted_df).write.options(
        **_CSV_OPTIONS, emptyValue=""
    )
    return (StagedFile if one_file else StagedOutput)(
        Location(df.sparkSession, path), writer.csv
    )


@contextmanager
def side_by_side(
    spark: SparkSession, jobs: Iterable[Callable[[], StagedOutput]]
) -> Iterator[list[StagedOutput]]:
    """Stage several outputs concurrently, discarding any that are still unpublished on exit."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    with ExitStack() as cleanup:
        for future in futures:
            if not future.exception():
                cleanup.enter_context(future.result())
        yield [future.result() for future in futures]


def publish_csv(df: DataFrame, path: str, one_file: bool = False) -> Location:
    """Publish ``df`` and return its location: ``path``, or a sibling if it cannot be replaced."""
    with stage_csv(df, path, one_file) as staged:
        return staged.publish_or_keep()


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a published CSV with ``schema``, failing on a header mismatch or a malformed record."""
    with opening(spark, path) as source:
        return spark.read.csv(
            source, schema, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
        )


def read_csv_text(
    spark: SparkSession,
    path: str,
    required_columns: Iterable[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV table as strings, trim its headers and check for ``required_columns``.

    ``multi_line`` allows line breaks inside quotes, but limits parallelism to one task per file.
    """
    with opening(spark, path) as source:
        df = spark.read.csv(
            source, enforceSchema=False, multiLine=multi_line, **_CSV_OPTIONS
        )
    df = df.toDF(*(header.strip() for header in df.columns))
    return require_columns(df, required_columns, f"The table at {path}")


def file_position() -> Column:
    """Return a sort key that puts the rows of a text or CSV scan in file order.

    ``monotonically_increasing_id`` alone is not enough: Spark packs file splits into tasks by size.
    """
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    )
