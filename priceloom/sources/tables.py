"""Read and write Parquet tables."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from priceloom.errors import MissingTableError, UnreadableTableError
from priceloom.schema import EXPORT_SCHEMA, TABLE_SCHEMAS, require_columns
from priceloom.sources.locations import Location
from priceloom.sources.publishing import StagedOutput, resolve_read_location

# Parquet is split by row group, so the number of row groups limits scan parallelism.
ROW_GROUP_BYTES = 128 * 1024**2
# Below this size, the shuffle costs more than parallel parsing saves.
MIN_SPREAD_BYTES = 1024**2


@contextmanager
def opening(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the resolved read path, wrapping read failures in an error that includes ``path``."""
    location = Location(spark, path)
    if (
        not location.exists()
        and not (location := resolve_read_location(location)).exists()
    ):
        raise MissingTableError(f"There is no table at {path}")
    try:
        yield location.path
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableTableError(f"The table at {path} cannot be read") from error


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return read_with_schema(spark, input_path(data_dir, table), TABLE_SCHEMAS[table])


def read_for_parsing(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with enough parallelism for text parsing, which costs far more than the scan.

    A table with too few row groups to use every core is repartitioned by file name and row index
    to avoid data skew. Larger tables keep their input partitions and skip the shuffle.
    """
    table = read_with_schema(spark, path, schema)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        MIN_SPREAD_BYTES
        <= resolve_read_location(Location(spark, path)).size()
        < num_cores * ROW_GROUP_BYTES
    ):
        return table.repartition(
            num_cores, "_metadata.file_name", "_metadata.row_index"
        )
    return table


def read_export(
    spark: SparkSession, data_dir: str, export: str = "games_raw"
) -> DataFrame:
    """Read a full catalogue export from ``data_dir``, partitioned for parsing."""
    return read_for_parsing(spark, input_path(data_dir, export), EXPORT_SCHEMA)


def read_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with ``schema``, filling missing columns with null and dropping extra ones."""
    with opening(spark, path) as source_path:
        table = spark.read.schema(schema).parquet(source_path)
        # With an explicit schema Spark opens no file yet, so check one footer's magic bytes.
        # Keep the list in the JVM: ``inputFiles()`` would make one Py4J call per file name.
        files = table._jdf.inputFiles()
        if len(files) and not _is_parquet(spark, files[0]):
            raise UnreadableTableError(f"The table at {path} cannot be read")
    return table


def _is_parquet(spark: SparkSession, uri: str) -> bool:
    return Location(spark, unquote(uri)).last_bytes(4) in (b"PAR1", b"PARE")


def read_table(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a table with its stored schema and check that it has the ``required`` columns."""
    with opening(spark, path) as source_path:
        table = spark.read.parquet(source_path)
    return require_columns(table, required, f"The table at {path}")


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Write ``rows`` to a staging path, replace the table at ``path``, and read it back."""
    spark = rows.sparkSession
    with StagedOutput(
        Location(spark, path), rows.write.partitionBy(*partition_by).parquet
    ) as staged:
        staged.publish()
    return spark.read.schema(rows.schema).parquet(path)
