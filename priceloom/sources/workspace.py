"""Materialize intermediate results in the shared directory set by ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from priceloom.errors import MissingSharedDirectoryError
from priceloom.sources.locations import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Work directories registered by this thread in its innermost ``scratch_space``, if any.
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


class MeasuredTable(NamedTuple):
    """A materialized ``table`` with its row count (``rows``) and estimated ``size`` in bytes."""

    table: DataFrame
    rows: int
    size: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, defaulting to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise MissingSharedDirectoryError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="priceloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique work directory path under the checkpoint directory."""
    path = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/priceloom/{prefix}-{uuid.uuid4().hex}"
    )
    _scratch_folders.get([]).append(path)
    return path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the block's work directories on exit. Write or collect results inside the block."""
    work_dirs: list[str] = []
    token = _scratch_folders.set(work_dirs)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for location in (Location(spark, path) for path in work_dirs):
            location.file_system.delete(location.hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` and truncate its lineage with a checkpoint that survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that Spark has accurate size statistics.

    A checkpoint inherits the size estimate of its plan. In an iterative self-join, that estimate
    is squared on every iteration, until the arithmetic alone stalls query planning.
    """
    path = new_work_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_stats(df: DataFrame) -> MeasuredTable:
    """Like :func:`materialize_as_table`, but also collect row count and size during the write."""
    size_sql = " + ".join(
        _estimate_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    metrics = F.expr("count(*) AS rows"), F.expr(
        f"coalesce(sum({size_sql}), 0) AS size"
    )
    observation = Observation()
    return MeasuredTable(
        materialize_as_table(df.observe(observation, *metrics)), **observation.get
    )


def _estimate_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of ``expr`` in bytes."""
    match data_type:
        case StructType():
            size_sql = " + ".join(
                _estimate_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
            )
        case ArrayType():
            element_size_sql = _estimate_size_sql("item", data_type.elementType)
            size_sql = (
                f"aggregate({expr}, 0L, (total, item) -> total + {element_size_sql})"
            )
        case StringType() | BinaryType() | MapType():
            size_sql = f"octet_length(string({expr}))"
        case _:
            return "8L"
    return f"8L + coalesce({size_sql}, 0)"
