"""Helpers for comparing Spark results with DuckDB and building small input tables."""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from priceloom.definitions import render_sql_definition
from priceloom.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from priceloom.schema import TABLE_SCHEMAS

# Settings that force small tables through the large-data code paths: many partitions, no
# broadcast joins, and salted joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_SETTING: "-1",
    ROWS_PER_TASK_SETTING: "5",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "VARCHAR[]": "array<string>"}


def at(days: float) -> datetime:
    """Return the UTC timestamp ``days`` days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=days)


def make_arrow_table(schema: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(n, _ARROW_TYPES[t]) for n, t in fields])
    )


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    """Build a small DataFrame. ``schema`` may name an input table; missing values are null."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def write_data_folder(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, converting timestamps to naive UTC."""

    def to_naive_utc(value: object) -> object:
        is_timestamp = isinstance(value, datetime)
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if is_timestamp
            else value
        )

    return [tuple(map(to_naive_utc, row.values())) for row in df.toArrow().to_pylist()]


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the named SQL definition in DuckDB.

    A mean at a rounding tie may round either way, since the result depends on summation order.
    """
    sql = render_sql_definition(name)
    sql_variants = {
        sql.replace("_even(avg(", f"_even({eps} + avg(") for eps in (-1e-7, 1e-7)
    }
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(
            df, *(connection.sql(variant).fetchall() for variant in sql_variants)
        )


def assert_same_rows(df: DataFrame, *expected: Sequence[tuple]) -> None:
    """Assert that ``df`` has the expected rows in any order, within floating-point tolerance.

    Given several ``expected`` result sets, each value may match its counterpart in any of them.
    """
    actual = collect_rows(df)
    assert len(actual) == len(expected[0])
    for row, *expected_rows in zip(
        *(sorted(rows, key=_sort_key) for rows in (actual, *expected))
    ):
        for value, *candidates in zip(row, *expected_rows, strict=True):
            is_match = any(_close(value, candidate) for candidate in candidates)
            assert is_match, f"{df.columns}: {row} != {expected_rows[0]}"


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write records across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


def run_sql_definition(name: str, data_dir: str, *args: str) -> list[dict]:
    """Run a SQL definition in DuckDB and return its rows as dicts keyed by column name."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(render_sql_definition(name, *args))
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def read_csv_lines(path: Path) -> list[str]:
    """Read the lines of a published CSV file or folder, keeping only the first header."""
    files = [path] if path.is_file() else sorted(path.glob("part-*"))
    parts = [part.read_text().splitlines() for part in files]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def get_file_mtimes(path: Path) -> dict[Path, int]:
    """Return the modification time of each file at or below ``path``, to detect rewrites."""
    files = [path, *path.rglob("*")]
    return {file: file.stat().st_mtime_ns for file in files if file.is_file()}
