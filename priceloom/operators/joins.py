"""Skew-aware joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from priceloom.session import shuffle_partitions
from priceloom.sources.workspace import MeasuredTable, materialize_with_stats

BROADCAST_BYTES_SETTING = "spark.priceloom.join.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024**2
ROWS_PER_TASK_SETTING = "spark.priceloom.join.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000

# A salted join limits each key or salt bucket to the mean partition row count divided by this.
PIECES_PER_PARTITION = 4

# Per-row hash table overhead, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MeasuredTable,
    keys: Sequence[str],
    how: str = "inner",
    matches: str | None = None,
) -> DataFrame:
    """Inner or left join ``df``, whose join keys may be skewed, to a lookup table of any size.

    The lookup is materialized with size statistics unless it already has them. A small lookup is
    broadcast to avoid shuffling ``df``; a large one uses :func:`salted_join`.
    """
    measured = (
        lookup if isinstance(lookup, MeasuredTable) else materialize_with_stats(lookup)
    )
    if can_broadcast(measured):
        return df.join(broadcast(measured.table), list(keys), how)
    return salted_join(df, measured.table, keys, how, matches)


def can_broadcast(measured: MeasuredTable) -> bool:
    """Return whether the table's estimated in-memory size is within the broadcast threshold."""
    conf = measured.table.sparkSession.conf
    threshold_bytes = int(
        conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return measured.size + _ROW_OVERHEAD_BYTES * measured.rows <= threshold_bytes


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    matches: str | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys in ``df`` to spread them across tasks.

    The salt is a hash of the row, so it is deterministic across task retries. Only the lookup rows
    of hot keys are replicated. If the lookup has one row per key, ``matches`` can name a column
    holding each key's approximate row count in ``df``; otherwise an extra pass computes the counts.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Copying lookup rows would change the result of a {how} join")
    keys, columns = list(keys), df.columns
    if matches is None:
        key_counts = df.groupBy(*keys).agg(expr("count(*) AS _size"))
    else:
        key_counts = lookup.selectExpr(*keys, f"{matches} AS _size")
    rows_per_task = get_max_rows_per_task(df.sparkSession)
    # A key outside the n most frequent has less than 1/n of the rows and needs no salting.
    max_buckets = PIECES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    hot_keys = broadcast(
        key_counts.filter(f"_size > {rows_per_task}")
        .orderBy(desc("_size"), *keys)
        .limit(max_buckets)
        .selectExpr(
            *keys, f"least(ceil(_size / {rows_per_task}), {max_buckets}) AS _salts"
        )
    )
    salted = df.join(hot_keys, keys, "left").selectExpr(
        *columns, f"coalesce(pmod(xxhash64({', '.join(columns)}), _salts), 0) AS _salt"
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").selectExpr(
        *lookup.columns, "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row count above which a key is considered hot."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def join_metrics(
    groups: DataFrame, keys: Sequence[str], *metrics: DataFrame
) -> DataFrame:
    """Left join one-row-per-key aggregates onto ``groups``, leaving missing metrics null."""
    return reduce(
        lambda acc, metric_df: acc.join(metric_df, list(keys), "left"), metrics, groups
    )
