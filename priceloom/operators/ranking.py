"""Global and per-group top-N and ranking operators."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from priceloom.operators.joins import join_lookup
from priceloom.operators.tables import aggregate
from priceloom.session import session_settings, shuffle_partitions
from priceloom.sources.workspace import materialize_as_table

MAX_GATHERED_ROWS = 5_000_000

# For rank limits up to this threshold, Spark applies a per-group limit before the shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


class RowLimit(NamedTuple):
    """Default value and bounds for a request's row limit."""

    default: int
    lowest: int
    highest: int

    def clamp(self, limit: int | None) -> int:
        """Clamp the requested limit to the bounds, or return the default if it is ``None``."""
        return (
            self.default
            if limit is None
            else min(max(limit, self.lowest), self.highest)
        )

    def clamp_column(self, limit: Column) -> Column:
        """Clamp a column of requested limits to the bounds, using the default for nulls."""
        limit = coalesce(limit, lit(self.default))
        return least(greatest(limit, lit(self.lowest)), lit(self.highest))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``output_col``.

    Each task applies the limit before the shuffle, so even a heavily skewed group shuffles at most
    ``n`` rows per task. If ``n`` exceeds Spark's window group limit threshold, a partial top-N over
    salt buckets achieves the same effect.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(output_col, row_number).filter(col(output_col) <= n)

    spark = df.sparkSession
    if n > 1 and n > int(spark.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        df = limit_per_group(
            df, *keys, pmod(xxhash64(*df.columns), lit(shuffle_partitions(spark)))
        )
    return limit_per_group(df, *keys)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row for each key according to ``order``."""
    return top_n_per_group(df, keys, order, 1, "_place").drop("_place")


def top_n_rows(
    df: DataFrame,
    order: Sequence[str],
    limit: int,
    max_gathered: int = MAX_GATHERED_ROWS,
) -> DataFrame:
    """Return the first ``limit`` rows in ascending ``order`` without a global sort.

    Spark merges the top ``limit`` rows of every task in a single partition. If that could exceed
    ``max_gathered`` rows, an extra pass finds an upper bound on the sort key to prefilter the input.
    """
    if _count_tasks(df.select(*order)) * limit > max_gathered:
        within_cutoff = struct(*order) <= _estimate_top_n_cutoff(df, order, limit)
        df = df.filter(coalesce(within_cutoff, lit(True)))
    return df.orderBy(*order).limit(limit)


def _count_tasks(df: DataFrame) -> int:
    """Return the number of tasks (file splits or shuffle partitions) that compute ``df``."""
    # Disable AQE, which would run every shuffle in the plan just to get the partition count.
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return df.rdd.getNumPartitions()


def _estimate_top_n_cutoff(df: DataFrame, order: Sequence[str], limit: int) -> Column:
    """Return a sort key cutoff covering at least ``limit`` rows, or null if there are too few.

    The minimums of different hash buckets are distinct rows, so any ``limit`` of them give a valid
    upper bound. The cutoff is null when fewer than ``limit`` buckets are non-empty.
    """
    bucket = pmod(xxhash64(*order), lit(2 * limit))
    bucket_mins = df.groupBy(bucket).agg(F.min(struct(*order)).alias("position"))
    smallest_keys = bucket_mins.orderBy("position").limit(limit)
    return smallest_keys.selectExpr(
        f"IF(count(*) = {limit}, max(position), NULL)"
    ).scalar()


def largest_groups(groups: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return the top ``limit`` groups by descending ``games_count``."""
    return groups.orderBy(*order_by_count_desc(label_col)).limit(limit)


def with_row_number(
    limited_df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number to a DataFrame already reduced to one partition by a limit."""
    return limited_df.withColumn(
        output_col, F.row_number().over(Window.orderBy(*order))
    )


def with_rank(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add a global 1-based rank by ascending ``order_col``. Ties share the same rank.

    ``is_first`` flags one row per distinct value. To scale to any table size, rows are
    range-partitioned, sorted and materialized once, and only per-partition statistics go to a
    single task. Tied rows share a partition, so no value should be heavily repeated.
    """
    sorted_df = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    indexed = sorted_df.selectExpr(
        "*", "spark_partition_id() AS _range", "monotonically_increasing_id() AS _place"
    )
    first_id = F.min("_place").over(Window.partitionBy(order_col))
    flagged = indexed.withColumn("_first", first_id).selectExpr(
        "*", "_place = _first AS is_first"
    )
    materialized = materialize_as_table(flagged.drop("_place"))
    range_stats = aggregate(
        materialized, ["_range"], "count(*) AS size", "min(_first) AS start"
    )
    offset_expr = "sum(size) OVER (ORDER BY _range) - size - start AS _shift"
    joined = join_lookup(
        materialized, range_stats.selectExpr("_range", offset_expr), ["_range"]
    )
    return joined.select(
        *df.columns, expr("_first + _shift + 1").alias(output_col), "is_first"
    )


def sort_by_calendar(periods: DataFrame, order: Column | str) -> DataFrame:
    """Sort monthly or seasonal rows in one partition; so few rows need no range partitioning."""
    return periods.repartition(1).sortWithinPartitions(order)


def order_by_count_desc(label_col: str) -> list[Column]:
    """Return the sort order for ranked groups: ``games_count`` descending, then label ascending."""
    return [desc("games_count"), asc(label_col)]
