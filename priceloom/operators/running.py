"""Running aggregates over ordered groups of any size.

A window partitioned by key processes each group in a single task. This module instead
range-partitions the table by key and sort order into evenly sized slices, so a large group spans
many slices. Window functions run within each slice, and the carry-over between a group's slices
is computed from one partial aggregate row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil, inf
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from priceloom.operators.joins import get_max_rows_per_task
from priceloom.session import shuffle_partitions
from priceloom.sources.workspace import MeasuredTable, materialize_with_stats

# Maps each output column name to its input SQL expression.
NamedExpressions = Mapping[str, str]

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

SAMPLES_PER_SLICE = 40


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped ``rows``, range-partitioned into ``slices`` at the boundaries in ``cuts``.

    The ``order`` columns sort ascending and must uniquely identify a row within its group.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: int = 1
    cuts: Column | None = None
    is_gathered: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_slice: float = inf,
    ) -> OrderedGroups:
        """Materialize ``df`` and assign slices by value, which is deterministic across retries.

        The target slice size is the smaller of ``rows_per_slice`` and the per-task row limit. The
        number of slices is capped at the number of shuffle partitions.
        """
        measured = materialize_with_stats(df)
        spark = df.sparkSession
        target_slices = ceil(
            measured.rows / min(rows_per_slice, get_max_rows_per_task(spark))
        )
        num_slices = min(target_slices, shuffle_partitions(spark))
        if num_slices <= 1:
            return cls(measured.table.withColumn("_slice", lit(0)), keys, order)
        sort_key = struct(*keys, *order)
        boundaries = _sample_range_boundaries(measured, sort_key, num_slices)
        sliced = measured.table.withColumn(
            "_slice", count_below(boundaries, sort_key, num_slices)
        )
        return cls(sliced, keys, order, num_slices, boundaries)

    def with_rows(self, df: DataFrame) -> OrderedGroups:
        """Return a copy with filtered or extended rows and the same slice boundaries."""
        return replace(self, rows=df, is_gathered=False)

    def then(self, result: DataFrame) -> OrderedGroups:
        """Wrap a :meth:`running` result for chaining, without reshuffling its slices."""
        return replace(self, rows=result, is_gathered=True)

    def running(
        self,
        sum_before: NamedExpressions | None = None,
        last_before: NamedExpressions | None = None,
        total: NamedExpressions | None = None,
    ) -> DataFrame:
        """Return the rows with a window aggregate column added for each named expression.

        ``sum_before`` sums an expression over the group's preceding rows (0 for the first row).
        ``last_before`` takes the last non-null value from those rows. ``total`` sums an expression
        over the whole group.
        """
        sum_before, last_before, total = (
            sum_before or {},
            last_before or {},
            total or {},
        )
        slice_keys = [*self.keys, "_slice"]
        df = self.rows
        if self.slices > 1 and not self.is_gathered:
            # Hash partitioning could send several slices of a hot key to the same task.
            df = df.repartitionById(self.slices, "_slice")
        windowed = df.selectExpr(
            "*",
            f"struct({', '.join(slice_keys)}) AS _piece",
            f"{_window_struct_sql(slice_keys, self.order, sum_before, last_before, total)} AS _local",
        )
        if self.slices == 1:
            # A single slice has no carry-over, so a typed null saves three stages.
            with_carry = windowed.selectExpr("*", "IF(false, _local, NULL) AS _carry")
        else:
            # Safe to broadcast: each slice boundary splits at most one group, so there are fewer
            # than two carry-over rows per slice regardless of table size.
            carries = broadcast(self._carries(sum_before, last_before, total))
            with_carry = windowed.join(carries, "_piece", "left")
        return with_carry.selectExpr(
            *self.rows.columns,
            *(
                f"coalesce(_carry.{n}, 0) + coalesce(_local.{n}, 0) AS {n}"
                for n in sum_before
            ),
            *(f"coalesce(_local.{n}, _carry.{n}) AS {n}" for n in last_before),
            *(f"coalesce(_carry.{n}, _local.{n}) AS {n}" for n in total),
        )

    def _carries(
        self,
        sum_before: NamedExpressions,
        last_before: NamedExpressions,
        total: NamedExpressions,
    ) -> DataFrame:
        """Compute per-slice carry-over values for groups that span multiple slices."""
        slice_keys = [*self.keys, "_slice"]
        sort_key = f"struct({', '.join(self.order)})"
        partial_aggs = [
            f"sum({expr}) AS {name}" for name, expr in {**sum_before, **total}.items()
        ]
        partial_aggs += [
            f"max_by({expr}, IF(({expr}) IS NOT NULL, {sort_key}, NULL)) AS {name}"
            for name, expr in last_before.items()
        ]
        merge_exprs = (
            {name: name for name in exprs} for exprs in (sum_before, last_before, total)
        )
        is_boundary_group = lit(False)
        for boundary in (get(self.cuts, "_slice"), get(self.cuts, col("_slice") - 1)):
            key_matches = (boundary[key].eqNullSafe(col(key)) for key in self.keys)
            is_boundary_group |= reduce(and_, key_matches, lit(True))
        return (
            self.rows.filter(is_boundary_group)
            .groupBy(*slice_keys)
            .agg(*map(F.expr, partial_aggs))
            .selectExpr(
                f"struct({', '.join(slice_keys)}) AS _piece",
                f"{_window_struct_sql(self.keys, ['_slice'], *merge_exprs)} AS _carry",
                f"count(*) OVER ({build_window_spec(self.keys, ['_slice'])} {UNBOUNDED_FRAME}) AS _pieces",
            )
            .filter("_pieces > 1")
        )


def count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count elements below ``value`` by binary search in an array of up to ``max_length`` items."""
    strides = array(
        *(lit(1 << bit) for bit in reversed(range(max_length.bit_length())))
    )

    def advance(acc: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, acc + stride - 1) < value, acc + stride
        ).otherwise(acc)

    return aggregate(strides, lit(0), advance)


def _sample_range_boundaries(
    measured: MeasuredTable, sort_key: Column, num_slices: int
) -> Column:
    """Return a constant array of range boundaries that split a sample into equal slices."""
    fraction = min(SAMPLES_PER_SLICE * num_slices / measured.rows, 1.0)
    sample = measured.table.select(sort_key.alias("position")).sample(fraction, seed=0)
    quantiles = f"transform(sequence(1, {num_slices - 1}), i -> get(seen, int(i / {num_slices} * size(seen))))"
    sorted_sample = sample.selectExpr("sort_array(collect_list(position)) AS seen")
    # JSON passes all boundaries as one literal in one call. Any rounding only shifts a boundary.
    [bounds_json] = sorted_sample.selectExpr(
        f"to_json(array_compact({quantiles}))"
    ).first()
    return sort_array(from_json(lit(bounds_json), ArrayType(sample.schema[0].dataType)))


def build_window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    """Build a SQL window spec partitioned by ``keys``, if any, and ordered by ``order``."""
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"


def _window_struct_sql(
    keys: Sequence[str],
    order: Sequence[str],
    sum_before: NamedExpressions,
    last_before: NamedExpressions,
    total: NamedExpressions,
) -> str:
    """Build a SQL struct of the requested window aggregates, sharing one partitioning and order."""
    preceding_window = f"OVER ({build_window_spec(keys, order)} {PRECEDING_ROWS_FRAME})"
    unbounded_window = f"OVER ({build_window_spec(keys, order)} {UNBOUNDED_FRAME})"
    fields = [
        *(
            f"sum({expr}) {preceding_window} AS {name}"
            for name, expr in sum_before.items()
        ),
        *(
            f"last({expr}, true) {preceding_window} AS {name}"
            for name, expr in last_before.items()
        ),
        *(f"sum({expr}) {unbounded_window} AS {name}" for name, expr in total.items()),
    ]
    return f"struct({', '.join(fields)})"
