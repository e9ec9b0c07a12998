"""Grouped counts, means and exact medians that never collect a group's values in memory.

Spark's built-in exact ``median`` merges all of a group's distinct values into one in-memory buffer.
These operators compute value counts first and derive the median from cumulative counts instead.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct

from priceloom.functions.numbers import round_scaled
from priceloom.operators.running import (
    UNBOUNDED_FRAME,
    OrderedGroups,
    build_window_spec,
)

# Additional columns to aggregate in the same pass, each mapped to "sum", "min" or "max".
ExtraAggregates = Mapping[str, str]


class Measure(NamedTuple):
    """A column to aggregate, with its output name and number of decimal places."""

    name: str
    column: str
    places: int


def compute_rounded_stats(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    extras: ExtraAggregates | None = None,
    weight: str = "1",
) -> DataFrame:
    """Compute ``games_count``, ``extras`` and rounded statistics of every measure per group.

    The statistics are ``avg_<name>``, ``median_<name>``, ``min_<name>`` and ``max_<name>``; they
    ignore nulls. Each row is weighted by ``weight``.

    Values are binned by their rounded value, so the number of bins per group is bounded by the
    output precision (1,001 for a ratio to three places), regardless of row count. The median is
    still exact. If the two middle values share a bin, their mean rounds to that bin's value.
    Otherwise, they are the maximum of one bin and the minimum of the next.
    """
    extras = extras or {}
    measure_structs = [
        struct(
            F.expr(f"{index} AS _measure"),
            F.expr(f"double({measure.column}) AS _value"),
            round_scaled(measure.column, measure.places).alias("_cell"),
        )
        for index, measure in enumerate(measures)
    ]
    bins = (
        df.select("*", inline(array(*measure_structs)))
        .groupBy(*keys, "_measure", "_cell")
        .agg(
            F.expr(f"sum({weight}) AS _rows"),
            F.expr(f"sum({weight}) FILTER (WHERE _value IS NOT NULL) AS _values"),
            F.expr(f"sum(_value * {weight}) AS _sum"),
            F.expr("min(_value) AS _min"),
            F.expr("max(_value) AS _max"),
            *_build_extra_aggs(extras),
        )
    )
    window_spec = build_window_spec([*keys, "_measure"], ["_cell"])
    # Partitioning by the keys alone lets the window and the final aggregation share one shuffle.
    cumulative = bins.repartition(*keys).selectExpr(
        "*",
        f"sum(_values) OVER ({window_spec}) AS _through",
        f"sum(_values) OVER ({window_spec} {UNBOUNDED_FRAME}) AS _total",
    )
    return cumulative.groupBy(*keys).agg(
        F.expr("sum(_rows) FILTER (WHERE _measure = 0) AS games_count"),
        *(
            column
            for index, measure in enumerate(measures)
            for column in _build_measure_aggs(index, measure)
        ),
        *_build_extra_aggs(extras, "FILTER (WHERE _measure = 0)"),
    )


def _build_measure_aggs(index: int, measure: Measure) -> list[Column]:
    """Build the expressions that aggregate a group's bins into one measure's rounded statistics."""
    is_measure = f"_measure = {index}"
    median_low = f"min(_max) FILTER (WHERE {is_measure} AND 2 * _through >= _total)"
    median_high = f"min(_min) FILTER (WHERE {is_measure} AND 2 * _through > _total)"
    stat_exprs = {
        "avg": f"sum(_sum) FILTER (WHERE {is_measure}) / sum(_values) FILTER (WHERE {is_measure})",
        "median": f"({median_low} + {median_high}) / 2",
        "min": f"min(_min) FILTER (WHERE {is_measure})",
        "max": f"max(_max) FILTER (WHERE {is_measure})",
    }
    return [
        round_scaled(expr, measure.places).alias(f"{stat}_{measure.name}")
        for stat, expr in stat_exprs.items()
    ]


def _build_extra_aggs(
    extras: ExtraAggregates | None, filter_clause: str = ""
) -> list[Column]:
    return [
        F.expr(f"{func}({name}) {filter_clause} AS {name}")
        for name, func in (extras or {}).items()
    ]


def compute_distribution(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    extras: ExtraAggregates | None = None,
    weight: str = "1",
) -> DataFrame:
    """Compute the frequency distribution of ``column``, with one row per group and distinct value.

    ``ties`` counts the rows with that value, ``below`` those with a lower value and ``size`` all
    non-null rows in the group. Nulls get their own row and are counted in ``ties`` only.
    """
    counts = df.groupBy(*keys, column).agg(
        F.expr(f"sum({weight}) AS ties"), *_build_extra_aggs(extras)
    )
    non_null_count = f"IF({column} IS NOT NULL, ties, 0)"
    ordered = OrderedGroups.of(counts, keys, [column])
    return ordered.running(
        sum_before={"below": non_null_count}, total={"size": non_null_count}
    ).drop("_slice")


def quantile(column: str, fraction: float) -> Column:
    """Aggregate :func:`compute_distribution` rows into an exact, linearly interpolated quantile."""
    position = f"(size - 1) * double({fraction})"
    lower = f"max({column}) FILTER (WHERE below <= floor({position}))"
    upper = f"max({column}) FILTER (WHERE below <= ceil({position}))"
    upper_weight = f"max({position} - floor({position}))"
    return F.expr(f"{lower} * (1 - {upper_weight}) + {upper} * {upper_weight}")


def compute_exact_stats(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    column: str,
    extras: ExtraAggregates | None = None,
    weight: str = "1",
) -> DataFrame:
    """Compute ``games_count``, ``avg_<name>``, ``median_<name>`` and ``extras`` per group.

    The mean and median are unrounded and ignore nulls in ``column``. Each row is weighted by
    ``weight``.
    """
    return (
        compute_distribution(df, keys, column, extras, weight)
        .groupBy(*keys)
        .agg(
            F.expr("sum(ties) AS games_count"),
            F.expr(
                f"try_divide(sum(double({column}) * ties), max(size)) AS avg_{name}"
            ),
            quantile(column, 0.5).alias(f"median_{name}"),
            *_build_extra_aggs(extras),
        )
    )
