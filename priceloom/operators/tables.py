"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, to_json, xxhash64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate(df: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and aggregate using SQL expression strings, like ``selectExpr``."""
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def with_summary(df: DataFrame, name: str, summary: DataFrame) -> DataFrame:
    """Add the single-row ``summary`` as the struct ``name`` using a scalar subquery, not a join."""
    return df.withColumn(name, summary.selectExpr("struct(*)").scalar())


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Compare two DataFrames by an order-independent checksum, without shuffling their rows."""
    row_json = to_json(
        struct(*left.columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    )
    digest = xxhash64(row_json).cast("decimal(28)")
    signed_digests = left.select(digest.alias("digest")).union(right.select(-digest))
    return not signed_digests.agg(F.sum("digest")).first()[0]


def assign_batch_number(df: DataFrame, order_expr: str, num_batches: int) -> Column:
    """Return a zero-based batch number that splits ``df`` into batches of similar size.

    ``order_expr`` must be a numeric SQL expression that is never null.
    """
    fractions = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches + 1))
    quantiles = df.selectExpr(
        f"percentile_approx({order_expr}, array({fractions}), 100)"
    ).first()[0]
    bounds = (quantiles or [])[:-1]
    return expr(
        " + ".join(["0", *(f"int({order_expr} > {bound})" for bound in bounds)])
    )
