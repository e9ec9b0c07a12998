"""Shuffle rows uniformly into exactly sized shards without a global sort.

Implements the communication-matrix method from Gustedt, "Efficient Sampling of Random Permutations"
(2008). The number of rows each block sends to each shard is sampled first, from the multivariate
hypergeometric distribution that a uniform permutation would produce. Rows are then permuted within
blocks, assigned to shards according to these counts, and permuted again within shards. Only the
count matrix is sampled outside Spark; rows are processed entirely by built-in functions.
"""

import json
from math import ceil, sqrt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from priceloom.operators.running import count_below
from priceloom.sources.locations import Location
from priceloom.sources.publishing import StagedOutput
from priceloom.sources.workspace import materialize_as_table

ROWS_PER_BLOCK = 250_000
MIN_BLOCKS = 1024
# Caps the number of matrix cells and of sub-partitions across all shards. Both are broadcast.
MAX_CELLS = 1 << 20


def shuffle_into_shards(
    rows: DataFrame, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one row, with the larger shards first. All randomness comes from
    ``seed`` and hashes of ``key``, so the result is stable across task retries and partitionings.

    Null and duplicate keys are handled like any other; rows with the same key are interchangeable.
    If key skew would overload a block, the rows are first materialized with a surrogate key, which
    is used instead. With fewer rows than shards, the last shards are empty.
    Existing ``shard`` and ``slot`` columns are replaced; all other columns are preserved.
    """
    if not 0 < num_shards <= MAX_CELLS:
        raise ValueError(
            f"The number of shards must be from 1 to {MAX_CELLS}, not {num_shards}"
        )
    num_rows = rows.count()
    target_blocks = max(
        ceil(num_rows / ROWS_PER_BLOCK), min(MIN_BLOCKS, ceil(num_rows / num_shards)), 1
    )
    num_blocks = min(target_blocks, MAX_CELLS // num_shards)
    partitions_per_shard = ceil(min(target_blocks, MAX_CELLS) / num_shards)

    payload_cols = [
        f"`{name.replace('`', '``')}`" for name in rows.drop("shard", "slot").columns
    ]
    keyed_df = rows.select(
        struct(*payload_cols).alias("payload"), col(key).alias("key")
    )
    blocks_df, block_sizes = _assign_random_blocks(keyed_df, num_blocks, seed)
    if max(block_sizes) > 2 * max(num_rows / num_blocks, ROWS_PER_BLOCK):
        rekeyed_df = materialize_as_table(
            keyed_df.withColumn("key", monotonically_increasing_id())
        )
        blocks_df, block_sizes = _assign_random_blocks(rekeyed_df, num_blocks, seed)
    shard_sizes = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]
    matrix = communication_matrix(
        block_sizes, shard_sizes, np.random.default_rng(seed % 2**64)
    )

    sharded_df = (
        blocks_df.selectExpr(
            "*", "row_number() OVER (PARTITION BY block ORDER BY draw) AS rank"
        )
        .join(broadcast(_build_shard_boundaries(rows.sparkSession, matrix)), "block")
        .select(
            "payload",
            count_below(col("cuts"), col("rank"), num_shards).alias("shard"),
            xxhash64(lit("slot"), lit(seed), "block", "rank").alias("redraw"),
            "block",
            "rank",
        )
        .withColumn("piece", pmod("redraw", lit(partitions_per_shard)))
    )
    # A shard is too large for one task, so permute random sub-partitions and concatenate them.
    offsets_df = (
        sharded_df.groupBy("shard", "piece")
        .count()
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY shard ORDER BY piece) - count AS offset"
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY shard, piece ORDER BY redraw, block, rank) AS place"
    ranked_df = sharded_df.selectExpr("*", rank_expr).join(
        broadcast(offsets_df), ["shard", "piece"]
    )
    return ranked_df.selectExpr("payload.*", "shard", "offset + place - 1 AS slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one Parquet directory per shard. Reading its files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    target = Location(sharded_df.sparkSession, path)
    with StagedOutput(target, sorted_df.write.partitionBy("shard").parquet) as staged:
        staged.publish()


def communication_matrix(
    block_sizes: list[int], shard_sizes: list[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample the block-by-shard row counts of a uniform permutation, given both marginal totals."""
    matrix = np.zeros((len(block_sizes), len(shard_sizes)), np.int64)
    capacities = list(shard_sizes)
    for block, remaining_rows in enumerate(block_sizes):
        remaining_capacity = sum(capacities)
        for shard, capacity in enumerate(capacities):
            remaining_capacity -= capacity
            matrix[block, shard] = assigned = hypergeometric(
                capacity, remaining_capacity, remaining_rows, rng
            )
            capacities[shard] -= assigned
            remaining_rows -= assigned
    return matrix


def hypergeometric(
    successes: int, failures: int, draws: int, rng: np.random.Generator
) -> int:
    """Sample the success count in ``draws`` draws without replacement, for any population size."""
    if max(successes, failures) < 10**9:
        return int(rng.hypergeometric(successes, failures, draws))
    # NumPy requires counts below 1e9, so use inverse CDF sampling. Truncated tails are below 1e-30.
    mean = draws * successes / (successes + failures)
    half_width = 12 * sqrt(mean) + 50
    lower_bound = max(0, draws - failures, int(mean - half_width))
    k = np.arange(
        lower_bound, min(draws, successes, int(mean + half_width)), dtype=np.float64
    )
    pmf_ratios = (successes - k) * (draws - k) / ((k + 1) * (failures - draws + k + 1))
    log_weights = np.cumulative_sum(np.log(pmf_ratios), include_initial=True)
    cumulative = np.exp(log_weights - log_weights.max()).cumsum()
    return lower_bound + int(cumulative.searchsorted(rng.random() * cumulative[-1]))


def _assign_random_blocks(
    keyed_df: DataFrame, num_blocks: int, seed: int
) -> tuple[DataFrame, list[int]]:
    """Return the rows with a random ``block`` and sort key ``draw``, plus each block's size."""
    blocks_df = keyed_df.select(
        "payload",
        pmod(xxhash64(lit("block"), lit(seed), "key"), lit(num_blocks)).alias("block"),
        struct(xxhash64(lit("rank"), lit(seed), "key"), "key").alias("draw"),
    )
    block_sizes = dict(blocks_df.groupBy("block").count().collect())
    return blocks_df, [block_sizes.get(block, 0) for block in range(num_blocks)]


def _build_shard_boundaries(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Return one row per ``block``, where ``cuts`` holds the last rank assigned to each shard."""
    boundaries = from_json(
        lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<long>>"
    )
    return spark.range(1).select(posexplode(boundaries).alias("block", "cuts"))
