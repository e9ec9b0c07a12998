"""Test exact shard sizes and shuffle uniformity."""

import re
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from priceloom.llm import sharding
from priceloom.llm.queries import document_shards
from priceloom.llm.sharding import (
    communication_matrix,
    hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows


def test_matrices_have_exact_marginals_and_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    matrices = [communication_matrix([3, 0, 5, 2], [4, 3, 3], rng) for _ in range(4000)]
    assert all(m.sum(axis=1).tolist() == [3, 0, 5, 2] for m in matrices)
    assert all(m.sum(axis=0).tolist() == [4, 3, 3] for m in matrices)
    empirical_pmf = np.bincount([matrix[2, 1] for matrix in matrices]) / len(matrices)
    exact_pmf = [comb(3, k) * comb(7, 5 - k) / comb(10, 5) for k in range(4)]
    assert empirical_pmf == pytest.approx(exact_pmf, abs=0.025)


def test_hypergeometric_mean_and_variance_for_large_populations():
    rng = np.random.default_rng(0)
    draws = np.array(
        [hypergeometric(10**10, 3 * 10**10, 40_000, rng) for _ in range(2000)]
    )
    assert draws.mean() == pytest.approx(10_000, abs=8)
    assert draws.var() == pytest.approx(7500, rel=0.12)
    assert (
        hypergeometric(10**10, 0, 7, rng) == 7
        and hypergeometric(0, 10**10, 7, rng) == 0
    )


def test_shuffle_is_balanced_random_and_reproducible(spark, as_if_large, tmp_path):
    docs = spark.range(7003).toDF("doc_id")
    sharded_df = shuffle_into_shards(docs, 7)
    assignments = sorted(collect_rows(sharded_df), key=lambda row: row[1:])
    slots = [(shard, slot) for shard in range(7) for slot in range(1000 + (shard < 3))]
    assert [row[1:] for row in assignments] == slots and len(
        {row[0] for row in assignments}
    ) == 7003
    assert np.abs(np.corrcoef(np.array(assignments).T)[0, 1:]).max() < 0.04
    assert (
        len(set(assignments) & set(collect_rows(shuffle_into_shards(docs, 7, seed=1))))
        < 10
    )

    write_shards(shuffle_into_shards(docs.repartition(3), 7), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [row[0] for row in assignments]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_assigns_each_row_once_and_preserves_columns(spark, rows):
    docs = documents(spark, rows)
    assignments = collect_rows(shuffle_into_shards(docs, 16))
    assert sorted(row[-2:] for row in assignments) == [
        (shard, 0) for shard in range(len(rows))
    ]
    assert Counter(row[:-2] for row in assignments) == Counter(
        collect_rows(docs.drop("shard", "slot"))
    )


def test_skewed_key_does_not_create_oversized_blocks(spark, monkeypatch):
    block_sizes = []

    def communication_matrix_spy(sizes, *args):
        block_sizes.extend(sizes)
        return communication_matrix(sizes, *args)

    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 50)
    monkeypatch.setattr(sharding, "communication_matrix", communication_matrix_spy)
    sharded_df = shuffle_into_shards(
        spark.range(3000).selectExpr("id", "least(id, 2000) doc_id"), 3
    )
    assignments = sorted(sharded_df.collect())
    assert (
        max(block_sizes) < 50
        and len({row[2:] for row in assignments}) == len(assignments) == 3000
    )

    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(sharded_df.collect()) == assignments


def test_query_plan_avoids_python_and_single_partition_stages(spark, small_data):
    shards = document_shards(spark, small_data)
    assert not re.search("Python|Arrow|RDD|SinglePartition", get_physical_plan(shards))
    assert set(Counter(row.shard for row in shards.collect()).values()) == {12, 13}
