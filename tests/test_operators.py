"""Test distributed operators against brute-force results on skewed data with one hot key."""

import re
from collections import defaultdict
from itertools import combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from priceloom.operators.components import connected_components
from priceloom.operators.joins import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_TASK_SETTING,
    join_lookup,
    salted_join,
)
from priceloom.operators.ranking import RowLimit, top_n_rows, top_n_per_group
from priceloom.operators.regression import fit_ridge
from priceloom.operators.running import OrderedGroups
from priceloom.operators.runs import aggregate_runs
from priceloom.operators.similarity import find_similar_pairs
from priceloom.operators.statistics import (
    Measure,
    compute_distribution,
    quantile,
    compute_rounded_stats,
)
from priceloom.operators.tables import assign_batch_number
from priceloom.session import session_settings
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
)


def make_skewed_rows(num_rows, value_fn):
    """Generate (key, position, value) rows. Most have key 0, and the other keys include null."""
    rng = Random(3)
    keys = [0] * 40 + [None, *range(1, 30)]
    return [(rng.choice(keys), position, value_fn(rng)) for position in range(num_rows)]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, position, value in rows:
        groups[key].append((position, value))
    return groups.items()


def test_running_aggregates_carry_across_slices(spark, as_if_large):
    rows = make_skewed_rows(400, lambda rng: rng.choice([None] * 60 + [1, 5, -2]))
    df = make_df(spark, "key int, position int, value int", rows)
    ordered_groups = OrderedGroups.of(df, ["key"], ["position"])
    assert ordered_groups.rows.filter("key = 0").select("_slice").distinct().count() > 1

    expected = []
    for key, group_rows in group_by_key(rows):
        values = [value for _, value in group_rows if value is not None]
        for index, (position, _) in enumerate(group_rows):
            preceding = [value for _, value in group_rows[:index] if value is not None]
            latest = preceding[-1] if preceding else None
            expected.append(
                (key, position, sum(preceding), latest, sum(values) if values else None)
            )
    result_df = ordered_groups.running(
        {"so_far": "value"}, {"latest": "value"}, {"whole": "value"}
    )
    assert_same_rows(
        result_df.select("key", "position", "so_far", "latest", "whole"), expected
    )


@pytest.mark.parametrize(
    "states", [[None, 1, 2], [1]], ids=["short runs", "one long run"]
)
def test_runs_are_merged_across_slices(spark, as_if_large, states):
    rows = make_skewed_rows(300, lambda rng: rng.choice(states))
    expected = []
    for key, group_rows in group_by_key(rows):
        runs = [
            (state, list(run)) for state, run in groupby(group_rows, lambda row: row[1])
        ]
        ends = [run[0][0] for _, run in runs[1:]] + [None]
        non_null_runs = [
            (run, end) for (state, run), end in zip(runs, ends) if state is not None
        ]
        expected += [
            (key, n, run[0][0], end, len(run))
            for n, (run, end) in enumerate(non_null_runs, 1)
        ]
    df = make_df(spark, "key int, position int, state int", rows)
    ordered_groups = OrderedGroups.of(df, ["key"], ["position"])
    assert_same_rows(
        aggregate_runs(ordered_groups, "state", "position", length="count(*)"), expected
    )


def test_quantiles_are_exact(spark, as_if_large):
    rows = make_skewed_rows(500, lambda rng: rng.choice([None, 9.99, rng.gauss(0, 50)]))
    probabilities = (0, 0.25, 0.5, 0.9, 1)
    expected = []
    for key, group_rows in group_by_key(rows):
        values = [value for _, value in group_rows if value is not None]
        expected.append(
            (
                key,
                *(
                    np.quantile(values, probabilities).tolist()
                    if values
                    else [None] * 5
                ),
            )
        )
    distribution_df = compute_distribution(
        make_df(spark, "key int, position int, x double", rows), ["key"], "x"
    )
    result_df = distribution_df.groupBy("key").agg(
        *(quantile("x", p) for p in probabilities)
    )
    assert_same_rows(result_df, expected)


def test_rounded_medians_match_numpy(spark):
    rng = Random(5)
    groups = {
        key: [
            rng.randrange(-20, 40) / rng.choice([200, 400, 7])
            for _ in range(1 + key % 8)
        ]
        for key in range(1500)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    stats_df = compute_rounded_stats(
        make_df(spark, "key int, x double", rows), ["key"], [Measure("x", "x", 2)]
    )
    expected = {
        key: float(np.round(np.median(values), 2)) for key, values in groups.items()
    }
    assert dict(collect_rows(stats_df.select("key", "median_x"))) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, as_if_large, how
):
    df = make_df(
        spark, "key int, position int, value int", make_skewed_rows(400, lambda _: None)
    )
    lookup_df = make_df(
        spark, "key int, label string", [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    )
    joined_df = salted_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, collect_rows(df.join(lookup_df, "key", how)))
    key_partitions = collect_rows(joined_df.select("key", spark_partition_id()))
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1


def test_lookup_is_broadcast_only_below_threshold(spark):
    df = make_df(spark, "key int", [(1,)])
    lookup_df = make_df(spark, "key int, label string", [(1, "x" * 1000)])
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "2000"}):
        assert "_salt" not in get_physical_plan(join_lookup(df, lookup_df, ["key"]))
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert "_salt" in get_physical_plan(join_lookup(df, lookup_df, ["key"]))


def test_connected_components_handles_chains_stars_self_loops_and_duplicate_edges(
    spark,
):
    rng = Random(7)
    chain = rng.sample(range(-20, 20), 40)
    star = list(range(100, 160))
    degenerate_edges = [(7_000, 7_000), (300, 2**62), (300, 2**62), (2**62, 300)]
    edges = [*zip(chain, chain[1:]), *((130, node) for node in star), *degenerate_edges]
    expected = [
        (node, min(nodes)) for nodes in (chain, star, [300, 2**62]) for node in nodes
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        result_df = connected_components(
            make_df(spark, "a bigint, b bigint", edges), edges_per_chunk=8
        )
    assert_same_rows(
        result_df, [(node, root) for node, root in expected if node != root]
    )
    # Size estimates must not compound across iterations, or long chains stall query planning.
    assert not re.search(r"sizeInBytes=[\d.]+E", get_physical_plan(result_df, "cost"))


def test_similarity_join_preserves_recall_with_oversized_buckets(spark):
    names = [f"The Chronicles of Fir, Part {number}" for number in range(150)]
    names += [
        "ÉLAN VITAL",
        "élan vital",
        "\N{GRINNING FACE}" * 2 + " Run Home",
        "😀😀 Run Home!",
    ]
    trigrams = {
        name: {name.lower()[i : i + 3] for i in range(len(name) - 2)} for name in names
    }
    similarities = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(sorted(names), 2)
    }
    expected_pairs = {
        (*pair, "Fir", score) for pair, score in similarities.items() if score >= 0.8
    }
    rows = [("Fir", name) for name in names] + [("Other", "Élan Vital")]
    df = make_df(spark, "publisher string, name string", rows)

    actual_pairs = collect_rows(
        find_similar_pairs(df, "publisher", "name", 0.8, crowded=4, tile_size=16)
    )
    assert len(actual_pairs) == len(set(actual_pairs)) >= 0.99 * len(expected_pairs)
    assert set(actual_pairs) <= expected_pairs
    assert {pair for pair in expected_pairs if not pair[0].startswith("The")} <= set(
        actual_pairs
    )


def test_single_task_groups_are_not_shuffled_per_lsh_band(spark):
    titles_df = spark.range(2000).selectExpr(
        "string(id % 20) AS publisher", "md5(string(id)) AS name"
    )
    near_duplicates_df = titles_df.filter("publisher = '7'").selectExpr(
        "publisher", "name || '!'"
    )
    df = titles_df.union(near_duplicates_df)
    actual_pairs = []

    def collect_pairs():
        return collect_rows(find_similar_pairs(df, "publisher", "name", 0.8))

    assert (
        count_shuffled_rows(spark, lambda: actual_pairs.extend(collect_pairs()))
        < 2 * 2100
    )
    assert len(actual_pairs) == 100 and all(b == f"{a}!" for a, b, *_ in actual_pairs)
    with session_settings(spark, {**LARGE_DATA_SETTINGS, ROWS_PER_TASK_SETTING: "300"}):
        assert sorted(collect_pairs()) == sorted(actual_pairs)


@pytest.mark.parametrize("max_direct_terms", [100, 1], ids=["direct", "iterative"])
def test_ridge_with_group_effects_matches_dense_solution(spark, max_direct_terms):
    rng = Random(9)
    groups = [rng.choice([0, 0, 0, 1, 2, 3, 4]) for _ in range(80)]
    rows = [(group, rng.random(), rng.gauss(group, 1)) for group in groups]
    features = np.array([[1, x, x > 0.5, *np.eye(5)[group]] for group, x, _ in rows])
    targets = np.array([target for _, _, target in rows])
    coefficients = np.linalg.solve(
        features.T @ features + np.diag([0] + [1] * 7), features.T @ targets
    )

    df = make_df(spark, "studio int, x double, target double", rows).selectExpr(
        "*", "IF(x > 0.5, map('high', 1D, 'x', x), map('x', x)) AS terms"
    )
    result_df = fit_ridge(df, "studio", max_direct_terms=max_direct_terms)
    expected = zip(
        ["intercept", "x", "high"],
        (features != 0).sum(axis=0).tolist(),
        coefficients.tolist(),
    )
    assert_same_rows(result_df, list(expected))


def test_batches_contain_each_row_exactly_once_in_order(spark):
    values = [5] * 30 + list(range(70))
    df = make_df(spark, "value int", [(value,) for value in values])
    batched_rows = collect_rows(
        df.withColumn("batch", assign_batch_number(df, "value", 3))
    )
    batches = [
        sorted(value for value, batch in batched_rows if batch == n) for n in range(3)
    ]
    assert all(batches)
    assert sum(batches, []) == sorted(values)


@pytest.mark.parametrize("limit", [1, 40, 280, 500])
def test_top_n_rows_with_extra_pass_matches_full_sort(spark, limit):
    rows = [(position % 3, position) for position in Random(1).sample(range(1000), 300)]
    df = make_df(spark, "file int, position int", rows)
    top_df = top_n_rows(df, ["file", "position"], limit, max_gathered=0)
    assert collect_rows(top_df) == sorted(rows)[:limit]


def test_top_n_rows_prefilters_input_with_many_file_splits(spark, tmp_path):
    spark.range(400, numPartitions=40).write.parquet(str(tmp_path / "rows"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        top_df = top_n_rows(
            spark.read.parquet(str(tmp_path / "rows")), ["id"], 10, max_gathered=100
        )
        assert "Subquery" in get_physical_plan(top_df)
        assert collect_rows(top_df) == [(number,) for number in range(10)]


def test_top_n_per_group_supports_large_n(spark):
    df = spark.range(5000).selectExpr("id", "int(id % 50 = 0) AS key")
    actual = collect_rows(top_n_per_group(df, ["key"], [desc("id")], 2000, "place"))
    ranked_ids = [
        [n for n in range(4999, -1, -1) if (n % 50 == 0) == key] for key in (0, 1)
    ]
    expected = [
        (n, key, rank)
        for key in (0, 1)
        for rank, n in enumerate(ranked_ids[key][:2000], 1)
    ]
    assert sorted(actual) == sorted(expected)


def test_row_limit_clamps_scalars_and_columns_consistently(spark):
    limit = RowLimit(default=25, lowest=5, highest=100)
    requested_limits = [None, -1, 0, 7, 10**6]
    df = make_df(spark, "wish int", [(value,) for value in requested_limits])
    column_results = [
        row[0] for row in df.select(limit.clamp_column(col("wish"))).collect()
    ]
    assert (
        [limit.clamp(value) for value in requested_limits]
        == column_results
        == [25, 5, 5, 7, 100]
    )
