"""Test that sketches and samples stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from priceloom.plans.catalogue.storage import read_games
from priceloom.plans.market import estimates, queries
from tests.helpers import run_sql_definition, collect_rows


def is_rated(game):
    return game["Price"] is not None and game["Price"] >= 0 and game["well_reviewed"]


def test_quantile_rank_error_is_within_half_a_percent(spark, any_data):
    games_by_genre = defaultdict(list)
    for game in filter(is_rated, run_sql_definition("genre_occurrences", any_data)):
        games_by_genre[game["Genre"]].append(game)
    actual = queries.approx_genre_quantiles(spark, any_data).collect()
    assert len(actual) == 3 * len(games_by_genre)
    for row in actual:
        values = np.array(
            [game[row.measure_name] for game in games_by_genre[row.Genre]]
        )
        assert row.games_count == len(values)
        assert values.min() <= row.p25 <= row.p50 <= row.p75 <= row.p95 <= values.max()
        for name, fraction in estimates.QUANTILES.items():
            assert (values < row[name]).sum() <= (fraction + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (fraction - 0.005) * len(values) - 1


def test_distinct_publisher_counts_on_edge_cases(spark, awkward_data):
    publishers_by_group = defaultdict(list)
    for game in run_sql_definition("game_genres", awkward_data):
        if game["ReleaseYear"] and game["Publisher"] != "Unknown":
            publishers_by_group[game["Genre"], game["ReleaseYear"]].append(
                game["Publisher"]
            )
    actual = sorted(
        collect_rows(queries.approx_distinct_publishers(spark, awkward_data))
    )
    assert [row[:2] for row in actual] == sorted(publishers_by_group)
    seen_publishers = defaultdict(set)
    for genre, year, games_count, distinct_count, cumulative_count in actual:
        seen_publishers[genre].update(publishers_by_group[genre, year])
        assert games_count == len(publishers_by_group[genre, year])
        assert distinct_count == pytest.approx(
            len(set(publishers_by_group[genre, year])), rel=0.05, abs=2
        )
        assert cumulative_count == pytest.approx(
            len(seen_publishers[genre]), rel=0.05, abs=2
        )


def test_distinct_publisher_counts_beyond_sketch_exact_range(spark):
    games = spark.range(150_000).selectExpr(
        "'Puzzle' AS Genres",
        "int(2000 + id div 50000) AS ReleaseYear",
        "string(id % 80000) AS Publisher",
    )
    actual = sorted(collect_rows(estimates.estimate_distinct_publishers(games)))
    assert [row[3] for row in actual] == pytest.approx([50_000] * 3, rel=0.05)
    assert [row[4] for row in actual] == pytest.approx(
        [50_000, 80_000, 80_000], rel=0.05
    )


def test_frequent_publishers_on_edge_cases(spark, awkward_data):
    rows = run_sql_definition("typed_rows", awkward_data, "games_raw")
    counts = Counter(row["Publisher"] for row in rows)
    expected = {
        (publisher, n, counts.total()) for publisher, n in counts.items() if n > 1
    }
    assert (
        set(collect_rows(queries.approx_top_publishers(spark, awkward_data)))
        == expected
    )


def test_frequent_publishers_when_cardinality_exceeds_sketch_capacity(spark):
    total_rows = 300_000
    publisher_expr = """CASE WHEN id % 500 = 0 THEN 'Just In' WHEN id % 1500 = 1 THEN 'Just Out'
                    WHEN id % 10 = 2 THEN NULL ELSE string(id) END"""
    actual_df = estimates.find_frequent_publishers(
        spark.range(total_rows).selectExpr(f"{publisher_expr} AS publisher")
    )
    estimated_counts = dict(collect_rows(actual_df.drop("total_rows")))
    assert estimated_counts == pytest.approx(
        {"Unknown": 30_000, "Just In": 600}, abs=0.0005 * total_rows
    )


def test_stratified_sample_is_representative_and_independent_of_partitioning(
    spark, any_data
):
    rated_games = {
        game["Name"]: game
        for game in filter(is_rated, run_sql_definition("games", any_data))
    }
    sample = queries.sample_price_review_scatter(spark, any_data).collect()
    assert sum(row.weight for row in sample) == pytest.approx(len(rated_games))
    for band in {game["PriceBand"] for game in rated_games.values()}:
        band_population = [
            game for game in rated_games.values() if game["PriceBand"] == band
        ]
        band_sample = [rated_games[row.Name] for row in sample if row.PriceBand == band]
        assert len(band_sample) == min(500, len(band_population))
        for measure in ("ReviewRatio", "row_id"):
            population_values = np.sort([game[measure] for game in band_population])
            sample_values = np.sort([game[measure] for game in band_sample])
            ecdfs = [
                values.searchsorted(population_values, "right") / len(values)
                for values in (population_values, sample_values)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.11
    repartitioned_sample = estimates.sample_scatter_points(
        read_games(spark, any_data).repartition(7, "Price")
    )
    assert sorted(repartitioned_sample.collect()) == sorted(sample)
