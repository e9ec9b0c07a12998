"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from priceloom.plans.catalogue.storage import read_games
from priceloom.plans.changes.queries import catalog_diff
from priceloom.plans.dashboard.requests import ROUTES
from priceloom.plans.deliveries.ingestion import DeliveryIngestor, read_delivery
from priceloom.plans.deliveries.queries import scan_raw_csv
from priceloom.plans.marts import pricing
from priceloom.plans.marts.builders import ALL_MARTS, MartSettings
from priceloom.session import session_settings
from priceloom.sources import tables
from priceloom.sources.tables import overwrite_table
from tests.helpers import get_physical_plan


@pytest.fixture(scope="module")
def stored(spark, small_data, tmp_path_factory):
    table_path = tmp_path_factory.mktemp("plans") / "games"
    return overwrite_table(read_games(spark, small_data), str(table_path))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_mart_from_raw_data_prunes_columns_and_parses_once(spark, small_data):
    plan = get_physical_plan(pricing.by_month(read_games(spark, small_data)))
    assert (
        "struct<row_id:bigint,game_name:string,release_date:string,price:string>"
        in plan
    )
    assert plan.count("Free to Play") == plan.count("d/M/yyyy") == 1


def test_cleaning_deduplicates_map_side_and_shuffles_once(spark, small_data):
    plan = get_physical_plan(read_games(spark, small_data))
    assert "row_number(), 1, Partial" in plan
    assert count_shuffles(plan) == 1


def test_catalog_diff_reuses_partitioning_from_cleaning(spark, small_data):
    assert count_shuffles(get_physical_plan(catalog_diff(spark, small_data))) == 2


def test_mart_filters_are_pushed_down_to_table_scan(stored):
    assert "GreaterThan(Price,0.0)" in get_physical_plan(pricing.by_season(stored))


def test_marts_and_requests_avoid_joins_python_udfs_and_object_hash_aggregates(stored):
    mart_dfs = [mart.build(stored, MartSettings()) for mart in ALL_MARTS]
    for df in mart_dfs + [handler(stored) for handler in ROUTES.values()]:
        assert not re.search("Join|Python|ObjectHashAggregate", get_physical_plan(df))


def test_requests_with_limit_avoid_global_sort(stored):
    for route in ("games", "price-vs-ratio"):
        plan = get_physical_plan(ROUTES[route](stored))
        assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


def test_csv_is_split_into_records_only_once(spark, small_data):
    assert (
        get_physical_plan(scan_raw_csv(spark, small_data)).count(
            "regexp_extract_all(csv_text"
        )
        == 1
    )


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, small_data):
    # The JVM does not JIT-compile methods over 8,000 bytes, which would make cleaning far slower.
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ingested_df = DeliveryIngestor(read_delivery(spark, small_data)).games()
        for games_df in (read_games(spark, small_data), ingested_df):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_physical_plan(games_df, "codegen")
            )
            assert 0 < max(map(int, method_sizes)) < 8000


def test_small_table_of_identical_rows_is_repartitioned_evenly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_SPREAD_BYTES", 0)
    path = str(tmp_path / "copies")
    spark.range(4000, numPartitions=1).selectExpr("7 AS update_id").write.parquet(path)
    duplicates_df = tables.read_for_parsing(spark, path, "update_id int")
    assert duplicates_df.columns == ["update_id"]
    partition_sizes = [
        row["count"]
        for row in duplicates_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1200
