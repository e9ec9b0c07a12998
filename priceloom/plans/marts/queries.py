"""Queries that publish marts from a data directory and read back the published output."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from priceloom.errors import NoGamesError
from priceloom.operators.joins import join_metrics
from priceloom.operators.tables import aggregate, union_all
from priceloom.plans.catalogue.storage import CLEAN_TABLE, build_clean_table, read_games
from priceloom.plans.deliveries.ingestion import ReadOptions, ingest, read_delivery
from priceloom.plans.marts import builders, pricing
from priceloom.plans.marts.builders import (
    BUILDERS,
    FIXED_SIZE_MARTS,
    Mart,
    MartSettings,
    build_marts,
    read_dashboard_rows,
    describe,
    union_pricing_marts,
    publish_dashboard,
    publish_marts,
)
from priceloom.plans.marts.reconciliation import reconcile
from priceloom.plans.marts.refresh import Refresh
from priceloom.sources.locations import Location
from priceloom.sources.publishing import hold
from priceloom.sources.tables import input_path, read_export
from priceloom.sources.workspace import materialize_as_table, new_work_folder

logger = logging.getLogger(__name__)


def _publish_and_read_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    [output] = publish_marts(
        read_games(spark, data_dir), new_work_folder(spark, "marts"), [mart]
    )
    return output.read()


def _store_clean_table(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Write the clean table to a new work directory and return ``(table_path, work_dir)``."""
    work_dir = new_work_folder(spark, "marts")
    table_path = f"{work_dir}/{CLEAN_TABLE}"
    build_clean_table(spark, input_path(data_dir, "games_raw"), table_path)
    return table_path, work_dir


def mart_pricing_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics for paid games by release season."""
    return _publish_and_read_mart(spark, data_dir, builders.PRICING_BY_SEASON)


def mart_pricing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics for paid games by calendar month of release."""
    return _publish_and_read_mart(spark, data_dir, builders.PRICING_BY_MONTH)


def mart_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and review ratio of each game with at least ten reviews."""
    return _publish_and_read_mart(spark, data_dir, builders.REVIEW_FEATURES)


def mart_genre_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review ratio, price and review volume statistics by genre."""
    return _publish_and_read_mart(spark, data_dir, builders.GENRE_REVIEWS)


def mart_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game with a valid price, along with its price band."""
    return _publish_and_read_mart(spark, data_dir, builders.MARKET_SEGMENTS)


def mart_free_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the free/paid split of games with a valid price."""
    return _publish_and_read_mart(spark, data_dir, builders.FREE_VS_PAID)


def mart_genre_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return free, paid and premium shares and paid prices for genres with at least 50 games."""
    return _publish_and_read_mart(spark, data_dir, builders.GENRE_SEGMENTS)


def build_pricing_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pricing marts with and without free games, and union the results."""
    table_path, work_dir = _store_clean_table(spark, data_dir)

    def build(paid_only: bool, marts_dir: str) -> DataFrame:
        settings = MartSettings(paid_only=paid_only)
        published = build_marts(
            spark, table_path, marts_dir, BUILDERS["pricing"], settings
        )
        return union_pricing_marts(published).select(
            lit(paid_only).alias("paid_only"), "*"
        )

    return build(True, f"{work_dir}/paid_games").unionByName(
        build(False, f"{work_dir}/all_games")
    )


def build_review_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two review marts and return a summary of each."""
    table_path, work_dir = _store_clean_table(spark, data_dir)
    return describe(build_marts(spark, table_path, work_dir, BUILDERS["reviews"])).drop(
        "published_as"
    )


def build_segment_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three price segment marts and return a summary of each."""
    table_path, work_dir = _store_clean_table(spark, data_dir)
    return describe(
        build_marts(spark, table_path, work_dir, BUILDERS["segments"])
    ).drop("published_as")


def refresh_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files, then rebuild the clean table and all seven marts."""
    work_dir = new_work_folder(spark, "refresh")
    summary = Refresh(spark, work_dir).run(
        lambda: ingest(read_delivery(spark, data_dir), work_dir)
    )
    return summary.drop("published_by_run", "published_as")


def refresh_with_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all marts from the delivered files and ``games_typed`` with repairs enabled.

    Returns the monthly pricing mart with counts of recovered dates and realigned rows.
    """
    work_dir = new_work_folder(spark, "refresh")
    refresh = Refresh(spark, work_dir)
    read_options = ReadOptions(realign=True, free_form_dates=True)
    delivery = read_delivery(spark, data_dir)
    manual_entries = read_export(spark, data_dir, "games_typed")
    games = refresh.store_clean_table(
        lambda: ingest(delivery, work_dir, read_options, manual_entries)
    )
    published = {output.mart: output for output in refresh.publish(games)}
    repair_counts = aggregate(
        games.filter(pricing.is_priced_release()),
        ["ReleaseMonth"],
        "count_if(date_recovered) AS recovered_dates",
        "count_if(moved_columns != '') AS realigned_games",
    )
    return join_metrics(
        published[builders.PRICING_BY_MONTH].read(), ["ReleaseMonth"], repair_counts
    )


def publish_dashboard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate four runs and return the dashboard rows visible after each.

    The first succeeds, the second is interrupted, the third has no input and the fourth succeeds.
    """
    work_dir, published, rows = (
        Location(spark, new_work_folder(spark, "dashboard")),
        [],
        [],
    )
    required_cols = ("Price", "IsFree", "ReleaseMonth", "ReleaseSeason")
    initial_games = materialize_as_table(
        read_games(spark, data_dir).select(*required_cols)
    )
    next_games = materialize_as_table(
        read_games(spark, data_dir, "games_next").select(*required_cols)
    )
    runs = [
        (initial_games, True),
        (next_games, False),
        (next_games.limit(0), True),
        (next_games, True),
    ]
    for run_no, (games, should_publish) in enumerate(runs, start=1):
        if should_publish:
            try:
                published = publish_dashboard(games, work_dir.path)
            except NoGamesError as error:
                logger.info("Run %d was refused. %s", run_no, error)
        else:
            for mart in FIXED_SIZE_MARTS:
                mart.draft(mart.build(games, MartSettings()), work_dir)
        rows += [(run_no, *row) for row in read_dashboard_rows(published)]
    return spark.createDataFrame(
        rows,
        "run_no int, file_name string, line_no int, period string, games bigint, "
        "median_price double, free_pct double",
    )


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a refresh interrupted before its third mart is published, then resume it."""
    work_dir = new_work_folder(spark, "refresh")

    def load_clean_games() -> DataFrame:
        return read_games(spark, data_dir)

    interrupted_run = Refresh(spark, work_dir, refresh_id="drill")
    games = interrupted_run.store_clean_table(load_clean_games)
    interrupted_run.publish(games, BUILDERS["pricing"])
    interrupted_run.draft(games, builders.REVIEW_FEATURES)

    return (
        Refresh(spark, work_dir, refresh_id="drill")
        .run(load_clean_games)
        .drop("published_as")
    )


def sink_mart_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the next export's season mart while the target is locked; return both versions."""
    work_dir = new_work_folder(spark, "marts")
    marts = [builders.PRICING_BY_SEASON]
    [current] = publish_marts(read_games(spark, data_dir), work_dir, marts)
    with hold(current.location):
        [fallback] = publish_marts(
            read_games(spark, data_dir, "games_next"), work_dir, marts
        )
    return union_all(
        output.read().select(
            lit(destination).alias("place"),
            lit(output.location.name).alias("published_name"),
            "*",
        )
        for destination, output in {"target": current, "fallback": fallback}.items()
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all marts and reconcile their counts with the raw export, raising on a mismatch."""
    work_dir = new_work_folder(spark, "marts")
    games = build_clean_table(
        spark, input_path(data_dir, "games_raw"), f"{work_dir}/{CLEAN_TABLE}"
    )
    return reconcile(
        read_export(spark, data_dir), games, publish_marts(games, work_dir)
    )
