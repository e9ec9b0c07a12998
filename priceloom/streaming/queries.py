"""Entry points that run the streaming jobs by replaying full input tables in several deliveries."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from priceloom.plans.catalogue.cleaning import clean_listings
from priceloom.plans.history.feed import read_updates
from priceloom.sources.tables import read_export, read_input
from priceloom.sources.workspace import new_work_folder
from priceloom.streaming.catalogue import ExportIngestion, PricingMart
from priceloom.streaming.job import StreamJob, replay
from priceloom.streaming.listings import CleanUpdates, GenreFreeShare, LatestListings
from priceloom.streaming.prices import DailyPriceStats, PriceDropAlerts


def _run_replay(
    job_factory: Callable[[SparkSession, str], StreamJob],
    history_df: DataFrame,
    arrival_expr: str = "unix_micros(received_at)",
) -> DataFrame:
    spark = history_df.sparkSession
    return replay(
        job_factory(spark, new_work_folder(spark, "stream")), history_df, arrival_expr
    )


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they are delivered, and return the final clean table."""
    return _run_replay(ExportIngestion, read_input(spark, data_dir, "export_files"))


def stream_pricing_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly pricing mart as raw rows arrive in arbitrary order."""
    return _run_replay(
        PricingMart, read_export(spark, data_dir).drop("about"), "hash(row_id)"
    )


def stream_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and parse the update feed into a typed, append-only table."""
    return _run_replay(CleanUpdates, read_updates(spark, data_dir))


def stream_latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each listing's current price and its lowest paid price to date."""
    return _run_replay(LatestListings, read_updates(spark, data_dir))


def stream_daily_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily price statistics by band, storing readings over 72 hours late separately."""
    return _run_replay(DailyPriceStats, read_updates(spark, data_dir))


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per listing and day when its price is at most half the catalogue price."""
    job_factory = partial(
        PriceDropAlerts, catalogue=clean_listings(read_export(spark, data_dir))
    )
    return _run_replay(job_factory, read_updates(spark, data_dir))


def stream_genre_free_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain free and premium counts by genre as listings are updated or delisted."""
    return _run_replay(GenreFreeShare, read_updates(spark, data_dir))
