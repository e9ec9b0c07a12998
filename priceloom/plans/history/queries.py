"""Price history queries over the update feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.plans.history import discounts, prices
from priceloom.plans.history.feed import read_updates
from priceloom.sources.tables import overwrite_table
from priceloom.sources.workspace import new_work_folder


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's price validity periods to a table and return the stored rows."""
    periods = prices.build_price_periods(read_updates(spark, data_dir))
    return overwrite_table(
        periods, f"{new_work_folder(spark, 'history')}/price_history"
    )


def month_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly price statistics from each listing's month-end state."""
    return prices.month_end_prices(read_updates(spark, data_dir))


def discount_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's discount episodes with their start, end and lowest price."""
    return discounts.find_discount_episodes(read_updates(spark, data_dir))


def discount_review_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in each listing's review rate while it is discounted."""
    return discounts.compute_review_lift(read_updates(spark, data_dir))
