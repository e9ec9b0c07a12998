"""Data quality queries over the raw inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.plans.quality import faults, readings
from priceloom.plans.quality.profiles import profile_columns
from priceloom.sources.tables import read_export, read_input
from priceloom.sources.workspace import new_work_folder


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw price with its parsed value and count, to show which silently become free."""
    return readings.profile_price_formats(read_input(spark, data_dir, "games_raw"))


def parse_mixed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's release date and derive its year, month and season."""
    return readings.parse_release_days(read_export(spark, data_dir))


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse release dates, including free-form formats.

    Supports ordinals, weekdays, quarters, two-digit years, time zones and other languages.
    """
    return readings.parse_free_form_release_days(read_export(spark, data_dir))


def coerce_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's distinct free flag values and count how often each contradicts the price."""
    return readings.profile_free_flags(read_input(spark, data_dir, "listing_updates"))


def duplicate_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows dropped as duplicates and the columns that differ from the retained row."""
    return faults.find_discarded_duplicates(read_export(spark, data_dir))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid raw rows to a quarantine table and return one row per violation."""
    table_path = f"{new_work_folder(spark, 'quality')}/quarantine"
    return faults.quarantine(read_export(spark, data_dir), table_path)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column of both full exports."""
    exports = ("games_raw", "games_next")
    return profile_columns(
        {export: read_export(spark, data_dir, export) for export in exports}
    )
