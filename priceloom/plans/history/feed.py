"""Read and clean the listing update feed, which can contain late and duplicate records.

Rows with the same ``update_id`` are identical, so any projection that includes the id can be
deduplicated with a plain ``distinct``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from priceloom.functions.dates import MICROS_PER_HOUR
from priceloom.functions.text import is_blank
from priceloom.plans.catalogue.cleaning import clean_values, conform_to_catalogue
from priceloom.schema import CLEAN_COLUMNS, UPDATES_SCHEMA
from priceloom.sources.tables import input_path, read_for_parsing

# A listing's updates are ordered by event time, regardless of arrival time.
UPDATE_ORDER = ("observed_at", "update_id")
LATE_AFTER_HOURS = 72


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the update feed from ``data_dir``, ready for parsing."""
    path = input_path(data_dir, "listing_updates")
    return read_for_parsing(spark, path, UPDATES_SCHEMA)


def filter_with_id_and_timestamp(updates: DataFrame) -> DataFrame:
    """Keep updates with a non-null ``app_id`` and ``observed_at``."""
    return updates.filter("app_id IS NOT NULL AND observed_at IS NOT NULL")


def rejection_reason() -> Column:
    """Return the reason a raw update cannot be applied to the catalogue, or null if it is valid."""
    return (
        when(isnull("app_id"), "no_app_id")
        .when(isnull("observed_at"), "no_observed_at")
        .when(expr("delisted IS NOT TRUE") & is_blank(col("game_name")), "blank_name")
    )


def is_late() -> Column:
    """Return whether the update arrived more than 72 hours after it was observed."""
    delay_micros = "unix_micros(received_at) - unix_micros(observed_at)"
    return expr(f"{delay_micros} > {LATE_AFTER_HOURS * MICROS_PER_HOUR}")


def clean_updates(updates: DataFrame) -> DataFrame:
    """Conform updates to the 14 clean columns, setting all of them to null for delistings."""
    metadata_cols = ["update_id", "app_id", "observed_at", "received_at"]
    return clean_values(
        conform_to_catalogue(updates, [*metadata_cols, "delisted"])
    ).selectExpr(
        *metadata_cols,
        "delisted IS TRUE AS delisted",
        *(f"IF(delisted, NULL, {column}) AS {column}" for column in CLEAN_COLUMNS),
    )
