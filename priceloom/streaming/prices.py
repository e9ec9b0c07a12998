"""Streaming jobs that monitor prices in the update feed by UTC observation date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from priceloom.functions.dates import utc_day
from priceloom.functions.predicates import is_paid
from priceloom.functions.prices import parse_price, price_band
from priceloom.operators.joins import can_broadcast, join_lookup
from priceloom.operators.tables import aggregate
from priceloom.plans.history.feed import is_late, filter_with_id_and_timestamp
from priceloom.schema import UPDATES_SCHEMA
from priceloom.sources.sorted_tables import filter_by_keys, sorted_writer
from priceloom.sources.workspace import materialize_with_stats, new_work_folder
from priceloom.streaming.job import StreamJob, cached
from priceloom.streaming.repeats import deduplicate_stream

_DAY_AND_BAND = ["observed_day", "PriceBand"]


def filter_price_readings(updates: DataFrame) -> DataFrame:
    """Return the updates that have a valid price and are not marked as delisted."""
    listed_df = filter_with_id_and_timestamp(updates).filter("delisted IS NOT TRUE")
    return listed_df.select(
        "update_id",
        "app_id",
        "observed_at",
        "received_at",
        utc_day(col("observed_at")).alias("observed_day"),
        parse_price(col("price")).alias("price"),
    ).filter("price >= 0")


class DailyPriceStats(StreamJob):
    """Maintains price statistics per day and band, routing late readings to a separate table.

    Lateness is determined by each reading's observed and received timestamps. A watermark would
    make it depend on the arrival order of other rows.
    """

    schema = UPDATES_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = self.output("daily_price_stats", _merge_daily_totals)
        self.set_aside = self.output("late_readings")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings = filter_price_readings(stream_df).withColumns(
            {"PriceBand": price_band(col("price")), "late": is_late()}
        )
        # Emit an extra row with a null price for a listing's first occurrence in each day and band.
        # Counting those rows gives an exact distinct count that is additive across batches.
        listing_keys = readings.filter("NOT late").select(
            *_DAY_AND_BAND, "app_id", "late"
        )
        distinct_listings = deduplicate_stream(listing_keys, [*_DAY_AND_BAND, "app_id"])
        return deduplicate_stream(readings, ["update_id"]).unionByName(
            distinct_listings, True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as readings:
            self.set_aside.add(batch_id, readings.filter("late").drop("late"))
            self.table.add(
                batch_id, _aggregate_daily_totals(readings.filter("NOT late"))
            )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            *_DAY_AND_BAND,
            "readings",
            "listings",
            "dollars / readings AS avg_price",
            "min_price",
            "max_price",
        )


def _aggregate_daily_totals(readings: DataFrame) -> DataFrame:
    return aggregate(
        readings,
        _DAY_AND_BAND,
        "count(price) AS readings",
        "count_if(price IS NULL) AS listings",
        "sum(price) AS dollars",
        "min(price) AS min_price",
        "max(price) AS max_price",
    )


def _merge_daily_totals(totals: DataFrame) -> DataFrame:
    return aggregate(
        totals,
        _DAY_AND_BAND,
        "sum(readings) AS readings",
        "sum(listings) AS listings",
        "sum(dollars) AS dollars",
        "min(min_price) AS min_price",
        "max(max_price) AS max_price",
    )


class PriceDropAlerts(StreamJob):
    """Maintains one alert per listing and day when its price is at most half the catalogue price.

    ``catalogue`` is a clean table keyed by listing ID. Subsequent readings update the alert.
    """

    schema = UPDATES_SCHEMA

    def __init__(
        self, spark: SparkSession, output_dir: str, catalogue: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.table = self.output("price_drop_alerts", _merge_alerts)
        paid_df = catalogue.filter(is_paid()).selectExpr(
            "app_id", "Name", "Price AS catalog_price"
        )
        materialized = materialize_with_stats(paid_df)
        self._catalogue = materialized.table
        self._small_catalogue = can_broadcast(materialized)
        if not self._small_catalogue:
            path = new_work_folder(spark, "catalogue")
            sorted_writer(materialized.table, "app_id").parquet(path)
            self._catalogue = spark.read.schema(paid_df.schema).parquet(path)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            filter_price_readings(stream_df).drop("received_at"), ["update_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._small_catalogue:
            self._alert(batch_df.join(broadcast(self._catalogue), "app_id"), batch_id)
        else:
            with cached(batch_df) as readings:
                lookup_df = filter_by_keys(self._catalogue, readings, "app_id")
                self._alert(join_lookup(readings, lookup_df, ["app_id"]), batch_id)

    def _alert(self, joined_df: DataFrame, batch_id: int) -> None:
        price_drops = joined_df.filter("price <= catalog_price / 2").selectExpr(
            "*",
            "observed_at AS first_seen_at",
            "price AS lowest_price",
            "1 AS readings",
        )
        self.table.add(batch_id, _merge_alerts(price_drops))


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    return aggregate(
        alerts,
        ["app_id", "observed_day"],
        "min_by(Name, first_seen_at) AS Name",
        "min_by(catalog_price, first_seen_at) AS catalog_price",
        "min(first_seen_at) AS first_seen_at",
        "min(lowest_price) AS lowest_price",
        "sum(readings) AS readings",
    )
