"""Report how raw prices, dates and flags are parsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from priceloom.functions.dates import month_name, parse_date, season_of
from priceloom.functions.free_dates import parse_free_form_dates
from priceloom.functions.prices import is_free, parse_price, price_band
from priceloom.functions.text import normalize, parse_flag
from priceloom.operators.tables import aggregate


def profile_price_formats(raw: DataFrame) -> DataFrame:
    """Return each distinct price string with its row count and parsed value."""
    price_strings = raw.selectExpr("coalesce(price, '') AS price_text")
    price = col("Price")
    return (
        aggregate(price_strings, ["price_text"], "count(*) AS row_count")
        .withColumn("Price", parse_price(col("price_text")))
        .withColumns({"IsFree": is_free(price), "PriceBand": price_band(price)})
    )


def _with_parsed_release_day(raw: DataFrame) -> DataFrame:
    date_strings = raw.select(
        "row_id", "release_date", normalize(col("release_date")).alias("text")
    )
    return date_strings.withColumn("release_day", parse_date(col("text")))


def parse_release_days(raw: DataFrame) -> DataFrame:
    """Return each row's release date and calendar attributes, or nulls if it cannot be parsed."""
    month = F.month("release_day")
    return _with_parsed_release_day(raw).select(
        "row_id",
        "release_day",
        year("release_day").alias("ReleaseYear"),
        month.alias("ReleaseMonth"),
        month_name(month).alias("MonthName"),
        season_of(month).alias("ReleaseSeason"),
    )


def parse_free_form_release_days(raw: DataFrame) -> DataFrame:
    """Parse each row's release date, including formats that cleaning does not accept by default."""
    date_strings = raw.select(
        "row_id", "release_date", normalize(col("release_date")).alias("text")
    )
    return parse_free_form_dates(date_strings, "text").drop("text")


def profile_free_flags(updates: DataFrame) -> DataFrame:
    """Return each distinct free flag, its parsed value and how often the price contradicts it."""
    listed_updates = updates.filter("delisted IS NOT TRUE").selectExpr(
        "update_id", "coalesce(free_flag, '') AS flag_text", "price"
    )
    flag_price_counts = aggregate(
        listed_updates.distinct(), ["flag_text", "price"], "count(*) AS n"
    ).withColumns(
        {"flag": parse_flag(col("flag_text")), "price": parse_price(col("price"))}
    )
    return aggregate(
        flag_price_counts,
        ["flag_text", "flag"],
        "sum(n) AS updates",
        "sum(IF(price >= 0, n, 0)) AS priced",
        "sum(IF(price >= 0 AND flag != (price = 0), n, 0)) AS contradictions",
    )
