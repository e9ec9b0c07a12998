"""Validate and deduplicate sales reports, including corrections, to one row per listing and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, isnull, trunc

from priceloom.operators.ranking import deduplicate_by_key
from priceloom.operators.tables import aggregate


def report_rejection_reason() -> Column:
    """Return the first validation rule that a report fails, or null if it is valid."""
    return expr("""CASE WHEN app_id IS NULL THEN 'no_app_id'
                WHEN sale_day IS NULL THEN 'no_sale_day'
                WHEN price_cents IS NULL THEN 'no_price'
                WHEN units IS NULL THEN 'no_units'
                WHEN price_cents < 0 THEN 'negative_price'
                WHEN units < 0 THEN 'negative_units' END""")


def sales_days(reports: DataFrame) -> DataFrame:
    """Return the latest valid report for each listing and day."""
    valid_reports = reports.filter(isnull(report_rejection_reason()))
    return deduplicate_by_key(
        valid_reports, ["app_id", "sale_day"], [desc("report_id")]
    )


def aggregate_by_month_and_price(daily_sales: DataFrame) -> DataFrame:
    """Total ``days`` and ``units`` by listing, month and price (up to 31 rows per listing-month)."""
    return aggregate(
        daily_sales.withColumn("month_start", trunc("sale_day", "month")),
        ["app_id", "month_start", "price_cents"],
        "count(*) AS days",
        "try_sum(units) AS units",
    )
