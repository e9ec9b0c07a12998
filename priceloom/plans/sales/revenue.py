"""Monthly units and revenue by genre and price band, reconciled with the sales reports."""

from math import isclose

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from priceloom.errors import ReconciliationError
from priceloom.functions.genres import genres_or_unknown
from priceloom.functions.predicates import has_valid_price
from priceloom.functions.prices import price_band
from priceloom.operators.tables import aggregate
from priceloom.plans.sales.days import (
    aggregate_by_month_and_price,
    report_rejection_reason,
    sales_days,
)
from priceloom.sources.csv_tables import publish_csv, read_csv
from priceloom.sources.tables import overwrite_table
from priceloom.sources.workspace import materialize_as_table

REVENUE_MART = "revenue_by_genre"
QUARANTINE_TABLE = "invalid_sales_reports"

_REVENUE_SQL = "double(units) * price_cents / 100"


def publish_revenue(
    reports: DataFrame, listings: DataFrame, output_dir: str
) -> DataFrame:
    """Quarantine invalid reports, reconcile and publish the revenue mart, and read it back.

    ``listings`` is a clean table keyed by listing id. Raises :class:`ReconciliationError`, leaving
    the published mart unchanged, if total units or revenue differ from the daily sales totals.
    """
    invalid_df = reports.withColumn("reason", report_rejection_reason()).dropna(
        subset="reason"
    )
    overwrite_table(invalid_df, f"{output_dir}/{QUARANTINE_TABLE}")
    sales = materialize_as_table(aggregate_by_month_and_price(sales_days(reports)))
    mart = materialize_as_table(revenue_by_genre(sales, listings))

    source_totals = sales.selectExpr(
        "sum(double(units))", f"sum({_REVENUE_SQL})"
    ).first()
    mart_totals = mart.selectExpr("sum(units)", "sum(revenue)").first()
    if not all(
        isclose(expected or 0, actual or 0)
        for expected, actual in zip(source_totals, mart_totals)
    ):
        raise ReconciliationError(
            f"Units and revenue are {tuple(mart_totals)} instead of {tuple(source_totals)}"
        )
    sorted_df = mart.orderBy("month_start", "Genre", "PriceBand")
    published = publish_csv(sorted_df, f"{output_dir}/{REVENUE_MART}")
    return read_csv(reports.sparkSession, published.path, mart.schema)


def revenue_by_genre(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Build the revenue mart, allocating each listing's sales equally across its genres.

    A day is discounted if its price is below the listing's most frequent price (the highest on a
    tie). Listings without a known genre or a valid price are grouped under ``Unknown``.
    """
    price_counts = sales.repartition("app_id").selectExpr(
        "*", "sum(days) OVER (PARTITION BY app_id, price_cents) AS times"
    )
    regular_price_sql = (
        "(max(struct(times, price_cents)) OVER (PARTITION BY app_id)).price_cents"
    )
    monthly_df = aggregate(
        price_counts.selectExpr(
            "*", f"price_cents < {regular_price_sql} AS is_discounted"
        ),
        ["app_id", "month_start"],
        "sum(double(units)) AS units",
        f"sum({_REVENUE_SQL}) AS revenue",
        f"sum(IF(is_discounted, {_REVENUE_SQL}, 0)) AS discounted",
    )
    enriched_df = monthly_df.join(
        listings.select("app_id", "Genres", "Price"), "app_id", "left"
    ).select(
        *monthly_df.columns,
        genres_or_unknown(col("Genres")).alias("genres"),
        price_band(when(has_valid_price(), col("Price"))).alias("PriceBand"),
    )
    return aggregate(
        enriched_df.selectExpr(
            "*", "size(genres) AS shares", "explode(genres) AS Genre"
        ),
        ["month_start", "Genre", "PriceBand"],
        "count(*) AS listings",
        "sum(units / shares) AS units",
        "sum(revenue / shares) AS revenue",
        "try_divide(sum(discounted / shares), sum(revenue / shares)) * 100 AS discounted_pct",
    )
