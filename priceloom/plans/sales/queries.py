"""Sales queries that join a data directory's daily sales to its catalogue."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.plans.catalogue.cleaning import clean_listings
from priceloom.plans.sales.days import sales_days
from priceloom.plans.sales.elasticity import estimate_genre_elasticities
from priceloom.plans.sales.revenue import publish_revenue
from priceloom.sources.tables import read_export, read_input
from priceloom.sources.workspace import new_work_folder


def build_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly units and revenue by genre and price band, with the discounted share."""
    initial_listings = clean_listings(read_export(spark, data_dir))
    latest_listings = clean_listings(read_export(spark, data_dir, "games_next"))
    listings = latest_listings.unionByName(
        initial_listings.join(latest_listings, "app_id", "anti")
    )
    reports = read_input(spark, data_dir, "daily_sales")
    return publish_revenue(reports, listings, new_work_folder(spark, "revenue"))


def price_elasticity_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's price elasticity from within-listing price variation."""
    daily_sales = sales_days(read_input(spark, data_dir, "daily_sales"))
    return estimate_genre_elasticities(
        daily_sales, clean_listings(read_export(spark, data_dir))
    )
