"""Model queries over the full export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.plans.catalogue.cleaning import clean_export
from priceloom.plans.catalogue.storage import read_games
from priceloom.plans.history.feed import read_updates
from priceloom.plans.models.effects import (
    estimate_month_price_effects,
    estimate_review_ratio_effects,
)
from priceloom.plans.models.forecasts import forecast_year
from priceloom.plans.models.genres import predict_genres
from priceloom.plans.models.launch_advice import recommend
from priceloom.plans.models.owners import predict_owner_ranges
from priceloom.plans.models.prices import predict_prices
from priceloom.plans.models.segments import cluster_market_segments
from priceloom.sources.tables import read_export


def seasonal_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the release month's effect on price, controlling for publisher and year."""
    return estimate_month_price_effects(read_games(spark, data_dir))


def review_ratio_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how price and genre relate to the review ratio, holding the other features fixed."""
    return estimate_review_ratio_effects(read_games(spark, data_dir))


def predict_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the market price of every paid or unpriced game, holding out 20% of paid games."""
    return predict_prices(read_games(spark, data_dir))


def predict_owner_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the owner range of every game, holding out 20% of games with a known range."""
    return predict_owner_ranges(read_games(spark, data_dir))


def infer_unknown_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from description and publisher for every game, including unlabelled ones."""
    return predict_genres(clean_export(read_export(spark, data_dir), keep=["about"]))


def market_segment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster games into six market segments by price, review ratio and review volume."""
    return cluster_market_segments(read_games(spark, data_dir))


def forecast_monthly_releases(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return forecast and actual monthly paid release counts and median prices for ``year``."""
    return forecast_year(read_games(spark, data_dir), year)


def recommend_launch_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each paid game's revenue-maximising price and season from owners and discounts."""
    games = clean_export(read_export(spark, data_dir), keep=["app_id"])
    return recommend(games, read_updates(spark, data_dir))
