"""Dashboard queries over the full export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.plans.catalogue.storage import read_games
from priceloom.plans.dashboard import requests, saved
from priceloom.plans.dashboard.star_schema import StarSchema
from priceloom.sources.tables import read_input
from priceloom.sources.workspace import new_work_folder


def search_games(
    spark: SparkSession,
    data_dir: str,
    max_price: float | None = 19.99,
    name_contains: str | None = "dark|quest",
    limit: int | None = None,
) -> DataFrame:
    """Search games by maximum price and case-insensitive name regex (first 50 by default)."""
    return requests.search(read_games(spark, data_dir), max_price, name_contains, limit)


def pricing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics by release month, including free games."""
    return requests.pricing_by_month(read_games(spark, data_dir))


def pricing_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics by release season, including free games."""
    return requests.pricing_by_season(read_games(spark, data_dir))


def price_vs_review_ratio(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return scatter plot points of price against review ratio (first 2,000 by default)."""
    return requests.price_vs_ratio(read_games(spark, data_dir), limit)


def reviews_by_genre(
    spark: SparkSession, data_dir: str, top_n: int | None = None
) -> DataFrame:
    """Compute review ratios for the genres with the most reviewed games (top 25 by default)."""
    return requests.reviews_by_genre(read_games(spark, data_dir), top_n)


def reviews_by_publisher(
    spark: SparkSession, data_dir: str, top_n: int | None = None
) -> DataFrame:
    """Compute review ratios for the publishers with the most reviewed games (top 25 by default)."""
    return requests.reviews_by_publisher(read_games(spark, data_dir), top_n)


def free_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the free/paid split of the whole catalogue, including unpriced games."""
    return requests.free_vs_paid(read_games(spark, data_dir))


def avg_price_by_genre(
    spark: SparkSession, data_dir: str, top_n: int | None = None
) -> DataFrame:
    """Compute mean and median price for the top genres by priced game count (25 by default)."""
    return requests.avg_price_by_genre(read_games(spark, data_dir), top_n)


def answer_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved search and scatter request with its own parameters."""
    saved_requests = read_input(spark, data_dir, "saved_requests")
    return saved.run_saved_searches(read_games(spark, data_dir), saved_requests)


def answer_saved_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved genre or publisher ranking request with its own ``top_n``."""
    saved_requests = read_input(spark, data_dir, "saved_requests")
    return saved.run_saved_rankings(read_games(spark, data_dir), saved_requests)


def load_dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both exports into a star schema with stable keys and return metrics per member."""
    model = StarSchema(spark, new_work_folder(spark, "model"))
    for load_no, export in enumerate(("games_raw", "games_next"), start=1):
        model.load(load_no, read_games(spark, data_dir, export))
    return model.figures()
