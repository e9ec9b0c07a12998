"""Market analysis queries over the full export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.plans.catalogue.storage import read_games
from priceloom.plans.market import (
    bands,
    estimates,
    genre_prices,
    genre_reception,
    genre_sets,
    launches,
    publishers,
    trends,
)
from priceloom.sources.csv_tables import publish_csv, read_csv
from priceloom.sources.tables import read_input
from priceloom.sources.workspace import new_work_folder


def pricing_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price trends and the share of free games by release year."""
    return trends.compute_yearly_trend(read_games(spark, data_dir))


def rolling_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly paid release counts with trailing 12-month price statistics."""
    return trends.compute_rolling_trend(read_games(spark, data_dir))


def genre_season_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's price index, pivoted by release season."""
    return trends.compute_season_price_index(read_games(spark, data_dir))


def genre_price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each genre's games in each price band."""
    return bands.compute_genre_band_mix(read_games(spark, data_dir))


def ownership_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of owner ranges within each price band."""
    return bands.compute_owner_distribution(read_games(spark, data_dir))


def review_density_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reviews per game and per thousand owners for each price band."""
    return bands.compute_review_density(read_games(spark, data_dir))


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard cube by year, season and price band as a mart, and read it back."""
    cube = bands.segment_cube(read_games(spark, data_dir))
    published = publish_csv(cube, f"{new_work_folder(spark, 'marts')}/segment_cube")
    return read_csv(spark, published.path, cube.schema)


def reviews_by_price_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review statistics for paid games by price decile."""
    return bands.reviews_by_decile(read_games(spark, data_dir))


def price_percentile_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paid game's price percentile among the paid games in each of its genres."""
    return genre_prices.compute_percentiles(read_games(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high price outliers, such as misparsed decimal commas, using each genre's IQR."""
    return genre_prices.find_outliers(read_games(spark, data_dir))


def clipped_genre_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean price per genre using iterative sigma clipping."""
    return genre_prices.compute_clipped_means(read_games(spark, data_dir))


def launch_window_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each paid game's price with same-genre games released within two weeks of it."""
    return launches.compute_launch_window_stats(read_games(spark, data_dir))


def genre_market_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each genre's median price, review volume and review ratio against the whole market."""
    return genre_reception.compute_market_positioning(read_games(spark, data_dir))


def price_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and review ratio per genre."""
    return genre_reception.price_review_correlation(read_games(spark, data_dir))


def top_games_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-reviewed games per genre and price band."""
    return genre_reception.rank_top_games(read_games(spark, data_dir))


def genre_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence, price and review statistics for genre pairs."""
    return genre_sets.compute_pair_stats(read_games(spark, data_dir))


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent genre itemsets of any size, with their mean paid price."""
    return genre_sets.find_frequent_itemsets(read_games(spark, data_dir))


def publisher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each publisher's catalogue."""
    return publishers.build_scorecard(read_games(spark, data_dir))


def publisher_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute publisher concentration per genre, based on review counts."""
    return publishers.compute_concentration(read_games(spark, data_dir))


def publisher_price_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices across each publisher's consecutive paid releases."""
    return publishers.compute_price_changes(read_games(spark, data_dir))


def approx_genre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of price, review ratio and review count per genre."""
    return estimates.estimate_genre_quantiles(read_games(spark, data_dir))


def approx_distinct_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct publisher counts per genre."""
    return estimates.estimate_distinct_publishers(read_games(spark, data_dir))


def approx_top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent publishers in the raw export without counting the long tail."""
    return estimates.find_frequent_publishers(read_input(spark, data_dir, "games_raw"))


def sample_price_review_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of up to 500 games per price band for a scatter plot."""
    return estimates.sample_scatter_points(read_games(spark, data_dir))
