"""Price statistics by release season and month, aggregated across all years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from priceloom.functions.dates import month_name, season_rank
from priceloom.functions.predicates import has_valid_price, is_paid
from priceloom.operators.ranking import sort_by_calendar
from priceloom.operators.statistics import Measure, compute_rounded_stats
from priceloom.schema import require_columns

PRICE = Measure("price", "Price", 2)
PRICE_STATS = ("avg_price", "median_price", "min_price", "max_price")


def compute_price_stats(
    games: DataFrame, period_col: str, count_alias: str, weight: str = "1"
) -> DataFrame:
    """Compute the game count and the mean, median, min and max price per ``period_col``."""
    stats = compute_rounded_stats(games, [period_col], [PRICE], weight=weight)
    return stats.selectExpr(period_col, f"games_count AS {count_alias}", *PRICE_STATS)


def is_priced_release(paid_only: bool = True) -> Column:
    """Match paid games with a release month. Free games also match if ``paid_only`` is false."""
    return (is_paid() if paid_only else has_valid_price()) & expr(
        "ReleaseMonth IS NOT NULL"
    )


def by_season(games: DataFrame, paid_only: bool = True) -> DataFrame:
    """Compute price statistics per release season, ordered from Winter to Fall."""
    require_columns(games, ["Price", "ReleaseMonth", "ReleaseSeason"])
    releases = games.filter(is_priced_release(paid_only)).dropna(subset="ReleaseSeason")
    stats = compute_price_stats(releases, "ReleaseSeason", "releases_count")
    return sort_by_calendar(stats, season_rank(col("ReleaseSeason")))


def by_month(games: DataFrame, paid_only: bool = True, weight: str = "1") -> DataFrame:
    """Compute price statistics per release month, counting each row as ``weight`` games."""
    require_columns(games, ["Price", "ReleaseMonth"])
    releases = games.filter(is_priced_release(paid_only))
    stats = compute_price_stats(releases, "ReleaseMonth", "releases_count", weight)
    with_month_name = stats.withColumn("MonthName", month_name(col("ReleaseMonth")))
    return sort_by_calendar(with_month_name, "ReleaseMonth")
