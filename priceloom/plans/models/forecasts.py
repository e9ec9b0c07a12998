"""Forecast monthly paid release counts and median prices from trend and seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from priceloom.functions.predicates import is_paid
from priceloom.operators.joins import join_metrics
from priceloom.operators.statistics import compute_exact_stats
from priceloom.operators.tables import aggregate, with_summary
from priceloom.sources.workspace import materialize

# Per-year decay applied to observation weights when fitting the trend.
YEARLY_DECAY = 0.8
# Prior strength, in games, for shrinking trend slopes and monthly seasonal effects toward zero.
PRIOR_GAMES = 5


def forecast_year(games: DataFrame, year: int) -> DataFrame:
    """Return one row per month of ``year`` with actuals and a forecast fitted on earlier years.

    The release forecast is the yearly total's trend times the month's historical share of releases.
    The median price forecast is the price trend times the month's seasonal factor.
    """
    releases = games.filter(is_paid()).filter(col("ReleaseYear") <= year)
    monthly_stats = materialize(
        compute_exact_stats(releases, ["ReleaseYear", "ReleaseMonth"], "price", "Price")
    )
    history = monthly_stats.filter(f"ReleaseYear < {year}").selectExpr(
        "ReleaseMonth",
        "games_count",
        f"ReleaseYear - {year} AS x",
        "ln(median_price) AS log_price",
    )
    yearly_stats = aggregate(
        history,
        ["x"],
        f"sum(games_count) * power({YEARLY_DECAY}, -x) AS weight",
        "ln(sum(games_count)) AS log_games",
        "sum(games_count * log_price) / sum(games_count) AS log_price",
        "sum(games_count) AS games",
    )
    trends = materialize(
        yearly_stats.selectExpr(
            f"{_ridge_trend_sql('log_games')} AS games",
            f"{_ridge_trend_sql('log_price')} AS price",
            "sum(games) AS all_games",
        )
    )
    residual_sql = "log_price - trend.price.level - trend.price.slope * x"
    seasonal_effects = aggregate(
        with_summary(history, "trend", trends),
        ["ReleaseMonth"],
        "sum(games_count) AS month_games",
        f"sum(games_count * ({residual_sql})) / (sum(games_count) + {PRIOR_GAMES}) AS price_effect",
    )

    calendar = games.sparkSession.range(1, 13).selectExpr("int(id) AS ReleaseMonth")
    actuals = monthly_stats.filter(f"ReleaseYear = {year}")
    months = join_metrics(calendar, ["ReleaseMonth"], actuals, seasonal_effects)
    month_share_sql = f"(coalesce(month_games, 0) + {PRIOR_GAMES}) / (trend.all_games + {12 * PRIOR_GAMES})"
    return (
        with_summary(months, "trend", trends)
        .selectExpr(
            "ReleaseMonth",
            "coalesce(games_count, 0) AS releases_count",
            "median_price",
            f"exp(trend.games.level) * {month_share_sql} AS forecast_releases",
            "exp(trend.price.level + coalesce(price_effect, 0)) AS forecast_median_price",
        )
        .orderBy("ReleaseMonth")
    )


def _ridge_trend_sql(y: str) -> str:
    """Build SQL for the ridge trend of ``y``: its ``slope`` and forecast-year ``level`` (x = 0)."""
    mean_x, mean_y = (f"(sum(weight * {column}) / sum(weight))" for column in ("x", y))
    sum_cross_products = f"(sum(weight * x * {y}) - sum(weight * x) * {mean_y})"
    sum_squares = f"(sum(weight * x * x) - sum(weight * x) * {mean_x})"
    slope = f"({sum_cross_products} / ({sum_squares} + {PRIOR_GAMES}))"
    return f"struct({slope} AS slope, {mean_y} - {slope} * {mean_x} AS level)"
