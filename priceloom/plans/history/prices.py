"""Listing price history and month-end price statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, month, when, year

from priceloom.functions.dates import months_since_epoch, month_start, utc_day
from priceloom.functions.prices import parse_price
from priceloom.operators.ranking import deduplicate_by_key
from priceloom.operators.running import OrderedGroups
from priceloom.operators.runs import aggregate_runs
from priceloom.operators.statistics import compute_exact_stats
from priceloom.operators.tables import aggregate, with_summary
from priceloom.plans.history.feed import UPDATE_ORDER, filter_with_id_and_timestamp
from priceloom.sources.workspace import materialize


def get_price_states(updates: DataFrame) -> DataFrame:
    """Return updates with a valid ``Price``, plus delistings with a null ``Price``."""
    price = when(expr("delisted IS NOT TRUE"), parse_price(col("price")))
    states = filter_with_id_and_timestamp(updates).select(
        "app_id", *UPDATE_ORDER, "delisted", price.alias("Price")
    )
    return states.filter("delisted OR Price >= 0").drop("delisted")


def build_price_periods(updates: DataFrame) -> DataFrame:
    """Build the validity periods of each listing's prices. A delisting closes the open period."""
    ordered_states = OrderedGroups.of(
        get_price_states(updates).distinct(), ["app_id"], UPDATE_ORDER
    )
    periods = aggregate_runs(
        ordered_states, "Price", "observed_at", Price="min(Price)", readings="count(*)"
    )
    return periods.selectExpr(
        "app_id",
        "run_no AS period_no",
        "Price",
        "started_at AS valid_from",
        "ended_at AS valid_to",
        "readings",
    )


def month_end_prices(updates: DataFrame) -> DataFrame:
    """Compute active listing counts and price statistics at the end of each UTC month.

    Uses each listing's last known price, however old. To avoid forward-filling every listing,
    this aggregates monthly deltas and forward-fills only the running listing count per price.
    """
    deltas = materialize(_compute_monthly_deltas(updates))
    feed_summary = deltas.selectExpr("max(month) AS last_month")
    price_window = "OVER (PARTITION BY Price ORDER BY month)"
    intervals = with_summary(deltas, "feed", feed_summary).selectExpr(
        "Price",
        "month",
        f"sum(change) {price_window} AS listings",
        f"coalesce(lead(month) {price_window} - 1, feed.last_month) AS last_month",
    )
    # Keep delisted listings under the null price so that every month has a row.
    monthly_counts = intervals.filter("listings > 0").selectExpr(
        "explode(sequence(month, last_month)) AS month",
        "listings",
        "IF(Price > 0, Price, NULL) AS paid_price",
        "IF(Price IS NULL, 0, listings) AS listed_games",
        "IF(Price = 0, listings, 0) AS free_games",
    )
    extra_aggs = {"listed_games": "sum", "free_games": "sum"}
    return compute_exact_stats(
        monthly_counts, ["month"], "price_paid", "paid_price", extra_aggs, "listings"
    ).select(
        month_start(col("month")).alias("month_start"),
        *extra_aggs,
        "avg_price_paid",
        "median_price_paid",
    )


def _compute_monthly_deltas(updates: DataFrame) -> DataFrame:
    """Compute the month-over-month change in the month-end listing count at each price."""
    day = utc_day(col("observed_at"))
    states = get_price_states(updates).withColumn(
        "month", months_since_epoch(year(day), month(day))
    )
    month_end_states = deduplicate_by_key(
        states, ["app_id", "month"], [desc(column) for column in UPDATE_ORDER]
    )
    # At most one row per listing and month remains, so hot listings do not skew this window.
    with_prior_price = month_end_states.selectExpr(
        "month",
        "Price",
        "lag(struct(Price)) OVER (PARTITION BY app_id ORDER BY month) AS prior",
    )
    deltas = with_prior_price.selectExpr(
        "month",
        "stack(2, Price, 1, prior.Price, IF(prior IS NULL, 0, -1)) AS (Price, change)",
    )
    return aggregate(deltas, ["Price", "month"], "sum(change) AS change")
