"""Discount episodes and their effect on a listing's review rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from priceloom.functions.dates import MICROS_PER_DAY
from priceloom.functions.numbers import parse_number
from priceloom.functions.prices import parse_price
from priceloom.operators.joins import join_lookup
from priceloom.operators.running import OrderedGroups
from priceloom.operators.runs import aggregate_runs
from priceloom.operators.tables import aggregate
from priceloom.plans.history.feed import UPDATE_ORDER, filter_with_id_and_timestamp


def get_paid_observations(updates: DataFrame, *extra_columns: Column) -> OrderedGroups:
    """Return each listing's ordered observations with a price above 0, adding ``regular_price``.

    The regular price is the most frequently observed one, with ties going to the highest.
    """
    listed = filter_with_id_and_timestamp(updates).filter("delisted IS NOT TRUE")
    price = parse_price(col("price")).alias("price")
    paid = listed.select("app_id", *UPDATE_ORDER, price, *extra_columns).filter(
        "price > 0"
    )
    ordered = OrderedGroups.of(paid.distinct(), ["app_id"], UPDATE_ORDER)
    regular_prices = aggregate(
        aggregate(ordered.rows, ["app_id", "price"], "count(*) AS times"),
        ["app_id"],
        "max(struct(times, price)).price AS regular_price",
        "sum(times) AS app_readings",
    )
    return ordered.with_rows(
        join_lookup(ordered.rows, regular_prices, ["app_id"], matches="app_readings")
    )


def find_discount_episodes(updates: DataFrame) -> DataFrame:
    """Find each listing's maximal runs of consecutive observations below the regular price."""
    observations = get_paid_observations(updates)
    flagged = observations.rows.selectExpr(
        "*", "IF(price < regular_price, true, NULL) AS on_sale"
    )
    episodes = aggregate_runs(
        observations.with_rows(flagged),
        "on_sale",
        "observed_at",
        regular_price="min(regular_price)",
        lowest_price="min(price)",
        readings="count(*)",
    )
    return episodes.withColumnRenamed("run_no", "episode_no")


def build_review_intervals(updates: DataFrame) -> DataFrame:
    """Build the intervals between a listing's consecutive observations with valid review counts.

    Each has its duration in ``micros``, its ``gain`` in reviews, the ``price`` at its start, and
    whether that price was ``discounted``.
    """
    review_counts = (
        parse_number(col(column)).alias(column) for column in ("positive", "negative")
    )
    observations = get_paid_observations(updates, *review_counts)
    with_totals = observations.rows.filter(
        "positive >= 0 AND negative >= 0"
    ).selectExpr(
        "*",
        "try_add(try_cast(positive AS bigint), try_cast(negative AS bigint)) AS total",
    )
    with_prior = observations.with_rows(with_totals).running(
        last_before={"prior": "struct(observed_at, price, total)"}
    )
    return with_prior.filter("prior IS NOT NULL").selectExpr(
        "app_id",
        "regular_price",
        "prior.price AS price",
        "prior.price < regular_price AS discounted",
        "unix_micros(observed_at) - unix_micros(prior.observed_at) AS micros",
        "total - prior.total AS gain",
    )


def compute_review_lift(updates: DataFrame) -> DataFrame:
    """Compute each listing's ratio of daily review gain when discounted to that when not."""
    totals = aggregate(
        build_review_intervals(updates),
        ["app_id"],
        f"sum(IF(discounted, micros, 0)) / {MICROS_PER_DAY} AS days_discounted",
        f"sum(IF(discounted, 0, micros)) / {MICROS_PER_DAY} AS days_regular",
        "try_sum(IF(discounted, gain, 0)) AS gain_discounted",
        "try_sum(IF(discounted, 0, gain)) AS gain_regular",
    )
    return totals.selectExpr(
        "*",
        """CASE WHEN days_discounted > 0 AND days_regular > 0 AND gain_regular > 0
           THEN (gain_discounted / days_discounted) / (gain_regular / days_regular) END AS lift""",
    )
