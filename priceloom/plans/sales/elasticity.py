"""Estimate the price elasticity of unit sales for each genre.

Units are modelled as proportional to a power of the price, with a fixed effect for each listing and
month. Conditioning on the monthly total leaves only the daily shares to explain, which controls for
popularity, seasonality and launches. The exponent (the elasticity) has a standard normal prior.
"""

from pyspark.sql import DataFrame

from priceloom.operators.genres import explode_distinct_genres
from priceloom.operators.joins import join_lookup, join_metrics
from priceloom.operators.tables import aggregate
from priceloom.plans.sales.days import aggregate_by_month_and_price
from priceloom.sources.workspace import materialize_as_table, materialize_with_stats

TOLERANCE = 1e-7


def estimate_genre_elasticities(
    daily_sales: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return listing, day and unit totals and the ``elasticity`` for each genre with paid sales."""
    monthly_sales = aggregate(
        aggregate_by_month_and_price(daily_sales.filter("price_cents > 0")),
        ["app_id", "month_start"],
        "sum(days) AS days",
        "try_sum(units) AS units",
        "collect_list(struct(ln(price_cents) AS x, days, units)) AS prices",
    )
    sales_with_genres = monthly_sales.join(
        listings.select("app_id", "Genres"), "app_id"
    )
    genre_sales = explode_distinct_genres(materialize_as_table(sales_with_genres))
    totals = aggregate(
        genre_sales,
        ["Genre"],
        "count(DISTINCT app_id) AS listings",
        "sum(days) AS sales_days",
        "try_sum(units) AS units",
    )
    elasticities = _maximise_likelihood(
        genre_sales.filter("size(prices) > 1 AND units > 0")
    )
    return join_metrics(totals, ["Genre"], elasticities).fillna({"elasticity": 0.0})


def _maximise_likelihood(monthly_sales: DataFrame) -> DataFrame:
    """Run Newton's method for all genres at once. Each iteration reads only unconverged genres."""
    initial = monthly_sales.selectExpr(
        "*", "0D AS b", "double('-inf') AS low", "double('inf') AS high"
    )
    state = materialize_with_stats(_run_newton_step(initial))
    while not (unconverged := state.table.filter("NOT settled")).isEmpty():
        updated = _run_newton_step(
            join_lookup(
                monthly_sales, state._replace(table=unconverged), ["Genre"], matches="n"
            )
        )
        state = materialize_with_stats(
            updated.unionByName(state.table.filter("settled"))
        )
    return state.table.selectExpr("Genre", "b AS elasticity")


def _run_newton_step(monthly_sales: DataFrame) -> DataFrame:
    """Step each genre's estimate ``b`` toward the optimum, bracketed by ``low`` and ``high``."""

    def sum_over_prices(term: str) -> str:
        return f"aggregate(prices, 0D, (sum, p) -> sum + {term})"

    # Shift log prices by the one with the largest exponent so that exp() cannot overflow.
    with_offset = monthly_sales.selectExpr(
        "*", "IF(b > 0, array_max(prices.x), array_min(prices.x)) AS top"
    )
    weight_sql = "p.days * exp(b * (p.x - top))"
    moments = with_offset.selectExpr(
        "*",
        *(
            f"{sum_over_prices(f'{weight_sql} * power(p.x - top, {order})')} AS m{order}"
            for order in range(3)
        ),
        f"{sum_over_prices('p.units * (p.x - top)')} AS observed",
    )
    derivatives = aggregate(
        moments,
        ["Genre", "b", "low", "high"],
        "count(*) AS n",
        "sum(observed - units * m1 / m0) - b AS slope",
        "sum(units * greatest(m2 / m0 - power(m1 / m0, 2), 0)) + 1 AS curvature",
    )
    bracketed = derivatives.selectExpr(
        "* EXCEPT (low, high)",
        "IF(slope > 0, b, low) AS low",
        "IF(slope < 0, b, high) AS high",
        "slope / curvature AS step",
    )
    # A step spanning nearly the whole bracket could oscillate, so fall back to bisection.
    return bracketed.selectExpr(
        *("Genre", "n", "low", "high"),
        "IF(abs(step) > 0.9 * (high - low), (low + high) / 2, b + step) AS b",
        f"least(abs(step), high - low) < {TOLERANCE} AS settled",
    )
