"""Recommend the launch price and release season that would have maximised a game's revenue.

Games are segmented by genre and owner tier (order of magnitude of the owner count). The segment's
median price anchors the recommendation, and its discount response adjusts it up or down.

New reviews are a proxy for unit sales. Demand is assumed to be linear and non-increasing in price:
a fractional price cut ``d`` lifts sales by ``sensitivity * d``. The estimates are associations in
observational data, not experimental results.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from priceloom.functions.audience import owner_midpoint, parse_owner_range
from priceloom.functions.dates import SEASONS
from priceloom.functions.genres import genres_or_unknown
from priceloom.functions.predicates import is_paid
from priceloom.operators.joins import join_lookup, join_metrics
from priceloom.operators.statistics import compute_exact_stats
from priceloom.operators.tables import aggregate, with_summary
from priceloom.plans.history.discounts import build_review_intervals
from priceloom.plans.models.features import split_name
from priceloom.sources.workspace import materialize_as_table

# Prior strengths. PRIOR_LISTINGS shrinks segment estimates toward the genre, and genre estimates
# toward the market. PRIOR_GAMES shrinks seasonal effects toward zero.
PRIOR_LISTINGS = 20
PRIOR_GAMES = 200
# Demand is linear only near observed prices, so a relative change d is penalised by this times d^2.
UNCERTAINTY_PENALTY = 2.0
# Weight of a game's own price when it is near the anchor. It decays with the squared log distance,
# so an incorrectly parsed price has almost no influence.
OWN_PRICE_WEIGHT = 0.7

# Sentinel genre and tier for the market-level and genre-level rollups.
_ANY_GENRE, _ANY_TIER = "''", -9
_SEGMENT_KEYS = ["Genre", "tier"]


def recommend(games: DataFrame, updates: DataFrame) -> DataFrame:
    """Recommend a price and season per paid game. ``games`` joins to ``updates`` on ``app_id``.

    ``revenue_factor`` is relative to launching at the ``reference_price`` in the game's actual
    season; ``expected_revenue`` is null without an owner count. The ``test`` split is excluded from
    training. For games that were discounted, ``observed_lift`` and ``predicted_lift`` give the
    relative increase in review rate, which :func:`evaluate_recommendations` compares.
    """
    game_features = materialize_as_table(_build_game_features(games, updates))
    game_genres = game_features.selectExpr("*", "explode(genres) AS Genre").drop(
        "genres"
    )
    training = game_features.filter("split_name = 'train'")
    segment_stats, market_stats = _compute_segment_stats(training)
    model = join_metrics(segment_stats, ["Genre"], _estimate_season_effects(training))
    game_estimates = aggregate(
        join_lookup(game_genres, model, ["Genre"], "left", matches="games"),
        [column for column in game_genres.columns if column != "Genre"],
        "avg(coalesce(tiers[tier], whole).log_price) AS log_price",
        "avg(coalesce(tiers[tier], whole).sensitivity) AS measured",
        *(f"avg(coalesce({season}, 0)) AS {season}" for season in SEASONS),
    )
    seasons_sql = ", ".join(
        f"struct({season} AS effect, ReleaseSeason <=> '{season}' AS is_own, '{season}' AS name)"
        for season in SEASONS
    )
    with_anchor_price = with_summary(game_estimates, "market", market_stats).selectExpr(
        "*",
        "coalesce(exp(log_price), exp(market.log_price), Price) AS anchor",
        "greatest(coalesce(measured, market.sensitivity, 1), 0) AS sensitivity",
        f"array({seasons_sql}) AS seasons",
    )
    log_ratio_sql = "(ln(Price) - ln(anchor))"
    recommendations = with_anchor_price.selectExpr(
        "*",
        f"anchor * exp({OWN_PRICE_WEIGHT}D * {log_ratio_sql} / (1 + power({log_ratio_sql}, 2))) AS reference",
        f"1 + (1 - sensitivity) / (2 * (sensitivity + {UNCERTAINTY_PENALTY}D)) AS factor",
        "array_max(seasons).effect - get(filter(seasons, s -> s.is_own), 0).effect AS season_gain",
    )
    revenue_factor_sql = (
        "factor * (1 + sensitivity * (1 - factor)) * exp(coalesce(season_gain, 0))"
    )
    return recommendations.selectExpr(
        "Name",
        "split_name",
        "Price",
        "ReleaseSeason",
        "reference AS reference_price",
        "sensitivity AS price_sensitivity",
        "greatest(round(reference * factor, 2), 0.01D) AS recommended_price",
        "array_max(seasons).name AS recommended_season",
        f"{revenue_factor_sql} AS revenue_factor",
        f"{revenue_factor_sql} * reference * owners AS expected_revenue",
        "observed_lift",
        "sensitivity * depth AS predicted_lift",
    )


def evaluate_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return one row with the test-split MAE of the predicted lift and of a zero-lift baseline."""
    return recommendations.filter(
        "split_name = 'test' AND observed_lift IS NOT NULL"
    ).selectExpr(
        "count(*) AS listings",
        "avg(abs(observed_lift - predicted_lift)) AS error",
        "avg(abs(observed_lift)) AS baseline_error",
    )


def _build_game_features(games: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each paid game with its genres, owner ``tier`` and discount response."""
    paid_games = games.filter(is_paid()).withColumn(
        "range", parse_owner_range(col("EstimatedOwners"))
    )
    game_features = paid_games.select(
        *("Name", "app_id", "Price", "ReleaseYear", "ReleaseSeason"),
        expr(split_name("true")),
        genres_or_unknown(col("Genres")).alias("genres"),
        owner_midpoint(col("range")).alias("owners"),
    ).selectExpr("*", "coalesce(int(log10(owners)), -1) AS tier")
    return join_lookup(
        game_features, _compute_discount_responses(updates), ["app_id"], "left"
    ).drop("app_id")


def _compute_discount_responses(updates: DataFrame) -> DataFrame:
    """Compute each listing's review uplift (``extra``) and weighted discount (``given_up``)."""
    listing_totals = aggregate(
        build_review_intervals(updates),
        ["app_id"],
        "sum(IF(discounted, double(micros), 0)) AS sale_time",
        "sum(IF(discounted, 0, double(micros))) AS usual_time",
        "greatest(sum(IF(discounted, double(gain), 0)), 0) AS sale_gain",
        "greatest(sum(IF(discounted, 0, double(gain))), 0) AS usual_gain",
        "sum(IF(discounted, micros * (1 - price / regular_price), 0)) AS depth_time",
    ).filter("sale_time > 0 AND usual_time > 0 AND sale_gain + usual_gain > 0")
    # Each listing is its own baseline, and the square root keeps bestsellers from dominating.
    scale_sql = "((sale_time + usual_time) * sqrt(sale_gain + usual_gain))"
    return listing_totals.selectExpr(
        "app_id",
        f"(sale_gain * usual_time - usual_gain * sale_time) / {scale_sql} AS extra",
        f"usual_gain * depth_time / {scale_sql} AS given_up",
        "depth_time / sale_time AS depth",
        "try_divide(sale_gain * usual_time, usual_gain * sale_time) - 1 AS observed_lift",
    )


def _compute_segment_stats(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return log price and sensitivity per genre (overall and by tier) and for the whole market."""
    rollup_rows = training.selectExpr(
        "*", f"explode(array_append(genres, {_ANY_GENRE})) AS Genre"
    ).selectExpr(
        *("Genre", "Price", "extra", "given_up", "int(extra IS NOT NULL) AS listings"),
        f"explode(array(tier, {_ANY_TIER})) AS tier",
    )
    sums = dict.fromkeys(["extra", "given_up", "listings"], "sum")
    segment_stats = materialize_as_table(
        compute_exact_stats(
            rollup_rows, _SEGMENT_KEYS, "price", "Price", sums
        ).selectExpr(
            *_SEGMENT_KEYS,
            "games_count",
            "listings",
            "ln(median_price) AS log_price",
            "try_divide(extra, given_up) AS sensitivity",
        )
    )
    # Without discount data, sensitivity defaults to 1, where no price change increases revenue.
    market_stats = segment_stats.filter(
        f"Genre = {_ANY_GENRE} AND tier = {_ANY_TIER}"
    ).selectExpr("log_price", "coalesce(sensitivity, 1) AS sensitivity")
    genre_prior_sql = f"max(IF(tier = {_ANY_TIER}, {_shrink_toward_prior('market')}, NULL)) OVER (PARTITION BY Genre)"
    genre_stats = aggregate(
        with_summary(segment_stats, "market", market_stats).selectExpr(
            "*", f"{genre_prior_sql} AS whole"
        ),
        ["Genre"],
        "max(games_count) AS games",
        "max(whole) AS whole",
        f"map_from_entries(collect_list(struct(tier, {_shrink_toward_prior('whole')}))) AS tiers",
    )
    return genre_stats, market_stats


def _shrink_toward_prior(prior: str) -> str:
    """Build SQL that shrinks estimates toward the ``prior`` struct, more so for small samples."""
    fields = (
        f"{prior}.{metric} + coalesce(({metric} - {prior}.{metric}) * {n} / ({n} + {PRIOR_LISTINGS}), 0)"
        f" AS {metric}"
        for metric, n in (("log_price", "games_count"), ("sensitivity", "listings"))
    )
    return f"struct({', '.join(fields)})"


def _estimate_season_effects(training: DataFrame) -> DataFrame:
    """Estimate each season's effect on log owners per genre, relative to the release-year mean."""
    complete_rows = training.dropna(subset=["ReleaseSeason", "owners"])
    season_totals = aggregate(
        complete_rows.withColumn("Genre", explode("genres")),
        ["Genre", "ReleaseYear", "ReleaseSeason"],
        "count(*) AS n",
        "sum(ln(owners)) AS logs",
    )
    year_window = "OVER (PARTITION BY Genre, ReleaseYear)"
    season_filters = {
        season: f"FILTER (WHERE ReleaseSeason = '{season}')" for season in SEASONS
    }
    return aggregate(
        season_totals.selectExpr(
            "*", f"logs - n * sum(logs) {year_window} / sum(n) {year_window} AS surplus"
        ),
        ["Genre"],
        *(
            f"round(sum(surplus) {filter_sql} / (sum(n) {filter_sql} + {PRIOR_GAMES}), 9) AS {season}"
            for season, filter_sql in season_filters.items()
        ),
    )
