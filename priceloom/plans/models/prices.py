"""Predict a game's market price, to benchmark prices and impute unparseable ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from priceloom.functions.audience import owner_midpoint, parse_owner_range
from priceloom.functions.genres import known_genres
from priceloom.operators.regression import fit_ridge, predict
from priceloom.plans.models.features import labels, split_name, build_regression_terms
from priceloom.schema import require_columns
from priceloom.sources.workspace import materialize_as_table

# Fallback prediction when the training set is empty.
DEFAULT_PRICE = 9.99

_CATEGORICAL_FEATURES = {
    "year": "ReleaseYear",
    "month": "ReleaseMonth",
    "owners": "floor(ln(owners))",
}


def predict_prices(games: DataFrame) -> DataFrame:
    """Return a ``predicted_price``, rounded to the cent, for every paid or unpriced game.

    The model is a ridge regression of the log price on genres, release date, owners and review
    volume, plus a per-publisher effect with stronger shrinkage for publishers with fewer games.
    """
    eligible_games = require_columns(games, ["row_id"]).filter(
        "Price > 0 OR Price IS NULL"
    )
    parsed = eligible_games.withColumns(
        {
            "known": known_genres(col("Genres")),
            "owners": parse_owner_range(col("EstimatedOwners")),
        }
    )
    categories_sql = ", ".join(
        f"concat_ws(':', '{name}', {expr})"
        for name, expr in _CATEGORICAL_FEATURES.items()
    )
    game_features = materialize_as_table(
        parsed.withColumn("owners", owner_midpoint(col("owners"))).selectExpr(
            "Name",
            split_name("Price > 0", otherwise="unpriced"),
            "Price",
            "Publisher",
            "log1p(greatest(TotalReviews, 0)) AS log_reviews",
            f"{labels('genre', 'known')} AS genres",
            f"array({categories_sql}) AS categories",
        )
    )
    model_input = game_features.selectExpr(
        "*",
        build_regression_terms({"log_reviews": "log_reviews"}, "genres || categories"),
        "IF(split_name = 'train', ln(Price), NULL) AS target",
    )
    coefficients = fit_ridge(model_input.dropna(subset="target"), group="Publisher")
    price_sql = f"coalesce(exp(prediction), {DEFAULT_PRICE}D)"
    return model_input.join(
        predict(model_input, "Name", coefficients, "Publisher"), "Name", "left"
    ).selectExpr(
        "Name",
        "split_name",
        "Price",
        f"round(least(greatest({price_sql}, 0.01D), 1e12), 2) AS predicted_price",
    )
