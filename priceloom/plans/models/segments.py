"""Market segmentation by clustering rather than by fixed price bands."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from priceloom.functions.predicates import has_valid_price_and_reviews
from priceloom.sources.workspace import materialize

# K-means converges once no centroid moves by more than this many standard deviations.
CENTRE_TOLERANCE = 0.005
MAX_ITERATIONS = 200

logger = logging.getLogger(__name__)


def cluster_market_segments(
    games: DataFrame, segments: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each rated game a ``segment`` by k-means on log price, review ratio and log reviews."""
    output_columns = ["Name", "Price", "ReviewRatio", "TotalReviews"]
    rated_games = materialize(
        games.filter(has_valid_price_and_reviews()).select(*output_columns)
    )
    if rated_games.isEmpty():
        return rated_games.withColumn("segment", lit(0))
    feature_vector = array_to_vector(
        expr("array(log1p(Price), ReviewRatio, ln(TotalReviews))")
    )
    game_features = rated_games.withColumn("point", feature_vector)
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    kmeans = KMeans(
        k=segments,
        predictionCol="segment",
        tol=CENTRE_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        seed=seed,
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(game_features)
    if (iterations := model.stages[-1].summary.numIter) >= MAX_ITERATIONS:
        logger.warning(
            "The market segments were still moving after %d steps", iterations
        )
    return model.transform(game_features).select(*output_columns, "segment")
