"""Predict each game's genre from its description tokens, publisher and price band.

The model is naive Bayes trained on multi-label data. It is stored as a table with one sparse vector
per feature (the ``clue`` column), so the vocabulary size is unbounded. A feature penalises equally
all genres it never co-occurs with, so weights are relative to that baseline and those genres can be
omitted without losing information.

Frequent features co-occur with nearly every genre, so their long vectors are broadcast to the
executors. All other features are joined to their games. Each game's scores are summed within a
single task, without exploding to one row per genre.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    lower,
    regexp_extract_all,
)

from priceloom.functions.genres import known_genres
from priceloom.functions.prices import price_band
from priceloom.operators.joins import join_lookup
from priceloom.operators.tables import aggregate
from priceloom.plans.models.features import split_name
from priceloom.sources.workspace import materialize_as_table

# Prior strength, in games, for smoothing a feature's genre distribution toward the global one.
PRIOR_GAMES = 5
# Maximum number of (frequent feature, genre) weights broadcast to a worker, at eight bytes each.
BROADCAST_CELLS = 1 << 21
# Number of (game, genre) pairs that a task scores per batch.
SCORED_CELLS = 1 << 16

# Sentinel feature added to every game, so the co-occurrence table also holds the genre totals.
_WILDCARD = "''"


def predict_genres(
    games: DataFrame, broadcast_cells: int = BROADCAST_CELLS
) -> DataFrame:
    """Return each game's most likely ``predicted_genre``. ``games`` must include ``about``."""
    tokenized = games.withColumns(
        {
            "known": known_genres(col("Genres")),
            "band": price_band(col("Price")),
            "words": regexp_extract_all(lower("about"), lit(r"\p{L}+"), 0),
        }
    )
    extra_features_sql = (
        f"array({_WILDCARD}, 'publisher:' || Publisher, 'band:' || band)"
    )
    game_features = materialize_as_table(
        tokenized.selectExpr(
            "Name",
            split_name("size(known) > 0"),
            "known",
            f"array_union(coalesce(words, array()), {extra_features_sql}) AS clues",
        )
    )
    training = game_features.filter("split_name = 'train'")
    model = materialize_as_table(_count_cooccurrences(training))
    genre_counts = model.filter(f"clue = {_WILDCARD}").selectExpr("inline(vector)")
    genre_priors = genre_counts.selectExpr(
        "genre", f"together / {training.count() + 1} AS usual"
    )

    feature_counts = model.filter(f"clue != {_WILDCARD}")
    max_broadcast_features = broadcast_cells // max(genre_counts.count(), 1)
    ranked = feature_counts.select("clue", "uses").orderBy(desc("uses"), "clue")
    top_features = materialize_as_table(
        ranked.limit(max_broadcast_features).select("clue")
    )
    frequent, rare = (
        feature_counts.join(broadcast(top_features), "clue", how)
        for how in ("semi", "anti")
    )

    exploded = game_features.selectExpr("Name", "split_name", "explode(clues) AS clue")
    joined = join_lookup(
        exploded.join(broadcast(top_features), "clue", "anti"),
        rare.drop("uses"),
        ["clue"],
    )
    scoring_input = aggregate(
        game_features.unionByName(joined, allowMissingColumns=True),
        ["Name", "split_name"],
        "flatten(collect_list(clues)) AS clues",
        "flatten(collect_list(vector)) AS vector",
    )
    prediction = _most_likely_genre(genre_priors, frequent).alias("predicted_genre")
    return scoring_input.select("Name", "split_name", prediction)


def _count_cooccurrences(training: DataFrame) -> DataFrame:
    """Return a sparse ``vector`` of genre co-occurrence counts for each feature (``clue``)."""
    feature_genre_pairs = training.selectExpr(
        "known", "explode(clues) AS clue"
    ).selectExpr("clue", "explode(known) AS genre")
    return aggregate(
        aggregate(feature_genre_pairs, ["clue", "genre"], "count(*) AS together"),
        ["clue"],
        "sum(together) AS uses",
        "collect_list(struct(genre, together)) AS vector",
    )


def _most_likely_genre(genre_priors: DataFrame, frequent_features: DataFrame) -> Column:
    """Return the top genre, scored on the frequent ``clues`` and the rare features' ``vector``."""
    # Sort descending so that ties resolve to the last genre by name.
    sorted_priors = genre_priors.toArrow().sort_by([("genre", "descending")])
    if not len(sorted_priors):
        return lit(None).cast("string")
    genres = sorted_priors["genre"].combine_chunks()
    priors = sorted_priors["usual"].to_numpy()
    batch_size = max(SCORED_CELLS // len(genres), 1)

    def to_sparse_weights(
        vectors: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entries = vectors.flatten()
        row_idx = np.repeat(np.arange(len(vectors)), vectors.value_lengths())
        genre_idx = pc.index_in(entries.field("genre"), genres).to_numpy()
        counts = entries.field("together").to_numpy()
        return row_idx, genre_idx, np.log1p(counts / (PRIOR_GAMES * priors[genre_idx]))

    frequent_table = frequent_features.toArrow()
    # The last row stays zero and is used for any feature outside the broadcast vocabulary.
    matrix = np.zeros((len(frequent_table) + 1, len(genres)))
    row_idx, genre_idx, frequent_weights = to_sparse_weights(
        frequent_table["vector"].combine_chunks()
    )
    matrix[row_idx, genre_idx] = frequent_weights
    broadcast_model = genre_priors.sparkSession.sparkContext.broadcast(
        (frequent_table["clue"].combine_chunks(), matrix)
    )

    @arrow_udf("string")
    def predict_genre(features: pa.Array, vectors: pa.Array) -> pa.Array:
        vocabulary, weights = broadcast_model.value
        feature_idx = (
            pc.index_in(features.flatten(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        lengths = features.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        best_idx = np.zeros(len(lengths), np.int64)
        game_idx, genre_idx, rare_weights = to_sparse_weights(vectors)
        for start in range(0, len(lengths), batch_size):
            # Sort by descending feature count so that games with an n-th feature form a prefix.
            order = start + np.argsort(-lengths[start : start + batch_size])
            scores = np.tile(np.log(priors), (len(order), 1))
            game_counts = np.searchsorted(
                -lengths[order], -np.arange(lengths[order[0]])
            )
            for position, count in enumerate(game_counts):
                scores[:count] += weights[
                    feature_idx[offsets[order[:count]] + position]
                ]
            batch = slice(*game_idx.searchsorted([start, start + batch_size]))
            np.add.at(
                scores,
                (np.argsort(order)[game_idx[batch] - start], genre_idx[batch]),
                rare_weights[batch],
            )
            # Single precision masks summation-order noise, keeping tie-breaking deterministic.
            best_idx[order] = scores.astype(np.float32).argmax(axis=1)
        return genres.take(best_idx)

    return predict_genre("clues", "vector")
