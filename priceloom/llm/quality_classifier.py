"""Document quality scoring with k-nearest-neighbour voting in a latent semantic space."""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from priceloom.llm.arrays import to_text_buffer, find_words, apply_text_udf
from priceloom.llm.shared import Shared
from priceloom.llm.term_vectors import (
    NUM_TERMS,
    sample_labelled_documents,
    compute_term_weights,
)

# Similarities within this tolerance are ties: they differ only by floating-point summation order.
_TIE_TOLERANCE = 1e-9
# Number of document-example cosine similarities to compute per block.
_COSINES_PER_BLOCK = 1 << 19
_POWER_ITERATIONS = 4


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model with labelled unit-norm ``examples`` and a term-to-latent ``projection``."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, term_weights: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each document's nearest neighbours."""
        scores = np.full(
            len(term_weights), self.labels.mean() if len(self.labels) else 0.5
        )
        vectors = _normalize_rows(term_weights @ self.projection)
        k = min(self.neighbours, len(self.labels))
        block_size = max(_COSINES_PER_BLOCK // max(len(self.labels), 1), 1)
        for start in range(0, len(vectors) if k else 0, block_size):
            similarities = vectors[start : start + block_size] @ self.examples.T
            thresholds = np.partition(similarities, -k, axis=1)[:, -k] - _TIE_TOLERANCE
            top_indices = np.flatnonzero(
                similarities > np.maximum(thresholds, _TIE_TOLERANCE)[:, None]
            )
            (rows, example_ids), votes = (
                np.divmod(top_indices, len(self.labels)),
                similarities.ravel()[top_indices],
            )
            total_votes = np.bincount(rows, votes, len(similarities))
            positive_votes = np.bincount(
                rows, votes * self.labels[example_ids], len(similarities)
            )
            np.divide(
                positive_votes,
                total_votes,
                out=scores[start : start + block_size],
                where=total_votes > 0,
            )
        return np.where(term_weights.any(axis=1), scores.round(9), 0.0)


def fit_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    dimensions: int = 64,
    neighbours: int = 9,
) -> NeighbourModel:
    """Fit a latent semantic space on up to ``max_examples`` labelled documents and embed them.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Other values and ids with conflicting labels
    are ignored. The model stores ``dimensions`` values per example and per term: 5 MB by default.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "double(quality) AS label"
    )
    term_weights, example_labels = sample_labelled_documents(
        docs, valid_labels, max_examples
    )
    entropy_weights = _compute_entropy_weights(term_weights)
    projection = entropy_weights[:, None] * _compute_top_singular_vectors(
        term_weights * entropy_weights, dimensions
    )
    examples = _normalize_rows(np.float64(term_weights @ projection))
    return NeighbourModel(np.float64(projection), examples, example_labels, neighbours)


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Add a quality ``score`` in [0, 1] that depends only on the text, without a shuffle.

    All examples tied with the k-th neighbour vote. Texts that are null or under three bytes score
    0. Texts with no similar example get the mean label, or 0.5 if the model has no examples.
    Duplicate rows get equal scores, and an existing ``score`` column is overwritten.
    """
    shared_model = Shared(docs.sparkSession, model)

    def score_batch(strings: pa.Array) -> pa.Array:
        texts = to_text_buffer(strings)
        return pa.array(
            shared_model.value.vote(compute_term_weights(texts, find_words(texts)))
        )

    return docs.withColumn("score", apply_text_udf(score_batch, "text", "double"))


def _compute_entropy_weights(term_weights: np.ndarray) -> np.ndarray:
    """Weight each term by entropy: near 0 if uniform across examples, 1 if unique to one."""
    probabilities = np.square(term_weights)
    probabilities /= np.maximum(probabilities.sum(axis=0), 1e-30)
    entropies = -np.einsum("dt,dt->t", probabilities, np.log(probabilities + 1e-30))
    return 1 - entropies / log(len(term_weights) + 2)


def _compute_top_singular_vectors(matrix: np.ndarray, rank: int) -> np.ndarray:
    """Compute top right singular vectors by randomised subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal((NUM_TERMS, rank + 10), np.float32)
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    reduced = matrix @ basis
    return basis @ np.linalg.eigh(reduced.T @ reduced).eigenvectors[:, ::-1][:, :rank]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
