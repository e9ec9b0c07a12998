"""A text classifier that predicts a probability for each domain."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from priceloom.llm.arrays import (
    to_text_buffer,
    to_struct_array,
    find_words,
    apply_text_udf,
)
from priceloom.llm.shared import Shared
from priceloom.llm.term_vectors import (
    NUM_TERMS,
    sample_labelled_documents,
    compute_term_weights,
)

_TRAINING_STEPS = 150
_REGULARIZATION = 1e-5


@dataclass(frozen=True)
class DomainModel:
    """Multinomial logistic regression on term weights."""

    domains: tuple[str, ...]
    coefficients: np.ndarray
    intercepts: np.ndarray

    def posteriors(self, term_weights: np.ndarray) -> np.ndarray:
        """Return one row of probabilities per document, with columns ordered as in ``domains``."""
        return _softmax(term_weights @ self.coefficients + self.intercepts)


def fit_domain_model(
    docs: DataFrame, domain_labels: DataFrame, max_examples: int = 4000
) -> DomainModel:
    """Fit a model on up to ``max_examples`` documents that have a ``domain`` in ``domain_labels``.

    Null labels and ids with conflicting labels are ignored. With no examples, ``domains`` is empty.
    """
    labels = domain_labels.selectExpr("doc_id", "string(domain) AS label")
    term_weights, sample_labels = sample_labelled_documents(docs, labels, max_examples)
    if not len(sample_labels):
        return DomainModel((), np.zeros((NUM_TERMS, 0)), np.zeros(0))
    domains, class_indices = np.unique(sample_labels, return_inverse=True)
    targets = np.eye(len(domains), dtype=np.float32)[class_indices]
    feature_means = term_weights.mean(axis=0)
    # With a small constant feature, the loss has curvature below 1/2, so a step size of 2 is safe.
    features = np.hstack(
        [term_weights - feature_means, np.full((len(term_weights), 1), 0.5, np.float32)]
    )
    params = lookahead = np.zeros((NUM_TERMS + 1, len(domains)), np.float32)
    for step in range(_TRAINING_STEPS):
        gradient = (
            features.T @ (_softmax(features @ lookahead) - targets) / len(targets)
            + _REGULARIZATION * lookahead
        )
        prev_params = params
        params = lookahead - 2 * gradient
        lookahead = params + step / (step + 3) * (params - prev_params)
    return DomainModel(
        tuple(domains), params[:-1], params[-1] / 2 - feature_means @ params[:-1]
    )


def predict_domain_posteriors(
    spark: SparkSession, text_col: str, model: DomainModel
) -> Column:
    """Return a struct column of ``n_words`` and ``posteriors``. Null text is treated as empty."""
    shared_model = Shared(spark, model)

    def classify_batch(strings: pa.Array) -> pa.Array:
        texts = to_text_buffer(strings)
        words = find_words(texts)
        posteriors = shared_model.value.posteriors(compute_term_weights(texts, words))
        offsets = np.arange(len(strings) + 1, dtype=np.int32) * posteriors.shape[1]
        posterior_lists = pa.ListArray.from_arrays(
            offsets, posteriors.ravel().astype(np.float32)
        )
        return to_struct_array(n_words=words.counts, posteriors=posterior_lists)

    return apply_text_udf(
        classify_batch, text_col, "n_words long, posteriors array<float>"
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
