"""Sampling rates for a target domain mix under probabilistic domain membership.

A document with ``t`` tokens, posteriors ``p`` and rate ``r`` is expected to add ``r * t * p[d]``
tokens to domain ``d``. Accelerated projected gradient descent minimises the squared error between
these totals and their targets, scaled by each domain's available tokens.

Each rate depends only on the document's posteriors and a short gradient history. Each step is
therefore one aggregation over a narrow table, and no rates are stored or shuffled between steps.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    floor,
    get,
    greatest,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    sign,
    xxhash64,
)

from priceloom.llm.corpus import (
    materialize_in_small_batches,
    text_hash,
    replicate_documents,
)
from priceloom.llm.domains import DomainModel, predict_domain_posteriors

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix with relative domain ``weights`` and ``budget`` times the corpus's tokens.

    ``max_rate`` caps each document's sampling rate. The solver converges when no domain total
    changes by more than ``tolerance`` times the token budget in one step. A warning is logged if
    it reaches ``max_steps`` first.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    tolerance: float = 2e-4
    max_steps: int = 200

    def __post_init__(self) -> None:
        weights = self.weights.values()
        if (
            min(weights, default=-1) < 0
            or min(sum(weights), self.budget, self.max_rate) <= 0
        ):
            raise ValueError(f"Weights cannot be negative, nor a mix empty: {self}")


@dataclass(frozen=True)
class DescentHistory:
    """Solver history: the uniform initial rate and each step's per-domain gradient and momentum."""

    start: float
    max_rate: float
    steps: tuple[tuple[np.ndarray, float], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute document rates by replaying the steps, clipping to [0, max_rate] after each."""
        prev_rates = rates = np.full(len(posteriors), self.start)
        for gradient, momentum in self.steps:
            unclipped = rates + momentum * (rates - prev_rates) - posteriors @ gradient
            prev_rates = rates
            rates = unclipped.clip(0, self.max_rate)
        return rates


def compute_mixing_rates(
    docs: DataFrame,
    model: DomainModel,
    settings: MixSettings,
    tokens: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` for each input row.

    Token counts default to word counts unless ``tokens`` names a count column. ``copies`` is the
    rate stochastically rounded using a document hash, so its expected value equals the rate.
    ``domain`` is the most probable domain. Domains without a weight have a target of 0, and weights
    of domains missing from the model are redistributed among the rest. If no weight remains, rates
    are uniform. Infeasible targets are approximated as closely as the rate bounds allow.

    Null texts and texts without tokens get a rate of 0. Duplicate rows are all counted and get the
    same result. Empty input returns no rows, and other columns are ignored.
    """
    prediction = predict_domain_posteriors(docs.sparkSession, "text", model).alias(
        "member"
    )
    token_count = greatest(col(tokens).cast("long"), lit(0)) if tokens else lit(None)
    classified = docs.select(
        "doc_id", text_hash(), prediction, token_count.alias("given")
    ).selectExpr(
        "doc_id",
        "text_hash",
        "coalesce(given, member.n_words) AS n_tokens",
        "member.posteriors",
    )
    classified = materialize_in_small_batches(classified)
    weights = np.array([settings.weights.get(domain, 0.0) for domain in model.domains])
    history = fit_rates(classified, weights, settings)

    def compute_rates(posteriors: pa.Array) -> pa.Array:
        return pa.array(history.rates(_to_matrix(posteriors)).round(9))

    # Mark the UDF nondeterministic, or a filter on the rate would start a second worker per task.
    rate = arrow_udf(compute_rates, "double").asNondeterministic()("posteriors") * sign(
        "n_tokens"
    )
    uniform_sample = (
        shiftrightunsigned(xxhash64(lit(settings.seed), "doc_id", "text_hash"), 24)
        / 2**40
    )
    domain_names = array(*map(lit, model.domains)).cast("array<string>")
    top_domain_index = expr(
        "int(array_position(posteriors, array_max(posteriors))) - 1"
    )
    return classified.withColumn("rate", rate).select(
        "doc_id",
        get(domain_names, top_domain_index).alias("domain"),
        map_from_arrays(domain_names, "posteriors").alias("posteriors"),
        "n_tokens",
        "rate",
        floor(col("rate") + uniform_sample).cast("int").alias("copies"),
        "text_hash",
    )


def mix_documents(
    docs: DataFrame, model: DomainModel, settings: MixSettings
) -> DataFrame:
    """Resample ``docs`` to match the target domain mix, preserving all columns."""
    return replicate_documents(docs, compute_mixing_rates(docs, model, settings))


def fit_rates(
    classified: DataFrame, weights: np.ndarray, settings: MixSettings
) -> DescentHistory:
    """Run gradient descent until domain totals from ``n_tokens`` and ``posteriors`` converge."""
    history = DescentHistory(
        float(min(settings.budget, settings.max_rate)), settings.max_rate
    )
    available_tokens = _compute_domain_totals(
        classified, replace(history, start=1.0), len(weights)
    )
    if not weights.sum() or not available_tokens.sum():
        return history
    token_budget = settings.budget * available_tokens.sum()
    targets = token_budget * weights / weights.sum()
    # Scaling by the available tokens bounds the curvature by 1, so a step size of 1 is safe.
    scale = 1 / np.maximum(available_tokens, 1e-9 * token_budget)

    prev_totals = totals = history.start * available_tokens
    steps_since_restart = 0
    for _ in range(settings.max_steps):
        momentum = steps_since_restart / (steps_since_restart + 3)
        gradient = scale * (totals + momentum * (totals - prev_totals) - targets)
        history = replace(history, steps=(*history.steps, (gradient, momentum)))
        prev_totals = totals
        totals = _compute_domain_totals(classified, history, len(weights))
        if np.abs(totals - prev_totals).max() <= settings.tolerance * token_budget:
            return history
        has_improved = (
            scale @ (totals - targets) ** 2 < scale @ (prev_totals - targets) ** 2
        )
        steps_since_restart = steps_since_restart + 1 if has_improved else 0
    logger.warning(
        "The mix has not settled: totals %s for the targets %s", totals, targets
    )
    return history


def _compute_domain_totals(
    classified: DataFrame, history: DescentHistory, num_domains: int
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_domains)
        for batch in batches:
            posteriors = _to_matrix(batch["posteriors"])
            sums += (
                history.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch({"domain": np.arange(num_domains), "tokens": sums})

    rows = classified.select("n_tokens", "posteriors")
    by_domain = rows.mapInArrow(
        compute_partial_sums, "domain long, tokens double"
    ).groupBy("domain")
    return np.array([total for _, total in sorted(by_domain.sum("tokens").collect())])


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    values = list_array.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))
