"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The method is split fixed-sequence testing (Angelopoulos et al., "Learn then Test", 2021):

1. Cutoff levels for all rules, ordered from lenient to strict, are fitted on the documents
   labelled bad and a quarter of those labelled good.
2. The remaining good documents form the holdout set. Within each stratum, levels are tested in
   order with an exact binomial bound on the fraction of good documents rejected by any rule.
3. Each stratum uses the last level before its first failed test. Fixed-sequence testing needs no
   correction within a stratum; a Bonferroni correction is applied across strata.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    expr,
    get,
    lit,
    size,
    struct,
    when,
)

from priceloom.llm.corpus import materialize_in_small_batches, text_hash
from priceloom.llm.text_statistics import COUNT_COLUMNS, compute_text_counts
from priceloom.operators.joins import join_lookup
from priceloom.operators.tables import aggregate
from priceloom.sources.workspace import materialize_as_table

# Documents that are too short or mostly repetition are rejected regardless of calibration.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Each rule is a ratio in [0, 1], where higher is worse.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "exclamations": "n_exclamations / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "short_lines": "n_lines / greatest(n_words, 1)",
    "short_words": "n_words / greatest(word_chars, 1)",
    "long_words": "1 - n_words / greatest(word_chars, 1)",
}
# Cutoffs are in units of 1 / CUTOFF_STEPS. A cutoff of CUTOFF_STEPS disables the rule.
CUTOFF_STEPS = 200
# For each cutoff level, the number of bad documents a rule must reject per false rejection.
COST_RATIOS = (64, 16, 4, 2)


@dataclass(frozen=True)
class RiskLimit:
    """The maximum ``false_rejection`` rate per stratum, guaranteed at the given ``confidence``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def smallest_holdout(self, num_tests: int) -> int:
        """Return the minimum holdout size a stratum needs to pass one of ``num_tests`` tests."""
        return ceil(
            log((1 - self.confidence) / num_tests) / log1p(-self.false_rejection)
        )

    def is_met(self, num_rejected: int, holdout_size: int, num_tests: int) -> bool:
        """Return whether a Bonferroni-corrected binomial test shows that the limit is met."""
        p_value = binomial_cdf(num_rejected, holdout_size, self.false_rejection)
        return p_value <= (1 - self.confidence) / num_tests


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact probability of at most ``successes`` successes, computed in log space."""
    counts = np.arange(1, successes + 1)
    log_ratios = (
        np.log((trials - counts + 1) / counts) + log(probability) - log1p(-probability)
    )
    log_pmf = trials * log1p(-probability) + np.cumulative_sum(
        log_ratios, include_initial=True
    )
    return float(np.exp(np.logaddexp.reduce(log_pmf)))


def screen_documents(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed`` and ``kept`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) and is used in full. The guarantee
    covers documents that pass the base check. ``failed_rules`` lists the rules that reject a
    document, and ``level`` is the cutoff level selected for its stratum.

    Null text is treated as empty and fails the base check. Null stratum values form their own
    stratum. Strata with too few labels are pooled and share one guarantee. If no level passes
    calibration, e.g. without labels, ``level`` is 0 and only the base check applies. Null labels
    and ids with conflicting labels are ignored. A score equal to a cutoff passes. Duplicate rows
    are preserved in the output but deduplicated for calibration. Other columns are ignored.
    """
    stratum_key = struct(F.col(stratum).cast("string").alias("name")).alias("stratum")
    with_counts = docs.select(
        "doc_id", text_hash(), stratum_key, compute_text_counts("text").alias("counts")
    )
    text_stats = materialize_in_small_batches(
        with_counts.select("doc_id", "text_hash", "stratum", "counts.*")
    )
    scored = text_stats.selectExpr(
        "*",
        f"{BASE_FAILURE_CONDITION} AS base_failed",
        *(
            f"int(ceil({CUTOFF_STEPS} * ({score_sql}))) AS {rule}"
            for rule, score_sql in RULES.items()
        ),
    )

    labelled = _join_labels(scored.filter("NOT base_failed"), labels)
    is_holdout = expr("is_good AND pmod(xxhash64(doc_id), 4) != 0")
    cutoff_levels = fit_cutoff_levels(labelled.filter(~is_holdout))
    stratum_levels, pooled_level = calibrate_levels(
        labelled.filter(is_holdout), cutoff_levels, limit
    )

    no_rules = array().cast("array<string>")
    failures_by_level = array(
        no_rules, *(_get_failed_rules(cutoffs) for cutoffs in cutoff_levels)
    )
    return (
        join_lookup(scored, stratum_levels, ["stratum"], "left")
        .withColumn("level", coalesce("level", lit(pooled_level)))
        .withColumn("failed_rules", get(failures_by_level, "level"))
        .selectExpr(
            "doc_id",
            *COUNT_COLUMNS[:5],
            "base_failed",
            "NOT base_failed AND size(failed_rules) = 0 AS kept",
            "array_join(failed_rules, ',') AS failed_rules",
            "stratum.name AS stratum",
            "level",
            "text_hash",
        )
    )


def fit_cutoff_levels(examples: DataFrame) -> list[dict[str, int]]:
    """Fit the cutoffs of all rules for each cost ratio.

    Cutoffs are tightened greedily, so a rule's gain excludes documents that are already rejected.
    Ties are broken by taking the median cutoff, which lies in the margin between good and bad.
    """
    cutoff_levels = []
    cutoffs = dict.fromkeys(RULES, CUTOFF_STEPS)
    bad_rejected, good_rejected = _count_rejections(examples)
    for cost_ratio in COST_RATIOS:
        # The gain must exceed the cost of one false rejection, to avoid fitting a noisy label.
        while (gains := bad_rejected - cost_ratio * good_rejected).max() > cost_ratio:
            rule_index = gains.max(axis=1).argmax()
            best_cutoffs = np.flatnonzero(gains[rule_index] == gains.max())
            cutoffs[list(RULES)[rule_index]] = int(best_cutoffs[len(best_cutoffs) // 2])
            passing = examples.filter(size(_get_failed_rules(cutoffs)) == 0)
            bad_rejected, good_rejected = _count_rejections(passing)
        cutoff_levels.append(dict(cutoffs))
    return cutoff_levels


def calibrate_levels(
    holdout: DataFrame, cutoff_levels: list[dict[str, int]], limit: RiskLimit
) -> tuple[DataFrame, int]:
    """Return a ``level`` per ``stratum`` with enough good documents, and one pooled for the rest."""
    rejection_counts = [
        count_if(size(_get_failed_rules(cutoffs)) > 0) for cutoffs in cutoff_levels
    ]
    strata = materialize_as_table(
        holdout.groupBy("stratum").agg(
            F.count("*").alias("size"), array(*rejection_counts).alias("rejected")
        )
    )
    is_large = F.col("size") >= 2 * limit.smallest_holdout(strata.count() + 1)
    count_cols = [
        F.col("size"),
        *(F.col("rejected")[level] for level in range(len(cutoff_levels))),
    ]
    num_large_strata, pooled_size, *pooled_rejected = strata.select(
        count_if(is_large),
        *(coalesce(F.sum(when(~is_large, col)), lit(0)) for col in count_cols),
    ).first()

    def select_level(rejected_by_level: list[int], holdout_size: int) -> int:
        passes = [
            limit.is_met(count, holdout_size, num_large_strata + 1)
            for count in rejected_by_level
        ]
        return [*passes, False].index(False)

    def calibrate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            levels = list(map(select_level, batch["rejected"], batch["size"]))
            yield pd.DataFrame({"name": batch["name"], "level": levels})

    large_strata = strata.filter(is_large).select("stratum.name", "size", "rejected")
    levels = large_strata.mapInPandas(calibrate_partition, "name string, level int")
    return levels.selectExpr("struct(name) AS stratum", "level"), select_level(
        pooled_rejected, pooled_size
    )


def _join_labels(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Join deduplicated rule scores with ``is_good``, dropping ids with conflicting labels."""
    consistent_labels = aggregate(
        labels.filter("quality IN (0, 1)"),
        ["doc_id"],
        "min(quality) = 1 AS is_good",
        "min(quality) = max(quality) AS is_clear",
    ).filter("is_clear")
    distinct_docs = scored.select("doc_id", "stratum", *RULES).distinct()
    return materialize_as_table(distinct_docs.join(consistent_labels, "doc_id"))


def _count_rejections(examples: DataFrame) -> np.ndarray:
    """Count the bad and good examples that each rule would reject at each cutoff."""
    scores = examples.selectExpr("is_good", f"posexplode(array({', '.join(RULES)}))")
    histograms = np.zeros((2, len(RULES), CUTOFF_STEPS + 1), np.int64)
    for is_good, rule_index, score_bin, count in (
        scores.groupBy(*scores.columns).count().collect()
    ):
        histograms[int(is_good), rule_index, score_bin] = count
    return histograms.sum(axis=2, keepdims=True) - histograms.cumsum(axis=2)


def _get_failed_rules(cutoffs: Mapping[str, int]) -> Column:
    checks_sql = ", ".join(
        f"IF({rule} > {cutoff}, '{rule}', NULL)" for rule, cutoff in cutoffs.items()
    )
    return expr(f"array_compact(array({checks_sql}))")
