"""Test text statistics against a Python reference, and the risk bound of calibrated rules."""

import re
from collections import Counter
from math import comb
from random import Random

import pytest

from priceloom.llm.quality_rules import RiskLimit, binomial_cdf, screen_documents
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import documents, junk, make_edge_case_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    repeat_counts = len(lines) - len(set(lines)), len(repeated_positions)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        *repeat_counts,
        failed,
        not failed,
    )


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


def test_only_base_rule_applies_without_labels(spark):
    rng = Random(1)
    fragments = [
        "a",
        "b",
        "é#",
        "<abcdefghi",
        "abcdefghj",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
    ]
    random_rows = [
        (n, "".join(rng.choices(fragments, k=n % 90))) for n in range(100, 700)
    ]
    half_repeated = " ".join([*["x"] * 25, *map(str, range(25))])
    rows = [
        *make_edge_case_rows(),
        *random_rows,
        (7, half_repeated),
        (8, f"x {half_repeated}"),
    ]
    verdicts = screen_documents(
        documents(spark, rows), labels(spark, [(None, 1), (5, None)])
    )
    expected = [
        (doc_id, *compute_reference_counts(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(verdicts.select(verdicts.columns[:8]), expected)


def test_empty_input_returns_no_rows(spark):
    assert screen_documents(documents(spark, []), labels(spark, [])).count() == 0


def test_rule_applies_only_to_strata_within_risk_limit(spark):
    rng, rows = Random(2), []
    # High-quality documents about code are often symbol-heavy. The last three strata are tiny.
    stratum_sizes = {"en": 400, "code": 400, "de": 70, "fr": 70, None: 70}
    for lang, size in stratum_sizes.items():
        for i in range(size):
            is_symbol_heavy = lang == "code" and i % 8 == 0
            rows.append((lang, 1, (junk if is_symbol_heavy else prose)(rng, 60)))
        rows += [(lang, 0, junk(rng, 60)) for _ in range(40)]
    docs = documents(spark, [(n, text, lang) for n, (lang, _, text) in enumerate(rows)])
    labels_df = labels(
        spark, [(n, quality) for n, (_, quality, _) in enumerate(rows)] + [(0, 0)]
    )

    verdicts = screen_documents(docs, labels_df).collect()
    rejected = Counter(
        rows[verdict.doc_id][:2] for verdict in verdicts if not verdict.kept
    )
    assert rejected == {(lang, 0): 40 for lang in stratum_sizes if lang != "code"}
    assert {verdict.failed_rules for verdict in verdicts} == {"", "symbols"}


@pytest.mark.parametrize(("successes", "trials"), [(0, 0), (0, 59), (3, 200), (40, 40)])
def test_binomial_cdf_matches_exact_sum(successes, trials):
    exact = sum(
        comb(trials, k) * 0.05**k * 0.95 ** (trials - k) for k in range(successes + 1)
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(exact)


def test_more_strata_require_larger_holdout():
    limit = RiskLimit(false_rejection=0.05, confidence=0.95)
    assert limit.smallest_holdout(1) == 59 and not limit.is_met(0, 58, 1)
    assert (
        limit.is_met(0, 59, 1)
        and not limit.is_met(0, 59, 2)
        and not limit.is_met(1, 59, 1)
    )
