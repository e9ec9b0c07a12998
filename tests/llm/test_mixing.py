"""Test domain mixing rates against their target weights."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from priceloom.llm.domains import fit_domain_model
from priceloom.llm.mixing import (
    MixSettings,
    fit_rates,
    mix_documents,
    compute_mixing_rates,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def corpus(spark):
    random = Random(7)
    languages = ["en"] * 500 + ["de"] * 200 + ["fr"] * 100
    rows = [
        (n, prose(random, 20 + n % 40, lang), lang)
        for n, lang in enumerate(languages, 100)
    ]
    docs_df = documents(spark, rows)
    labels_df = docs_df.filter("doc_id % 2 = 0").selectExpr("doc_id", "lang AS domain")
    return docs_df, fit_domain_model(docs_df, labels_df)


def test_mix_meets_target_shares_and_resamples_whole_documents(corpus):
    docs_df, model = corpus
    settings = MixSettings({"en": 1, "de": 3, "absent": 5})
    rates = compute_mixing_rates(docs_df, model, settings).collect()
    languages = dict(collect_rows(docs_df.select("doc_id", "lang")))
    assert all(row.domain == languages[row.doc_id] for row in rates)
    total_tokens = sum(row.n_tokens for row in rates)
    for domain, share in {"en": 0.25, "de": 0.75, "fr": 0}.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in rates
        )
        sampled_tokens = sum(
            row.copies * row.n_tokens for row in rates if row.domain == domain
        )
        assert expected_tokens / total_tokens == pytest.approx(share, abs=0.005)
        assert sampled_tokens / total_tokens == pytest.approx(share, abs=0.04)

    copy_counts = {row.doc_id: row.copies for row in rates}
    expected_rows = [
        row for row in collect_rows(docs_df) for _ in range(copy_counts[row[0]])
    ]
    assert_same_rows(mix_documents(docs_df, model, settings), expected_rows)


def test_fit_rates_converges_with_high_entropy_posteriors(spark, caplog):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([2, 1, 1], 500)
    tokens = rng.integers(1, 100, 500)
    df = spark.createDataFrame(
        pa.table({"n_tokens": tokens, "posteriors": list(posteriors)})
    )
    weights = np.array([0.3, 0.45, 0.25])
    rates = fit_rates(df, weights, MixSettings({"a": 1}, budget=0.5)).rates(posteriors)
    assert (rates * tokens) @ posteriors / (0.5 * tokens.sum()) == pytest.approx(
        weights, abs=0.01
    )
    assert rates.min() >= 0 and "not settled" not in caplog.text
    fit_rates(df, weights, MixSettings({"a": 1}, max_steps=1))
    assert "not settled" in caplog.text


def test_rates_stay_within_bounds_for_edge_case_rows(spark, corpus):
    settings = MixSettings({"en": 1, "de": 1}, max_rate=2, tolerance=0.01)
    rates = compute_mixing_rates(
        documents(spark, make_edge_case_rows()), corpus[1], settings
    ).collect()
    assert len(rates) == len(make_edge_case_rows()) and all(
        0 <= row.rate <= 2 for row in rates
    )
    assert {(row.rate, row.copies) for row in rates if row.doc_id in (1, 2, 3)} == {
        (0, 0)
    }
    assert len({(row.rate, row.copies) for row in rates if row.doc_id == 5}) == 1


def test_rates_are_uniform_without_labels(spark):
    docs_df = documents(spark, [(1, "one"), (2, "two words")])
    model = fit_domain_model(docs_df, docs_df.selectExpr("doc_id", "lang AS domain"))
    rates_df = compute_mixing_rates(
        docs_df, model, MixSettings({"en": 1}, budget=2), tokens="doc_id"
    )
    expected = [(1, None, 1, 2.0, 2), (2, None, 2, 2.0, 2)]
    assert_same_rows(rates_df.drop("posteriors", "text_hash"), expected)


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights"):
        MixSettings(weights)
