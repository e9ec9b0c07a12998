"""Test applying verdicts to documents, with and without broadcasting the changes."""

import pytest

from priceloom.llm import bloom
from priceloom.llm.corpus import text_hash, replicate_documents, deduplicate_documents
from priceloom.session import session_settings
from priceloom.sources.workspace import materialize_with_stats
from tests.helpers import LARGE_DATA_SETTINGS, assert_same_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows


def split(spark, keys_df):
    split_dfs = bloom.split_by_membership(
        spark.range(60_000), materialize_with_stats(keys_df), "id"
    )
    return [[row.id for row in df.collect()] for df in split_dfs]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, non_members = split(spark, spark.range(0, 60_000, 6))
    assert sorted(candidates + non_members) == list(range(60_000))
    assert set(candidates) >= set(range(0, 60_000, 6)) and len(candidates) < 11_000


def test_bloom_filter_matches_none_when_empty_and_all_when_over_capacity(
    spark, monkeypatch
):
    assert list(map(len, split(spark, spark.range(0)))) == [0, 60_000]
    monkeypatch.setattr(bloom, "MAX_KEYS", 9)
    assert list(map(len, split(spark, spark.range(10)))) == [60_000, 0]


@pytest.mark.parametrize(
    ("settings", "page_bits"),
    [
        ({}, bloom.PAGE_BITS),
        (LARGE_DATA_SETTINGS, bloom.PAGE_BITS),
        (LARGE_DATA_SETTINGS, 1),
    ],
    ids=["broadcast", "filtered", "only false alarms"],
)
def test_verdicts_apply_consistently_across_join_strategies(
    spark, monkeypatch, settings, page_bits
):
    monkeypatch.setattr(bloom, "PAGE_BITS", page_bits)
    docs = documents(
        spark,
        [*make_edge_case_rows(), (7, "gone"), (7, "stays"), *[(8, "thrice")] * 12],
    )
    copies_expr = "CASE WHEN text IS NULL OR text = 'gone' THEN 0 WHEN text = 'thrice' THEN 3 ELSE 1 END"
    verdicts = docs.select("doc_id", "text", text_hash()).selectExpr(
        "*", f"{copies_expr} AS copies"
    )
    rows = collect_rows(docs)
    copies_by_text = {None: 0, "gone": 0, "thrice": 3}
    with session_settings(spark, settings):
        expected = [row for row in rows for _ in range(copies_by_text.get(row[1], 1))]
        assert_same_rows(replicate_documents(docs, verdicts), expected)
        assert_same_rows(
            deduplicate_documents(docs, verdicts.filter("doc_id IN (5, 8)")), set(rows)
        )
