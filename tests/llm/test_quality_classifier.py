"""Test k-NN voting against a full-sort reference, and its accuracy on held-out documents."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from priceloom.llm.quality_classifier import (
    NeighbourModel,
    fit_neighbour_model,
    score_quality,
)
from priceloom.llm.queries import quality_scores
from tests.helpers import assert_same_rows, make_df, get_physical_plan, collect_rows
from tests.llm.corpora import documents, junk, make_edge_case_rows, prose


def test_blockwise_voting_matches_full_sort_and_includes_ties():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 8))
    examples = np.repeat(
        points / np.linalg.norm(points, axis=1, keepdims=True), 2, axis=0
    )
    labels = rng.integers(0, 2, len(examples))
    queries = rng.standard_normal((300, 8))
    cosines = queries @ examples.T
    nearest = np.argsort(-cosines, axis=1)[:, :6]
    expected = np.average(
        labels[nearest], 1, np.take_along_axis(cosines, nearest, axis=1)
    )
    assert NeighbourModel(np.eye(8), examples, labels, 5).vote(
        queries
    ) == pytest.approx(expected)


def test_predicts_held_out_labels(spark, medium_data):
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pandas()
    scores = quality_scores(spark, medium_data).toPandas()
    assert scores.held_out.tolist() == [
        crc32(str(n).encode()) % 5 == 0 for n in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    held_out = scores[scores.held_out].merge(labels)
    recalls = (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    assert recalls[0] >= 0.8 and recalls[1] >= 0.98


def test_scores_edge_cases_with_capped_training_sample(spark):
    rng = Random(8)
    train_rows = [(n, (junk, prose)[n % 2](rng, 60)) for n in range(100, 200)]
    label_rows = [(n, n % 2) for n, _ in train_rows] + [
        (None, 1),
        (1, 1),
        (5, 1),
        (5, 0),
        (6, None),
    ]
    docs = documents(spark, [*make_edge_case_rows(), *train_rows, (7, junk(rng, 60))])
    model = fit_neighbour_model(
        docs, make_df(spark, "doc_id bigint, quality int", label_rows), max_examples=40
    )
    assert 39 <= len(model.examples) <= 40
    scored_df = score_quality(docs.filter("doc_id BETWEEN 1 AND 7"), model)
    expected = {1: 0.0, 2: 0.0, 4: 1.0, 5: 1.0, 6: 1.0, 7: 0.0}
    assert (
        set(collect_rows(scored_df.filter("doc_id != 3").select("doc_id", "score")))
        == expected.items()
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_empty_training_set_gives_text_a_neutral_score(spark):
    empty_df = documents(spark, [])
    model = fit_neighbour_model(
        empty_df, make_df(spark, "doc_id bigint, quality int", [])
    )
    assert score_quality(empty_df, model).collect() == []
    scored_df = score_quality(documents(spark, [(None, "some text"), (2, None)]), model)
    assert_same_rows(scored_df.select("doc_id", "score"), [(None, 0.5), (2, 0.0)])
