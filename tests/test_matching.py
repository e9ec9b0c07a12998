"""Test title matching against brute force and publisher resolution against hand-labelled cases."""

from functools import partial

import pytest

from priceloom.operators.components import connected_components
from priceloom.plans.matching import identities, queries
from priceloom.session import session_settings
from tests.helpers import (
    assert_matches_definition,
    run_sql_definition,
    collect_rows,
    write_data_folder,
)


def test_near_duplicates_have_no_false_positives_and_high_recall(spark, any_data):
    expected_pairs = {
        tuple(pair.values()) for pair in run_sql_definition("similar_names", any_data)
    }
    actual_pairs = collect_rows(queries.near_duplicate_names(spark, any_data))
    assert len(actual_pairs) == len(set(actual_pairs)) > 0
    assert set(actual_pairs) <= expected_pairs
    false_negatives = expected_pairs - set(actual_pairs)
    assert len(false_negatives) <= 0.01 * len(expected_pairs)
    assert all(similarity < 1 for *_, similarity in false_negatives)


def test_relisting_chain_is_clustered_across_edge_chunks(spark, tmp_path, monkeypatch):
    rows = [
        {"row_id": n, "app_id": n // 2, "game_name": str((n + 1) // 2)}
        for n in range(16)
    ]
    data_dir = write_data_folder(tmp_path, games_raw=rows[::2], games_next=rows[1::2])
    chunked_components = partial(connected_components, edges_per_chunk=3)
    monkeypatch.setattr(identities, "connected_components", chunked_components)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        clusters_df = queries.game_identity_clusters(spark, data_dir)
    assert_matches_definition(clusters_df, "game_identity_clusters", data_dir)


LABELS = {
    "Fir Works": ["Fir Works"],
    "FIR WORKS.": ["Fir Works"],
    "Fïr-Works, Inc., Inc.": ["Fir Works"],
    "Fir Works GmbH & Co. KG": ["Fir Works"],
    "Fur Works": ["Fur Works"],
    "Elm Co., Ltd.": ["Elm Co., Ltd."],
    "Elm Co., Ltd.,Fir Works, L.L.C.": ["Elm Co., Ltd.", "Fir Works"],
    "Fir Works / fir works; Ash & Oak": ["Fir Works", "Ash & Oak"],
    "Ash and Oak,Co Op Makers,unknown": ["Ash & Oak", "Co Op Makers"],
    "Co Op Makers": ["Co Op Makers"],
    "Day": ["Day"],
    "Day Spa": ["Day Spa"],
    "Day S.p.A.": ["Day"],
    "Day Spa, Inc.": ["Day Spa"],
    "Day Zinc": ["Day Zinc"],
    "Smith, Jones & Sons": ["Smith, Jones & Sons"],
    "Smith, Jones & Sons/Day": ["Smith, Jones & Sons", "Day"],
    "Elm Games": ["Elm Games"],
    "Fir Works/Elm Games": ["Fir Works", "Elm Games"],
    "FirWorks": ["Fir Works"],
    "Fi\N{COMBINING ACUTE ACCENT}r Works, Inc. (LLC)®": ["Fir Works"],
    "Inc.": ["Inc."],
    "???": ["???"],
    "!!!": ["!!!"],
}


@pytest.fixture
def labelled_data(tmp_path):
    labels = [*LABELS, " Fir\tWorks", None, "", ",", "Unknown"]
    rows = [
        {
            "row_id": row_id,
            "game_name": f"Game {row_id}",
            "publisher": label,
            "positive": "1",
        }
        for row_id, label in enumerate(labels)
    ]
    return write_data_folder(tmp_path, games_raw=rows)


def test_labels_resolve_to_most_frequent_publisher_spelling(spark, labelled_data):
    publishers_by_label = {}
    for row in sorted(queries.resolve_publishers(spark, labelled_data).collect()):
        publishers_by_label.setdefault(row.label, []).append(row.Publisher)
    assert publishers_by_label == LABELS


def test_ranking_aggregates_by_resolved_publisher(spark, labelled_data):
    ranking = collect_rows(queries.reviews_by_resolved_publisher(spark, labelled_data))
    top_publishers = [row[:2] for row in ranking[:3]]
    assert top_publishers == [("Fir Works", 10), ("Day", 3), ("Ash & Oak", 2)]
