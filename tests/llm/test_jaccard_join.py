"""Test the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from priceloom.llm.definitions import DUPLICATE_GROUPS_SQL
from priceloom.llm.jaccard_join import (
    JoinSettings,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from priceloom.llm.prefix_tree import all_links, spanning_links
from priceloom.llm.queries import duplicate_groups
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, run_sql_definition

SKEW_JOIN_SETTINGS = JoinSettings(tile_sets=6, hot_frequency=20)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_similar_pairs(sets, threshold=Fraction(4, 5)):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def make_near_duplicate_texts():
    """Return (id, text) rows near the threshold: edited copies, chains and a shared passage."""
    random = Random(4)
    texts = ["Two Words", "two\nWORDS ", "two words more", "ÉLAN", "élan"]
    for length, n_copies in ((120, 50), (40, 12), (9, 6)):
        words = prose(random, length).split()
        for _ in range(n_copies):
            edited = words[: length - random.randrange(length // 5 + 1)]
            for _ in range(random.randrange(4)):
                edited[random.randrange(0, len(edited), 3)] = random.choice("xy")
            texts.append(" ".join(edited))
    chain_words = prose(random, 200).split()
    passage = prose(random, 50)
    texts += [" ".join(chain_words[start : start + 49]) for start in range(0, 150, 5)]
    texts += [f"{passage} {prose(random, random.randrange(25))}" for _ in range(40)]
    return list(zip(random.sample(range(-99, 999), len(texts)), texts))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_tile_edges_match_brute_force_for_weighted_sets(set_specs, threshold):
    sets, rows = {}, []
    for doc_id, (shared_elements, n_unique) in enumerate(set_specs):
        weights = {element: 1 + element % 3 for element in sorted(shared_elements)}
        sets[doc_id] = {
            (element, n) for element, weight in weights.items() for n in range(weight)
        }
        sets[doc_id] |= {("private", doc_id, n) for n in range(n_unique)}
        elements = [
            {"frequency": 2, "element": e, "weight": w} for e, w in weights.items()
        ]
        rows.append(
            {
                "doc_id": doc_id,
                "size": len(sets[doc_id]),
                "elements": elements,
                "is_stored": True,
            }
        )
    tile = pa.Table.from_pylist(rows)
    expected = brute_force_similar_pairs(sets, threshold)
    actual = [tuple(edge.values()) for edge in all_links(tile, threshold).to_pylist()]
    assert sorted(actual) == sorted(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )
    forest = [
        tuple(edge.values()) for edge in spanning_links(tile, threshold).to_pylist()
    ]
    assert find_connected_components(sets, forest) == find_connected_components(
        sets, expected
    )


def test_groups_are_exact_across_tiles_and_with_hot_shingles(spark, as_if_large):
    sets = {doc_id: shingles(text) for doc_id, text in make_near_duplicate_texts()}
    edges = brute_force_similar_pairs(sets)
    assert 0.8 in edges.values()
    expected = [
        (node, len(sets[node]), root)
        for node, root in find_connected_components(sets, edges).items()
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, make_near_duplicate_texts()), SKEW_JOIN_SETTINGS
    )
    assert_same_rows(groups_df.select("doc_id", "n_shingles", "component_id"), expected)


def test_pairs_between_equivalence_classes_match_brute_force(spark):
    pairs_df, members_df = find_similar_pairs(
        documents(spark, make_near_duplicate_texts()), SKEW_JOIN_SETTINGS
    )
    class_ids = dict(collect_rows(members_df))
    sets = {doc_id: shingles(text) for doc_id, text in make_near_duplicate_texts()}
    assert class_ids == {a: min(b for b in sets if sets[b] == sets[a]) for a in sets}
    edges = brute_force_similar_pairs(
        {class_id: sets[class_id] for class_id in class_ids.values()}
    )
    assert_same_rows(pairs_df, [(*pair, jaccard) for pair, jaccard in edges.items()])


def test_assigns_group_to_every_edge_case_row(spark):
    long_text = dict(make_edge_case_rows())[4]
    rows = [
        *make_edge_case_rows(),
        (9, f"{long_text} and an ending"),
        (None, long_text),
    ]
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    expected = [(n, len(shingles(text)), 4 if n == 9 else n) for n, text in rows]
    assert_same_rows(groups_df.select("doc_id", "n_shingles", "component_id"), expected)


def test_handles_ids_across_full_bigint_range(spark):
    text = prose(Random(5), 100)
    ids = [2**63 - 1, 7, -(2**63), 300, 2**40, 70_000, 8]
    docs_df = documents(spark, [(n, f"{text} {n}") for n in ids]).repartition(2)
    groups_df = find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_same_rows(groups_df, [(n, min(ids)) for n in ids])


def test_query_matches_sql_definition(spark, small_data):
    assert_same_rows(
        duplicate_groups(spark, small_data),
        run_sql_definition(DUPLICATE_GROUPS_SQL, small_data),
    )
