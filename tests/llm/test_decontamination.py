"""Test q-gram search against brute-force alignment, and detection of injected benchmark text."""

from random import Random

import numpy as np
import pytest

from priceloom.llm import qgram_search
from priceloom.llm.decontamination import MatchSettings, find_contamination
from priceloom.llm.qgram_search import (
    PatternIndex,
    normalize_texts,
    build_normalization_table,
)
from tests.helpers import assert_same_rows, make_df, get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows, prose


def fewest_edits(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(prev[i] + (pattern_char != text_char), prev[i + 1] + 1, row[-1] + 1)
            )
    return min(row)


def corrupt_text(random, text, n_edits):
    """A deliberately damaged copy, made up for the test."""
    for _ in range(n_edits):
        pos = random.randrange(len(text))
        text = text[:pos] + random.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_per_pass", [10**6, 150])
def test_qgram_search_finds_all_matches_with_exact_edit_distances(
    monkeypatch, hits_per_pass
):
    monkeypatch.setattr(qgram_search, "HITS_PER_PASS", hits_per_pass)
    random = Random(5)

    def make_text(length):
        return "".join(random.choices("abcš", k=length))

    patterns = [make_text(40), make_text(31), make_text(20), "ab" * 15]
    max_edits = [4, 3, 1, 2]
    texts = ["", "a", "ab" * 200, patterns[0][:20], patterns[0][20:]]
    for _ in range(120):
        edited = corrupt_text(random, random.choice(patterns), random.randrange(7))
        texts.append(
            make_text(random.choice([0, 30]))
            + edited
            + make_text(random.choice([0, 9]))
        )
    table = build_normalization_table()
    index = PatternIndex(
        [normalize_texts([text], table).characters[:-1] for text in patterns],
        max_edits,
        q=6,
    )
    matches = index.search(normalize_texts(texts, table))
    actual = np.full((len(texts), len(patterns)), 99)
    np.minimum.at(actual, (matches.text, matches.pattern), matches.edits)
    exact = np.array(
        [[fewest_edits(pattern, text) for pattern in patterns] for text in texts]
    )
    assert (actual == np.where(exact <= max_edits, exact, 99)).all() and (
        exact == max_edits
    ).any()


@pytest.mark.parametrize("windows_per_block", [1000, 20])
def test_flags_only_documents_containing_benchmark_text(spark, windows_per_block):
    random = Random(6)
    en_item = prose(random, 30)
    fr_item = prose(random, 30, "fr")
    prefix = "¿¿ " + prose(random, 9)
    items = [
        (1, en_item),
        (2, fr_item),
        (2, fr_item),
        (3, None),
        (4, ""),
        (5, "th"),
        (None, "x" * 40),
    ]
    cases = {
        10: (f"{prefix} {en_item}. {prose(random, 9)}", 1),
        11: (en_item.upper().replace(" ", ",\n"), 1),
        12: (corrupt_text(random, fr_item, 8), 1),
        13: (f"{dict(make_edge_case_rows())[4]} {fr_item[31:111]} {en_item}", 2),
        14: ("x" * 5000, 1),
        15: (en_item[:50], 0),
    }
    rows = [
        *make_edge_case_rows(),
        *((doc_id, text) for doc_id, (text, _) in cases.items()),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        make_df(spark, "item_id bigint, text string", items),
        MatchSettings(windows_per_block=windows_per_block),
    )
    counts = [(doc_id, cases.get(doc_id, ("", 0))[1]) for doc_id, _ in rows]
    expected = [(doc_id, count > 0, count) for doc_id, count in counts]
    assert_same_rows(result_df.select("doc_id", "contaminated", "n_items"), expected)
    [match] = result_df.filter("doc_id = 10").first().matches
    assert (match.item_id, match.edits, cases[10][0][match.start : match.end]) == (
        1,
        0,
        en_item,
    )
    assert ("Exchange" in get_physical_plan(result_df)) == (windows_per_block == 20)


def test_empty_benchmark_flags_no_documents(spark):
    empty_benchmark_df = make_df(spark, "item_id bigint, text string", [])
    result_df = find_contamination(documents(spark, [(1, "text")]), empty_benchmark_df)
    assert_same_rows(result_df.drop("text_hash"), [(1, False, 0, [])])


def test_rejects_error_rate_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="q-gram"):
        MatchSettings(error_rate=0.2)
