"""License detections on notices that are made up for the tests."""

import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from priceloom.llm.definitions import BASE_LICENSE_PHRASES_SQL
from priceloom.llm.license_rules import Rule, load_rules
from priceloom.llm.license_scan import scan_licenses
from priceloom.llm.queries import document_licenses
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, run_sql_definition

# Maps each text to its expected (labels, resolved_labels, score).
NOTICES = {
    "MIT\n\tLicense": ("mit", "mit", 0.7),
    "Licensed under the Apache License, Version 2.0.": ("apache", "apache", 0.9),
    "the GNU Lesser General Public License": ("gpl,lgpl", "lgpl", 0.7),
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": (
        "cc-by-nc-sa",
        "cc-by-nc-sa",
        0.9,
    ),
    "Creative Commons Attribution-ShareAlike": ("cc-by-sa", "cc-by-sa", 0.7),
    "SPDX-License-Identifier: BSD-3-Clause OR MPL-2.0": (
        *["bsd-3-clause,mpl"] * 2,
        0.9,
    ),
    "The origin of this software must not be misrepresented;": ("zlib", "zlib", 1.0),
    "TOUS DROITS RÉSERVÉS": ("all-rights-reserved", "all-rights-reserved", 0.4),
    "submit license, mit licenses, émit license, mit\xa0license, MİT license": (
        "",
        "",
        0.0,
    ),
}


def test_every_rule_is_matchable_and_requires_a_keyword():
    rules = load_rules()
    generate_only = settings(phases=[Phase.generate], database=None)
    assert len({rule.pattern for rule in rules}) == len(rules) > 200
    for rule in rules:
        strategy = st.lists(st.from_regex(rule.pattern, fullmatch=True), min_size=4)
        for example in find(
            strategy, lambda examples: len(examples) > 4, settings=generate_only
        ):
            assert set(example.split()) & set(rule.keywords), rule


def test_resolves_to_most_specific_license(spark):
    licenses_df = scan_licenses(documents(spark, enumerate(NOTICES)))
    expected = [(doc_id, *result) for doc_id, result in enumerate(NOTICES.values())]
    assert_same_rows(
        licenses_df.select("doc_id", "labels", "resolved_labels", "score"), expected
    )


def test_overlaps_are_resolved_by_containment_priority_and_order(spark):
    rules = [
        Rule("first", ("a",), "a b", 50),
        Rule("same", ("a",), "a b", 50),
        Rule("strong", ("c",), "b c", 90),
        Rule("weak", ("c",), "c d", 10),
        Rule("peer", ("e",), "b e", 50),
        Rule("outer", ("x",), "x b c", 10),
        Rule("gated", ("absent",), "z", 90),
    ]
    cases = {
        "z a b z a b": [(1, 3, "first"), (4, 6, "first")],
        "a b c d": [(1, 3, "strong")],
        "a b e": [(0, 2, "first"), (1, 3, "peer")],
        "x b c": [(0, 3, "outer")],
    }
    actual = sorted(scan_licenses(documents(spark, enumerate(cases)), rules).collect())
    assert [row.detections for row in actual] == list(cases.values())


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_base_phrases_match_sql_definition_on_edge_cases(spark, tmp_path, rows):
    texts = [text for _, text in rows] + [f"{text} mit license" for _, text in rows]
    texts += [*NOTICES, "...MIT license; apache-license " * 20_000] if rows else []
    docs_df = documents(spark, enumerate(texts))
    docs_df.toPandas().astype({"text": "string"}).to_parquet(
        tmp_path / "documents.parquet"
    )
    licenses_df = scan_licenses(docs_df.union(docs_df))
    expected = run_sql_definition(BASE_LICENSE_PHRASES_SQL, str(tmp_path))
    assert_same_rows(licenses_df.select(licenses_df.columns[:6]), expected * 2)
    assert len(collect_rows(scan_licenses(documents(spark, rows)))) == len(rows)


def test_query_matches_sql_definition_without_python_udfs_or_joins(spark, small_data):
    licenses_df = document_licenses(spark, small_data)
    assert not re.search("Python|Arrow|RDD|Join", get_physical_plan(licenses_df))
    assert_same_rows(
        licenses_df.select(licenses_df.columns[:6]),
        run_sql_definition(BASE_LICENSE_PHRASES_SQL, small_data),
    )
