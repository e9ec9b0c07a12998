"""Test the corpus pipeline stages on synthetic documents, edge-case rows and empty tables."""

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from priceloom.llm.stages import run_stages
from tests.helpers import make_arrow_table, get_file_mtimes, collect_rows
from tests.llm.corpora import documents, junk, make_edge_case_rows, prose

STAGES = dict(corpus_pipeline.STAGES)


def write_corpus_folder(spark, folder, docs=(), labels=(), benchmark=()):
    tables = {
        "documents": documents(spark, docs).toArrow(),
        "labels": make_arrow_table("doc_id bigint, quality int", labels),
        "benchmark": make_arrow_table("item_id bigint, text string", benchmark),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_pipeline_filters_documents_and_resumes_from_checkpoints(spark, tmp_path):
    random = Random(10)
    languages = ["en"] * 450 + ["de", "fr", "es"] * 50
    clean = [(n, prose(random, 80, lang), lang) for n, lang in enumerate(languages)]
    low_quality = [(n, junk(random, 80), "en") for n in range(1000, 1030)] + [
        (1030, "Too short", "en")
    ]
    benchmark_text = prose(random, 30)
    duplicates = [
        (2000, clean[0][1], "en"),
        (2001, f"{clean[1][1]} and more", "en"),
        clean[2],
    ]
    contaminated = (
        3000,
        f"{prose(random, 40)} {benchmark_text} {prose(random, 40)}",
        "en",
    )
    labels = [(n, int(n < 1000)) for n, *_ in clean + low_quality]
    data_dir = write_corpus_folder(
        spark,
        tmp_path,
        [*clean, *low_quality, *duplicates, contaminated],
        labels,
        [(1, benchmark_text)],
    )

    work_dir = tmp_path / "work"
    index = collect_rows(corpus_pipeline.run(spark, data_dir, str(work_dir)))
    outputs = [pq.read_table(stage_dir) for stage_dir in sorted(work_dir.iterdir())[:4]]
    assert all(table.column_names == documents(spark, []).columns for table in outputs)
    filtered, deduplicated, decontaminated, mixed = (
        sorted(t["doc_id"].to_pylist()) for t in outputs
    )
    assert filtered == sorted([*range(600), 2, 2000, 2001, 3000])
    assert (deduplicated, decontaminated) == ([*range(600), 3000], list(range(600)))
    assert set(mixed) >= set(range(450, 600)) and 190 < len(mixed) - 150 < 260
    assert sorted(row[0] for row in index) == mixed

    mtimes_before = get_file_mtimes(work_dir)
    failing_stages = [(name, lambda *_: pytest.fail("ran again")) for name in STAGES]
    assert sorted(
        collect_rows(run_stages(spark, failing_stages, data_dir, str(work_dir)))
    ) == sorted(index)
    assert get_file_mtimes(work_dir) == mtimes_before


# Allowed output row counts per stage, given the eleven edge-case rows and no training labels.
EDGE_CASE_RETAINED_IDS = {
    "quality_rules": {6},
    "near_duplicates": {9},
    "decontamination": {11},
    "domain_mixing": set(range(1, 8)),
    "token_output": {11},
}


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name):
    data_dir = write_corpus_folder(
        spark, tmp_path, benchmark=[(1, prose(Random(11), 30))]
    )
    edge_case_df = documents(spark, make_edge_case_rows())
    output_rows = collect_rows(STAGES[name](spark, edge_case_df, data_dir))
    assert len(output_rows) in EDGE_CASE_RETAINED_IDS[name]
    assert name == "token_output" or set(output_rows) <= set(collect_rows(edge_case_df))
    assert STAGES[name](spark, documents(spark, []), data_dir).collect() == []
