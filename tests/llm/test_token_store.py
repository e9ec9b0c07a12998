"""Test stored token ids against the reference tokenizer, and the ORC file layout."""

import os
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from priceloom.llm import tokenization
from priceloom.llm.token_store import (
    OrcLayout,
    read_token_store,
    build_token_index,
    write_token_store,
)
from priceloom.llm.tokenization import CachingEncoder, get_default_tokenizer_path
from priceloom.session import session_settings
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x85",
    "\x1c",
    "a",
    "the",
    "'s",
    "'",
    "1",
    "é",
]
TEXT_FRAGMENTS += [
    "à",
    "×",
    "я",
    " B",
    "!",
    "日",
    ".",
    ",",
    "<|endoftext|>",
    "\N{GRINNING FACE}",
]


def definition(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name, monkeypatch):
    # A cache this small has frequent collisions and fills up repeatedly.
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 60)
    encoder = CachingEncoder(definition(name))
    tokenizer = Tokenizer.from_str(definition(name))
    assert (encoder.token_bytes is not None) == name.startswith("byte")

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_same_token_ids(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected

    assert_same_token_ids()


def test_writes_all_rows_in_order_with_matching_index(spark, as_if_large, tmp_path):
    rows = [*make_edge_case_rows(), *((n, f"Text {n}") for n in range(90, 10, -1))]
    stored = write_token_store(
        documents(spark, rows), str(tmp_path / "ids"), get_default_tokenizer_path()
    )
    files = sorted((tmp_path / "ids").glob("*.orc"))
    written_rows = [
        tuple(row.values())
        for file in files
        for row in orc.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert [n for n, _ in written_rows] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]

    tokenizer = Tokenizer.from_str(definition("byte_bpe_50k.json"))
    encoded_rows = [(n, [*tokenizer.encode(text or "").ids, 2]) for n, text in rows]
    assert sorted(map(repr, written_rows)) == sorted(map(repr, encoded_rows))
    offsets = accumulate((len(ids) for _, ids in written_rows), initial=0)
    expected = [
        (n, offset, len(ids), crc32(np.array(ids, "<u4")))
        for (n, ids), offset in zip(written_rows, offsets)
    ]
    assert_same_rows(build_token_index(stored), expected)


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(spark, tmp_path):
    docs = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "left(md5(string(id)), 16) AS text"
    )
    path = str(tmp_path / "ids")
    layout = OrcLayout(stripe_bytes=1 << 16, rows_per_group=1000)
    write_token_store(docs, path, get_default_tokenizer_path(), layout=layout)
    [file] = (tmp_path / "ids").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 2 and orc.ORCFile(file).file_version == "0.12"
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        partition_sizes = (
            read_token_store(spark, path)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(partition_sizes) > 2
        and sum(count for _, count in partition_sizes) == 20_000
    )

    def count_scanned_rows(doc_id):
        lookup_df = read_token_store(spark, path, [doc_id])
        assert len(lookup_df.collect()) == 1 - doc_id % 2
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd id is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert (count_scanned_rows(12_346), count_scanned_rows(12_347)) == (1000, 0)
    assert collect_rows(read_token_store(spark, path, [])) == []
