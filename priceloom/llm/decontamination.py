"""Detect benchmark contamination in documents using approximate string matching.

Each benchmark item is split into overlapping windows so that partial quotes also match. The
search runs within each document partition, without a shuffle (:mod:`qgram_search`).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, make_valid_utf8, sequence

from priceloom.llm.arrays import to_struct_array, counts_to_offsets, apply_text_udf
from priceloom.llm.corpus import (
    materialize_in_small_batches,
    text_hash,
    exclude_documents,
)
from priceloom.llm.qgram_search import (
    PatternIndex,
    normalize_texts,
    build_normalization_table,
)
from priceloom.llm.shared import Shared
from priceloom.operators.tables import aggregate, union_all

MATCHES_TYPE = "array<struct<item_id: long, start: long, end: long, edits: long>>"


@dataclass(frozen=True)
class MatchSettings:
    """Settings for flagging documents that match a benchmark ``window`` within ``error_rate``.

    Lengths are in characters after normalizing case and punctuation. Windows start every ``stride``
    characters, so the defaults detect any 80-character quote (about 13 words). An item shorter than
    ``window`` forms a single window; items below ``min_length`` are skipped to avoid false matches.
    Executors hold ``windows_per_block`` windows at a time and scan the documents once per block.
    """

    window: int = 64
    stride: int = 16
    error_rate: float = 0.075
    q: int = 10
    min_length: int = 30
    windows_per_block: int = 100_000

    def __post_init__(self) -> None:
        lengths = range(self.min_length, self.window + 1)
        if not lengths or any(
            n + 1 - self.q * (self.budget(n) + 1) < 1 for n in lengths
        ):
            raise ValueError(
                f"A match could share no q-gram; lower q or the error rate: {self}"
            )

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a window of the given length."""
        return int(self.error_rate * length + 1e-9)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``matches`` and ``text_hash`` for each row.

    ``benchmark`` must have ``item_id`` and ``text``. Each match holds the item id, the code point
    span (``start`` to ``end``) of its windows, accurate to within their edit distance, and the
    minimum ``edits`` of any window. Null and empty texts on either side never match, and an empty
    benchmark flags no documents. Items with the same id, including null, are reported as one item.
    Duplicate documents are preserved, and other columns are ignored.
    """
    match_cols = [
        _find_matches(docs, block)
        for block in _iter_benchmark_blocks(benchmark, settings)
    ]
    if len(match_cols) <= 1:
        match_col = match_cols[0] if match_cols else array().cast(MATCHES_TYPE)
        doc_matches = docs.select("doc_id", text_hash(), match_col.alias("matches"))
    else:
        doc_matches = _merge_block_matches(docs, match_cols)
    return doc_matches.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(array_distinct(matches.item_id)) AS n_items",
        "matches",
        "text_hash",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop documents that contain a benchmark passage, preserving all columns."""
    contamination = find_contamination(docs, benchmark, settings)
    return exclude_documents(
        docs, materialize_in_small_batches(contamination.filter("contaminated"))
    )


class _BenchmarkBlock:
    """A search index over one block of benchmark windows."""

    def __init__(
        self, windows: list[tuple], table: np.ndarray, settings: MatchSettings
    ) -> None:
        item_ids, patterns = zip(*windows)
        encoded_ids = pa.array(item_ids, pa.int64()).dictionary_encode("encode")
        self.item_ids = encoded_ids.dictionary
        self.items = encoded_ids.indices.to_numpy()
        self.table = table
        self.index = PatternIndex(
            patterns, [settings.budget(len(p)) for p in patterns], settings.q
        )

    def search(self, strings: pa.Array) -> pa.ListArray:
        """Return a list of matches for each text, with one entry per matched benchmark item."""
        texts = normalize_texts(strings.to_pylist(), self.table)
        hits = self.index.search(texts)
        original_positions = np.flatnonzero(texts.is_kept)

        def to_original_offsets(positions: np.ndarray) -> np.ndarray:
            clipped = np.clip(
                positions, texts.offsets[hits.text], texts.offsets[hits.text + 1] - 2
            )
            return original_positions[clipped] - texts.original_offsets[hits.text]

        window_matches = {
            "text": hits.text,
            "item": self.items[hits.pattern],
            "start": to_original_offsets(hits.end - self.index.lengths[hits.pattern]),
            "end": to_original_offsets(hits.end - 1) + 1,
            "edits": hits.edits,
        }
        groups = pa.table(window_matches).group_by(["text", "item"], use_threads=False)
        spans = groups.aggregate([("start", "min"), ("end", "max"), ("edits", "min")])
        spans = spans.sort_by([("text", "ascending"), ("item", "ascending")])
        text_idx, item_idx, start, end, edits = (
            column.to_numpy() for column in spans.columns
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(text_idx, minlength=len(strings))).astype(
                np.int32
            ),
            to_struct_array(
                item_id=self.item_ids.take(item_idx), start=start, end=end, edits=edits
            ),
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, settings: MatchSettings
) -> Iterator[_BenchmarkBlock]:
    """Stream the benchmark to the driver, yielding blocks of up to ``windows_per_block`` windows."""
    normalization_table = build_normalization_table()
    windows = []
    items = benchmark.selectExpr("bigint(item_id)", "make_valid_utf8(text) AS text")
    for item_id, text in items.filter("text IS NOT NULL").toLocalIterator():
        characters = normalize_texts([text], normalization_table).characters[:-1]
        if len(characters) < settings.min_length:
            continue
        last_start = max(len(characters) - settings.window, 0)
        for start in [*range(0, last_start, settings.stride), last_start]:
            windows.append((item_id, characters[start : start + settings.window]))
            if len(windows) == settings.windows_per_block:
                yield _BenchmarkBlock(windows, normalization_table, settings)
                windows = []
    if windows:
        yield _BenchmarkBlock(windows, normalization_table, settings)


def _find_matches(docs: DataFrame, block: _BenchmarkBlock) -> Column:
    shared_block = Shared(docs.sparkSession, block)
    valid_text = make_valid_utf8("text")
    return apply_text_udf(
        lambda texts: shared_block.value.search(texts), valid_text, MATCHES_TYPE
    )


def _merge_block_matches(docs: DataFrame, match_cols: list[Column]) -> DataFrame:
    """Search the blocks sequentially and merge the matches for each document."""
    block_matches = union_all(
        materialize_in_small_batches(
            docs.select("doc_id", text_hash(), match_col.alias("matches"))
        )
        for match_col in match_cols
    )
    merged = aggregate(
        block_matches,
        ["doc_id", "text_hash"],
        "sort_array(flatten(collect_set(matches))) AS matches",
        f"int(count(*) / {len(match_cols)}) AS copies",
    )
    return merged.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )
