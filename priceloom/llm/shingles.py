"""Compute word shingles and find those shared between documents.

Shingles are 64-bit hashes. Those that occur in exactly the same documents are interchangeable when
computing overlap, so they are merged into one weighted *element*. This reduces a pair of near
duplicates, or a passage quoted by many documents, to a few elements.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from priceloom.llm.arrays import (
    to_binary_array,
    to_text_buffer,
    find_words,
    hash_ranges,
    hash_windows,
    in_range,
    counts_to_offsets,
    counts_to_run_ids,
    mix64,
    slices,
)
from priceloom.llm.corpus import materialize_in_small_batches, text_hash
from priceloom.llm.memory import release_memory, releasing
from priceloom.llm.shared import Shared

# Target number of shingles that a task sorts at once.
SHINGLES_PER_BUCKET = 1_500_000
# Size limits for a block of text whose shingles are counted or bucketed together.
BLOCK_BYTES = 5 << 20
BLOCK_ROWS = 10_000

# A shingle found in a large fraction of documents would skew its bucket. These hot shingles are
# detected as repeats within blocks; they skip bucket matching and each remains its own element.
# The hot list is only an optimization: an unlisted shingle is matched in its bucket, with the
# same result.
REPEATS_IN_BLOCK = 4
MIN_FREQUENCY = 2_000
MAX_FREQUENT_SHINGLES = 1_000_000

_SET_SUMMARY_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "digest": pa.binary(),
        "size": pa.int64(),
        "shingle": pa.int64(),
    }
)


def build_shingle_sets(strings: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles of ``width`` words, after ASCII lowercasing.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    shingle_sets = []
    for row_slice in slices(strings):
        texts = to_text_buffer(strings[row_slice])
        words = find_words(texts)
        lowercased = texts.data | (
            in_range(texts.data, "A", "Z").view(np.uint8) * np.uint8(32)
        )
        word_hashes = hash_ranges(lowercased, words.starts, words.ends)
        window_hashes = hash_windows(word_hashes, width)
        offsets = words.offsets.tolist()
        for start, end in zip(offsets, offsets[1:]):
            if end - start < width:
                shingle_sets.append(
                    hash_windows(word_hashes[start:end], max(end - start, 1))
                )
                continue
            shingles = np.sort(window_hashes[start : end - width + 1])
            duplicates = np.flatnonzero(shingles[1:] == shingles[:-1])
            shingle_sets.append(
                np.delete(shingles, duplicates) if len(duplicates) else shingles
            )
    return shingle_sets


def summarize_shingle_sets(
    docs: DataFrame, width: int, min_frequency: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set ``digest`` and ``size``, and each hot shingle's ``frequency``."""

    @releasing
    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _split_batches(batches):
            shingle_sets = build_shingle_sets(block["text"], width)
            digests = [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ]
            summary_cols = [
                block["doc_id"],
                block["text_hash"],
                digests,
                list(map(len, shingle_sets)),
            ]
            yield pa.record_batch(
                [*summary_cols, pa.nulls(len(shingle_sets), pa.int64())],
                _SET_SUMMARY_SCHEMA,
            )

            distinct_sets = list(dict(zip(digests, shingle_sets)).values())
            shingles, counts = np.unique(
                np.concatenate(distinct_sets), return_counts=True
            )
            is_frequent = counts >= REPEATS_IN_BLOCK
            null_cols = [
                pa.nulls(is_frequent.sum(), field.type)
                for field in list(_SET_SUMMARY_SCHEMA)[:3]
            ]
            frequency_cols = [counts[is_frequent], shingles[is_frequent].view(np.int64)]
            yield pa.record_batch([*null_cols, *frequency_cols], _SET_SUMMARY_SCHEMA)

    texts_df = docs.select(col("doc_id").cast("long"), text_hash(), _text_or_empty())
    schema = "doc_id long, text_hash long, digest binary, size long, shingle long"
    summary_df = materialize_in_small_batches(
        texts_df.mapInArrow(summarize_batches, schema)
    )
    frequent_df = (
        summary_df.filter("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("size").alias("frequency"))
        .filter(col("frequency") >= min_frequency)
    )
    return summary_df.filter("shingle IS NULL").drop("shingle"), frequent_df


def find_shared_elements(
    docs: DataFrame, width: int, num_shingles: int, frequent_df: DataFrame
) -> DataFrame:
    """Return ``doc_id``, ``element``, ``frequency`` and a partial ``weight`` for shared elements.

    ``docs`` must have unique ids and about ``num_shingles`` shingles in total. Each shingle is
    shuffled once, as eight bytes in a packed block, along with its delta-encoded document id.
    """
    spark = docs.sparkSession
    num_buckets = max(
        ceil(num_shingles / SHINGLES_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    hot_df = frequent_df.orderBy(desc("frequency"), "shingle").limit(
        MAX_FREQUENT_SHINGLES
    )
    hot_shingles = Shared(spark, _HotShingles(hot_df.toArrow()))

    @releasing
    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _split_batches(batches):
            doc_ids, shingle_sets = block["doc_id"].to_numpy(), build_shingle_sets(
                block["text"], width
            )
            order = np.argsort(doc_ids)
            yield _partition_shingles(
                doc_ids[order],
                [shingle_sets[i] for i in order],
                num_buckets,
                hot_shingles.value,
            )

    def match_bucket(bucket: pa.Table) -> pa.Table:
        elements = _group_shared_shingles(bucket, hot_shingles.value)
        release_memory()
        return elements

    return (
        docs.select(col("doc_id").cast("long"), _text_or_empty())
        .mapInArrow(
            partition_batches,
            "bucket int, shingles binary, first_id long, id_gaps binary",
        )
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            match_bucket, "doc_id long, element long, frequency long, weight long"
        )
    )


class _HotShingles:
    """Lookup table of estimated frequencies for the hot shingles that skip bucket matching."""

    def __init__(self, table: pa.Table) -> None:
        shingles = table["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingles)
        self.shingles = shingles[order]
        self.frequencies = table["frequency"].to_numpy()[order]

    def frequency(self, shingles: np.ndarray) -> np.ndarray:
        """Return the estimated frequency of each shingle, or 0 if it is not hot."""
        if not len(self.shingles):
            return np.zeros(len(shingles), np.int64)
        indices = np.minimum(
            np.searchsorted(self.shingles, shingles), len(self.shingles) - 1
        )
        return np.where(
            self.shingles[indices] == shingles, self.frequencies[indices], 0
        )


def _partition_shingles(
    doc_ids: np.ndarray,
    shingle_sets: list[np.ndarray],
    num_buckets: int,
    hot_shingles: _HotShingles,
) -> pa.RecordBatch:
    """Pack shingles into one row per bucket, delta-encoding their ascending ``doc_ids``."""
    shingles = np.concatenate(shingle_sets)
    shingle_doc_ids = doc_ids[counts_to_run_ids(np.array(list(map(len, shingle_sets))))]
    partition_keys = shingles.copy()
    is_hot = hot_shingles.frequency(shingles) > 0
    partition_keys[is_hot] = mix64(shingle_doc_ids[is_hot].view(np.uint64))
    bucket_ids = (partition_keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    shingles = shingles[order]
    shingle_doc_ids = shingle_doc_ids[order]
    bucket_ids = bucket_ids[order]

    offsets = _find_run_offsets(bucket_ids)
    deltas = np.diff(shingle_doc_ids, prepend=0).view(np.uint64)
    deltas[offsets[:-1]] = 0
    return pa.record_batch(
        {
            "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
            "shingles": to_binary_array(shingles, offsets),
            "first_id": shingle_doc_ids[offsets[:-1]],
            "id_gaps": to_binary_array(
                deltas.astype(np.min_scalar_type(deltas.max(initial=0))), offsets
            ),
        }
    )


def _group_shared_shingles(bucket: pa.Table, hot_shingles: _HotShingles) -> pa.Table:
    """Group shared shingles by a hash of their document set, and count the shingles per group."""
    shingles = np.frombuffer(b"".join(bucket["shingles"].to_pylist()), np.uint64)
    order = np.argsort(shingles)
    shingles = shingles[order]
    run_offsets = _find_run_offsets(shingles)
    counts = np.diff(run_offsets)
    hot_frequencies = hot_shingles.frequency(shingles[run_offsets[:-1]])

    is_shared = (counts > 1) | (hot_frequencies > 0)
    shared_indices = order[np.repeat(is_shared, counts)]
    doc_ids = _owners(bucket)[shared_indices]
    counts = counts[is_shared]
    hot_frequencies = hot_frequencies[is_shared]
    prefix_sums = np.cumulative_sum(
        mix64(~doc_ids.view(np.uint64)), include_initial=True
    )
    element_ids = np.diff(prefix_sums[counts_to_offsets(counts)])
    element_ids = np.where(
        hot_frequencies > 0, shingles[run_offsets[:-1][is_shared]], element_ids
    )
    occurrences = {
        "doc_id": doc_ids,
        "element": np.repeat(element_ids.view(np.int64), counts),
        "frequency": np.repeat(
            np.where(hot_frequencies > 0, hot_frequencies, counts), counts
        ),
    }
    groups = pa.table(occurrences).group_by(list(occurrences), use_threads=False)
    return groups.aggregate([([], "count_all")]).rename_columns({"count_all": "weight"})


def _text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slices(batch["text"], BLOCK_BYTES, BLOCK_ROWS)
        )


def _find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _owners(bucket: pa.Table) -> np.ndarray:
    """Decode each shingle's document id. Each block's deltas use the narrowest type that fits."""
    counts = pc.binary_length(bucket["shingles"]).to_numpy() // 8
    id_offsets = [
        np.frombuffer(deltas, f"u{len(deltas) // count}").cumsum(dtype=np.uint64)
        for deltas, count in zip(bucket["id_gaps"].to_pylist(), counts.tolist())
    ]
    return bucket["first_id"].to_numpy().repeat(counts) + np.concatenate(
        id_offsets
    ).view(np.int64)
