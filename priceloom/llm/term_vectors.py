"""Vectorize texts with feature hashing, and collect bounded samples for training classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from priceloom.llm.arrays import (
    TextBuffer,
    WordSpans,
    to_text_buffer,
    read_uint64_windows,
    find_words,
    hash_ranges,
    counts_to_run_ids,
    apply_text_udf,
)
from priceloom.operators.ranking import top_n_rows, deduplicate_by_key
from priceloom.operators.tables import aggregate
from priceloom.sources.workspace import materialize_as_table

TRIGRAM_BITS = 11
# Each distance adds one term, which counts words equal to the word that many positions earlier.
REPEAT_DISTANCES = (1, 2, 3, 4)
NUM_TERMS = (1 << TRIGRAM_BITS) + len(REPEAT_DISTANCES)


def compute_term_weights(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    """Return each text's L2-normalized square roots of its byte trigram and word repeat counts.

    A text with no terms, such as one shorter than three bytes, yields a zero vector.
    """
    counts = np.zeros((len(words.counts), NUM_TERMS))
    trigrams = read_uint64_windows(texts.data).astype(np.uint32) & 0xFFFFFF
    trigrams *= np.uint32(0x9E3779B1)
    trigrams >>= 32 - TRIGRAM_BITS
    offsets = texts.offsets.tolist()
    for row, start, end in zip(counts, offsets, offsets[1:]):
        row[:] = np.bincount(trigrams[start : max(end - 2, start)], minlength=NUM_TERMS)

    word_hashes = hash_ranges(texts.data, words.starts, words.ends)
    text_indices = counts_to_run_ids(words.counts)
    for term, distance in enumerate(REPEAT_DISTANCES, start=1 << TRIGRAM_BITS):
        repeats = np.flatnonzero(word_hashes[distance:] == word_hashes[:-distance])
        repeats = repeats[text_indices[repeats] == text_indices[repeats + distance]]
        counts[:, term] = np.bincount(text_indices[repeats], minlength=len(counts))
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return term weights and ``label`` for up to ``sample_size`` documents, sampled by id hash.

    Excludes null labels, ids with conflicting labels and empty texts. Each id appears at most once.
    """
    texts_df = docs.select("doc_id", "text")
    label_range_df = aggregate(
        labels, ["doc_id"], "min(label) AS label", "max(label) AS other"
    )
    valid_df = label_range_df.filter("label = other").join(texts_df, "doc_id", "semi")
    sampled_labels = top_n_rows(
        valid_df.withColumn("draw", xxhash64("doc_id")), ["draw", "doc_id"], sample_size
    )
    sampled_docs = texts_df.filter("text != ''").join(
        broadcast(materialize_as_table(sampled_labels)), "doc_id"
    )

    def vectorize(strings: pa.Array) -> pa.Array:
        texts = to_text_buffer(strings)
        weights = compute_term_weights(texts, find_words(texts)).astype(np.float16)
        return pa.array([row.tobytes() for row in weights], pa.binary())

    deduplicated_df = deduplicate_by_key(sampled_docs, ["doc_id"], [xxhash64("text")])
    features_df = deduplicated_df.select(
        "draw", "label", apply_text_udf(vectorize, "text", "binary").alias("weights")
    )
    table = features_df.toArrow().sort_by("draw")
    weights = np.frombuffer(b"".join(table["weights"].to_pylist()), np.float16)
    return weights.reshape(-1, NUM_TERMS).astype(np.float32), table["label"].to_numpy()
