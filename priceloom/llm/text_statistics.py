"""Word, symbol and repetition counts used by the quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from priceloom.llm.arrays import (
    TextBuffer,
    WordSpans,
    to_text_buffer,
    to_struct_array,
    find_words,
    hash_ranges,
    hash_windows,
    in_range,
    is_in,
    counts_to_run_ids,
    apply_text_udf,
    mix64,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_exclamations",
)


def compute_text_counts(text_col: str) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` for the full text. All are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in any three-word window that occurs more than once.
    """
    return apply_text_udf(
        _count, text_col, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )


def _count(strings: pa.Array) -> pa.StructArray:
    texts = to_text_buffer(strings)
    data, words = texts.data, find_words(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return texts.count(np.flatnonzero(mask))

    cumulative_word_bytes = np.cumulative_sum(
        words.ends - words.starts, include_initial=True
    )
    line_counts, distinct_line_counts = _count_lines(texts)
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(cumulative_word_bytes[words.offsets])
        - count_bytes(data & 0xC0 == 0x80),
        n_symbols=count_bytes(is_in(data, SYMBOLS)),
        n_dup_lines=line_counts - distinct_line_counts,
        n_repeat_words=_count_repeated_words(texts, words),
        n_lines=line_counts,
        n_capitals=count_bytes(in_range(data, "A", "Z")),
        n_digits=count_bytes(in_range(data, "0", "9")),
        n_exclamations=count_bytes(data == ord("!")),
    )


def _count_lines(texts: TextBuffer) -> np.ndarray:
    """Return the total and distinct counts of non-blank lines in each text."""
    content = texts.data.tobytes()
    offsets = texts.offsets.tolist()
    counts = []
    for start, end in zip(offsets, offsets[1:]):
        lines = list(filter(bytes.strip, content[start:end].split(b"\n")))
        counts.append((len(lines), len(set(lines))))
    return np.array(counts, np.int64).T


def _count_repeated_words(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    text_indices = counts_to_run_ids(words.counts)
    window_hashes = hash_windows(
        hash_ranges(texts.data, words.starts, words.ends), REPEAT_WINDOW
    )
    starts = np.flatnonzero(
        text_indices[: len(window_hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    keys = window_hashes[starts] ^ mix64(text_indices[starts].view(np.uint64))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts[order[duplicates]] + offset] = True
        is_repeated[starts[order[duplicates + 1]] + offset] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts))
