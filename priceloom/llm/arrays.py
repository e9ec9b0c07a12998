"""NumPy views of Arrow string arrays, for vectorised text processing over whole batches."""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from priceloom.llm.memory import releasing

# Per-slice limits, which bound task memory and keep the working set CPU cache-friendly.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 512

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class TextBuffer(NamedTuple):
    """Concatenated UTF-8 strings, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte ``positions`` in each string. Positions must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))


class WordSpans(NamedTuple):
    """Byte ranges of words. String ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each string."""
        return np.diff(self.offsets)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF over bounded slices, treating null text as empty."""

    @releasing
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays(
                [func(batch[row_slice]) for row_slice in slices(batch)]
            )

    # Mark as nondeterministic so that Spark does not re-evaluate it for a downstream filter.
    udf = arrow_udf(apply_to_slices, return_type).asNondeterministic()
    return udf(coalesce(text, lit("")))


def slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield row slices within the byte and row limits. An oversized string gets its own slice."""
    offsets, start = to_text_buffer(texts).offsets, 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def to_text_buffer(texts: pa.Array) -> TextBuffer:
    """Return a zero-copy view of a string array's bytes. The array must not contain nulls."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, texts.offset + len(texts) + 1
    )[texts.offset :]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return TextBuffer(data, offsets.astype(np.int64) - offsets[0])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``offsets`` into an Arrow binary array without copying the values."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_in(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a mask of the bytes found in ``byte_values``, which should be a small set."""
    return reduce(np.logical_or, (data == byte for byte in byte_values))


def in_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range ``low`` to ``high``."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def find_words(texts: TextBuffer) -> WordSpans:
    """Return the byte ranges of words delimited by ASCII whitespace."""
    in_word = np.zeros(len(texts.data) + 2, bool)
    in_word[1:-1] = ~(in_range(texts.data, "\t", "\r") | (texts.data == ord(" ")))
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    return WordSpans(
        starts,
        np.flatnonzero(is_boundary & prev_in_word),
        np.searchsorted(starts, texts.offsets),
    )


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, in 8-byte blocks."""
    lengths = ends - starts
    windows = read_uint64_windows(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_range_ids = np.flatnonzero(lengths > 8)
    if len(long_range_ids):
        extra_block_counts = (lengths[long_range_ids] - 1) >> 3
        range_ids = np.repeat(long_range_ids, extra_block_counts)
        block_offsets = (
            concat_ranges(np.ones_like(extra_block_counts), extra_block_counts) << 3
        )
        blocks = (
            windows[starts[range_ids] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - block_offsets, 8)]
        )
        block_hashes = mix64(
            mix64(blocks) + block_offsets.view(np.uint64) * _GOLDEN_GAMMA
        )
        hashes[long_range_ids] += np.add.reduceat(
            block_hashes, counts_to_offsets(extra_block_counts)[:-1]
        )
    return mix64(hashes + lengths.view(np.uint64) * _GOLDEN_GAMMA)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= _GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects all output bits."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
