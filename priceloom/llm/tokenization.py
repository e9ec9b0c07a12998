"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from priceloom.llm.arrays import (
    to_binary_array,
    to_text_buffer,
    hash_ranges,
    in_range,
    is_in,
    counts_to_offsets,
    slices,
)
from priceloom.llm.memory import releasing
from priceloom.llm.shared import Shared
from priceloom.sources.locations import Location

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 10_000
# Each worker caches token ids for up to this many words (130 MB at most), then clears the cache.
REMEMBERED_WORDS = 2_000_000

_WORDS_PER_LINE = 256
_TEXTS_PER_CALL = 8
_PUNCTUATION = ".,:;!?)#$%&*"
_SPACE_AND_LETTERS = "^ [A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+$"
# Byte-level models map visible Latin-1 bytes to themselves and the rest to code points from U+0100.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_SPACE_LEADS = b"\x80\x81\x9a\xa0\xc2"


def get_default_tokenizer_path() -> str:
    """Return the URI of the byte-level BPE tokenizer in the local ``TOKENIZER_DIR`` directory."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


def tokenize_text(
    spark: SparkSession, text: str, tokenizer_path: str, end_id: int
) -> Column:
    """Tokenize the full text, if any, and append ``end_id``. No other special tokens are added."""
    encoder = Shared(spark, CachingEncoder(Location(spark, tokenizer_path).read_text()))

    def encode_batch(texts: pa.Array) -> pa.Array:
        blocks = slices(texts, BLOCK_BYTES, BLOCK_ROWS)
        id_lists = pa.concat_arrays(
            [encoder.value.encode(texts[block]) for block in blocks]
        )
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), ids
        )

    @releasing
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(encode_batch, batches)

    return arrow_udf(encode_batches, "array<int>")(
        make_valid_utf8(coalesce(text, lit("")))
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word and produces identical output.

    A plain byte-level tokenizer never merges across the start of whitespace or between a letter and
    punctuation, so texts can be split there. Other tokenizers encode full texts without the cache.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.token_bytes = _get_token_byte_lengths(json.loads(definition))

    @cached_property
    def memory(self) -> "WordMemory":
        """This worker's cache of encoded words."""
        return WordMemory(REMEMBERED_WORDS)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, without truncation or padding, set up for a Spark task's single core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self.token_bytes is None:
            return _encode_texts(self.tokenizer, texts.to_pylist())
        data, offsets = to_text_buffer(texts)
        is_boundary = _find_safe_split_points(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_string_array(data, word_offsets).dictionary_encode()
        packed_ids, byte_offsets = to_text_buffer(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        token_offsets = byte_offsets[word_offsets.searchsorted(offsets)] // 4
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), packed_ids.view(np.int32)
        )

    def _packed_ids(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each of the distinct ``words``, packed as four bytes per id."""
        is_hit, cached = self.memory.recall(words)
        misses = np.flatnonzero(~is_hit)
        is_bare = np.asarray(
            pc.match_substring_regex(words.take(misses), _SPACE_AND_LETTERS)
        )
        bare_indices = misses[is_bare]
        other_indices = misses[~is_bare]
        encoded = [
            self._encode_words(words.take(bare_indices), are_bare=True),
            self._encode_words(words.take(other_indices), are_bare=False),
        ]
        misses = np.append(bare_indices, other_indices)
        take_indices = np.arange(len(words))
        self.memory.store(words.take(misses), pa.concat_arrays(encoded))
        take_indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached, *encoded]).take(take_indices)

    def _encode_words(self, words: pa.Array, are_bare: bool) -> pa.BinaryArray:
        """Concatenate words where safe, encode them, and split the token ids by byte offset.

        Bare words (a space followed by letters) would not be split any further, so they skip the
        pre-tokenizer and go straight to the model.
        """
        data, offsets = to_text_buffer(words)
        is_break = ~_find_safe_split_points(data)[offsets]
        is_break[::_WORDS_PER_LINE] = True
        if are_bare:
            mapped_text = _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
            lines = [
                mapped_text[start:end]
                for start, end in pairwise(offsets[is_break].tolist())
            ]
        else:
            lines = _to_string_array(data, offsets[is_break]).to_pylist()
        tokenizer = Tokenizer(self.tokenizer.model) if are_bare else self.tokenizer
        ids = _encode_texts(tokenizer, lines).values.to_numpy()
        return to_binary_array(
            ids, counts_to_offsets(self.token_bytes[ids]).searchsorted(offsets)
        )


class WordMemory:
    """A fixed-size cache that maps words to binary values, with vectorized lookups.

    Each word hashes to one slot, which points to the latest entry stored there. Keys are compared
    byte for byte, so a hash collision only causes a cache miss.
    """

    def __init__(self, capacity: int) -> None:
        self.slots = np.zeros(4 * capacity, np.int32)
        self.contents = np.zeros(14 * capacity, np.uint8), np.zeros(
            26 * capacity, np.uint8
        )
        self.offsets = np.zeros((2, capacity + 2), np.int32)
        # Entry 0 is the empty word, which every unused slot points to.
        self.entries = 1

    def recall(self, words: pa.Array) -> tuple[np.ndarray, pa.BinaryArray]:
        """Return a cache hit mask and a value for each word. Values are only valid for hits."""
        entry_ids = self.slots[self._slots_of(words)]
        cached_words, values = (
            pa.Array.from_buffers(
                pa.binary(), self.entries, [None, *map(pa.py_buffer, buffers)]
            )
            for buffers in zip(self.offsets, self.contents)
        )
        is_hit = pc.equal(cached_words.take(entry_ids), words.cast(pa.binary()))
        return is_hit.to_numpy(zero_copy_only=False), values.take(entry_ids)

    def store(self, words: pa.Array, values: pa.BinaryArray) -> None:
        """Insert the entries, or clear the cache instead if they do not fit."""
        start = self.entries
        end = self.entries + len(words)
        for column, offsets, buffer in zip(
            (words, values), self.offsets, self.contents
        ):
            (data, new_offsets), used = to_text_buffer(column), int(offsets[start])
            if end >= len(offsets) or used + len(data) > len(buffer):
                self.slots[:], self.entries = 0, 1
                return
            buffer[used : used + len(data)], offsets[start : end + 1] = (
                data,
                used + new_offsets,
            )
        self.slots[self._slots_of(words)], self.entries = np.arange(start, end), end

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        data, offsets = to_text_buffer(words)
        return hash_ranges(data, offsets[:-1], offsets[1:]) % len(self.slots)


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = chain.from_iterable(
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batched(texts, _TEXTS_PER_CALL)
    )
    return pa.array(
        [np.array(enc.ids, np.int32) for enc in encodings], pa.list_(pa.int32())
    )


def _get_token_byte_lengths(definition: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless the tokenizer is plain byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    inner_space_tokens = (
        token
        for token in model["vocab"]
        if chr(_BYTE_TO_UNICODE[ord(" ")]) in token[1:]
    )
    is_plain_bpe = (
        not definition["normalizer"]
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in added_tokens
        )
        and all(ByteLevel().decode([token]).isspace() for token in inner_space_tokens)
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, marking those no token can span."""
    before_prev = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    is_visible = in_range(prev, "!", "~") | (
        (prev > 0x7F) & ~is_in(before_prev, _SPACE_LEADS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = is_visible & is_in(current, b" \n")
    is_accented = (before_prev == 0xC3) & ~is_in(prev, "×÷".encode())
    is_letter = in_range(prev | 32, "a", "z") | is_accented
    is_boundary[2:-1] |= is_letter & is_in(current, _PUNCTUATION.encode())
    return is_boundary


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
