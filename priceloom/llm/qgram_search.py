"""Approximate string matching for a batch of patterns, each with a maximum edit distance.

By the q-gram lemma, a pattern of ``m`` characters that occurs with at most ``k`` edits shares at
least ``m + 1 - q * (k + 1)`` q-grams with the text, all on ``k + 1`` adjacent diagonals. Counting
shared q-grams in overlapping diagonal bands therefore has no false negatives (Rasmussen, Stoye and
Myers, 2006), and only the few bands that reach the bound need an alignment.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from priceloom.llm.arrays import read_uint64_windows, counts_to_offsets, concat_ranges

# Expand about this many q-gram hits at a time to bound memory usage on repetitive texts.
HITS_PER_PASS = 2_000_000
_SPACE = ord(" ")
_HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


class NormalizedTexts(NamedTuple):
    """Concatenated normalized texts. ``is_kept`` marks the original characters they retain."""

    characters: np.ndarray
    offsets: np.ndarray
    is_kept: np.ndarray
    original_offsets: np.ndarray


class PatternMatches(NamedTuple):
    """Verified matches: ``text`` and ``pattern`` indices, normalized end offset and edit count."""

    text: np.ndarray
    pattern: np.ndarray
    end: np.ndarray
    edits: np.ndarray


def build_normalization_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and others to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    alnum_chars = list(filter(str.isalnum, map(chr, range(len(table)))))
    table[list(map(ord, alnum_chars))] = [ord(char.lower()[0]) for char in alnum_chars]
    return table


def normalize_texts(texts: Sequence[str], table: np.ndarray) -> NormalizedTexts:
    """Normalize texts to lowercase alphanumeric tokens, each followed by a single space."""
    code_points = table.take(
        np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    )
    is_kept = code_points != _SPACE
    is_kept[1:] |= is_kept[:-1].copy()
    original_offsets = counts_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    counts = [
        np.count_nonzero(is_kept[a:b])
        for a, b in zip(original_offsets, original_offsets[1:])
    ]
    return NormalizedTexts(
        code_points[is_kept],
        counts_to_offsets(np.array(counts, np.int64)),
        is_kept,
        original_offsets,
    )


class PatternIndex:
    """A q-gram index of normalized patterns. ``max_edits`` must keep all q-gram bounds positive."""

    def __init__(
        self, patterns: Sequence[np.ndarray], max_edits: Sequence[int], q: int
    ) -> None:
        self.q, self.budgets = q, np.array(max_edits)
        self.lengths = np.array(list(map(len, patterns)))
        self.bounds = self.lengths + 1 - q * (self.budgets + 1)
        self.stride = int(self.budgets.max()) + 1
        self.patterns = np.zeros((len(patterns), self.lengths.max()), np.uint32)
        for row, pattern in zip(self.patterns, patterns):
            row[: len(pattern)] = pattern

        counts = self.lengths - q + 1
        positions = concat_ranges(
            np.arange(len(patterns)) * self.patterns.shape[1], counts
        )
        hashes = _hash_qgrams(self.patterns.ravel(), q)[positions]
        order = np.argsort(hashes)
        self.owners, self.places = np.divmod(
            positions[order].astype(np.int32), self.patterns.shape[1]
        )
        self.grams, frequencies = np.unique(hashes, return_counts=True)
        self.offsets = counts_to_offsets(frequencies)
        # A sparse table of hash prefixes filters out most text positions without a binary search.
        prefix_bits = min(len(self.grams).bit_length() + 5, 26)
        self.shift = np.uint64(64 - prefix_bits)
        self.is_prefix = np.zeros(1 << prefix_bits, bool)
        self.is_prefix[self.grams >> self.shift] = True

    def search(self, texts: NormalizedTexts) -> PatternMatches:
        """Return a match for every band where a pattern occurs within its maximum edit distance."""
        hashes = _hash_qgrams(texts.characters, self.q)
        positions = np.flatnonzero(
            self.is_prefix.take((hashes >> self.shift).view(np.int64))
        )
        gram_ids = np.minimum(
            np.searchsorted(self.grams, hashes[positions]), len(self.grams) - 1
        )
        is_hit = self.grams[gram_ids] == hashes[positions]
        positions = positions[is_hit]
        gram_ids = gram_ids[is_hit]

        hit_offsets = counts_to_offsets(
            self.offsets[gram_ids + 1] - self.offsets[gram_ids]
        )
        split_points = np.searchsorted(
            hit_offsets, range(HITS_PER_PASS, hit_offsets[-1], HITS_PER_PASS)
        )
        overlap = self.patterns.shape[1] + 2 * self.stride
        results = []
        for start, end in zip([0, *split_points], [*split_points, len(positions)]):
            # Passes overlap by a pattern's length so that each match is fully contained in one.
            end = positions.searchsorted(positions[end - 1] + overlap) if end else 0
            bands = self._promising_bands(
                positions[start:end], gram_ids[start:end], texts
            )
            results.append(self._align(*bands, texts))
        return PatternMatches(*map(np.concatenate, zip(*results)))

    def _promising_bands(
        self, positions: np.ndarray, gram_ids: np.ndarray, texts: NormalizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text, pattern and first diagonal of each band that meets the q-gram bound."""
        counts = self.offsets[gram_ids + 1] - self.offsets[gram_ids]
        postings = concat_ranges(self.offsets[gram_ids], counts)
        # Pad between texts on the diagonal axis so that no band spans two texts.
        padding = self.patterns.shape[1] + 4 * self.stride
        padded_positions = positions + padding * texts.offsets.searchsorted(
            positions, "right"
        )
        bins = (padded_positions.repeat(counts) - self.places[postings]) // self.stride
        num_bins = (len(texts.characters) + padding * len(texts.offsets)) // self.stride
        bins, hit_counts = np.unique(
            self.owners[postings] * np.int64(num_bins) + bins, return_counts=True
        )

        # A band consists of two adjacent bins, so one of them holds at least half of its hits.
        candidate_bins = bins[2 * hit_counts >= self.bounds[bins // num_bins]]
        bands = np.union1d(candidate_bins - 1, candidate_bins)
        hit_offsets = counts_to_offsets(hit_counts)
        band_hits = (
            hit_offsets[bins.searchsorted(bands + 2)]
            - hit_offsets[bins.searchsorted(bands)]
        )
        pattern_ids, start_bins = np.divmod(
            bands[band_hits >= self.bounds[bands // num_bins]], num_bins
        )
        padded_offsets = texts.offsets + padding * np.arange(len(texts.offsets))
        text_ids = padded_offsets.searchsorted(start_bins * self.stride, "right") - 1
        return (
            text_ids,
            pattern_ids,
            start_bins * self.stride - padding * (text_ids + 1),
        )

    def _align(
        self,
        text: np.ndarray,
        pattern_ids: np.ndarray,
        diagonals: np.ndarray,
        texts: NormalizedTexts,
    ) -> PatternMatches:
        """Verify all candidates with vectorized banded edit distance, one character per step."""
        band = np.arange(2 * self.stride)
        lengths = self.lengths[pattern_ids]
        max_length = lengths.max(initial=0)
        positions = diagonals[:, None] + np.arange(max_length + len(band))
        in_bounds = (positions >= texts.offsets[text, None]) & (
            positions < texts.offsets[text + 1, None]
        )
        text_windows = np.zeros(positions.shape, np.uint32)
        text_windows[in_bounds] = texts.characters[positions[in_bounds]]

        pattern_chars = self.patterns[pattern_ids]
        costs = np.zeros((len(pattern_ids), len(band)), np.int64)
        final_costs = costs.copy()
        for step in range(max_length):
            next_costs = costs + (
                text_windows[:, step : step + len(band)] != pattern_chars[:, step, None]
            )
            np.minimum(next_costs[:, :-1], costs[:, 1:] + 1, out=next_costs[:, :-1])
            costs = np.minimum.accumulate(next_costs - band, axis=1) + band
            final_costs[lengths == step + 1] = costs[lengths == step + 1]

        edits = final_costs.min(axis=1)
        ends = diagonals + lengths + final_costs.argmin(axis=1)
        is_match = edits <= self.budgets[pattern_ids]
        return PatternMatches(
            text[is_match], pattern_ids[is_match], ends[is_match], edits[is_match]
        )


def _hash_qgrams(characters: np.ndarray, q: int) -> np.ndarray:
    """Hash the low bytes of every q-gram. Collisions only add candidate bands to verify."""
    count = max(len(characters) - q + 1, 0)
    windows = read_uint64_windows(characters.astype(np.uint8))
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, q, 8):
        hashes *= _HASH_MULTIPLIERS[0]
        hashes += windows[offset : offset + count] & np.uint64(
            (1 << 8 * min(q - offset, 8)) - 1
        )
    hashes *= _HASH_MULTIPLIERS[1]
    return hashes
