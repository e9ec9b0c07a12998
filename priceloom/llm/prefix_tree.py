"""Similarity join over one bounded tile of weighted sets, using a path-compressed trie.

Set elements are sorted in one global order, rarest first. Stored sets with a common prefix share a
path, so a probe's overlap with that prefix is computed only once. All probes traverse the trie in
one vectorized pass. A probe is pruned from a subtree as soon as its current overlap, plus an upper
bound on its remaining overlap with any set in that subtree, is below the required overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from priceloom.llm.arrays import counts_to_offsets, counts_to_run_ids, concat_ranges


class Node(NamedTuple):
    """A trie node. ``sets`` are the stored sets that share ``edge``; ``ending`` terminate here."""

    edge: np.ndarray
    sets: np.ndarray
    ending: np.ndarray
    children: list[Node]


class Tile:
    """A block of sets joined in one task, with their elements ranked in the global order.

    A set's ``size`` includes shingles unique to its document, which are omitted from ``elements``.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction) -> None:
        elements = rows["elements"].combine_chunks()
        frequencies, element_ids, weights = (
            elements.flatten().field(field).to_numpy()
            for field in ("frequency", "element", "weight")
        )
        self.threshold = threshold
        self.doc_ids = rows["doc_id"].to_numpy()
        self.sizes = rows["size"].to_numpy()
        self.lengths = elements.value_lengths().to_numpy()
        self.offsets = counts_to_offsets(self.lengths)

        order = np.lexsort((element_ids, frequencies))
        is_first = np.concatenate(
            [[True], element_ids[order[1:]] != element_ids[order[:-1]]]
        )
        self.ranks = np.empty(len(order), np.int64)
        self.ranks[order] = np.cumsum(is_first) - 1
        self.weights = weights[order[is_first]]

        set_ids = counts_to_run_ids(self.lengths)
        self.holders = set_ids[order]
        self.holder_offsets = np.append(np.flatnonzero(is_first), len(order))
        self.places = set_ids * len(self.weights) + self.ranks
        self.weight_before = counts_to_offsets(weights)

    def links(self, stored_ids: np.ndarray, groups: np.ndarray) -> Iterator[tuple]:
        """Match each set in ``stored_ids`` against similar sets in other ``groups``.

        Yields the set index, the indices of its matches and their overlaps. Callers that only need
        connected components can merge ``groups`` in place while iterating, which skips comparisons
        within a group.
        """
        if not len(stored_ids):
            return
        all_set_ids = np.arange(len(self.sizes))
        stack = [
            (self._trie(stored_ids), all_set_ids, np.zeros(len(all_set_ids), np.int64))
        ]
        while stack:
            node, probes, overlaps = stack.pop()
            if len(node.edge):
                is_candidate = self._can_link(node, probes, overlaps, groups)
                probes, overlaps = probes[is_candidate], overlaps[is_candidate]
                if not len(probes):
                    continue
                overlaps = overlaps + self._overlaps(node.edge)[probes]
            for set_id in node.ending:
                is_match = self._suffices(
                    overlaps, self.sizes[probes] + self.sizes[set_id]
                )
                is_match &= groups[probes] != groups[set_id]
                if is_match.any():
                    yield set_id, probes[is_match], overlaps[is_match]
            stack += [(child, probes, overlaps) for child in node.children]

    def _trie(self, stored_ids: np.ndarray) -> Node:
        """Build the trie from the sorted paths.

        Each subtree is a contiguous range, and its first and last paths determine its edge.
        """
        paths = {
            i: self.ranks[self.offsets[i] : self.offsets[i + 1]]
            for i in stored_ids.tolist()
        }
        sorted_ids = np.array(
            sorted(paths, key=lambda i: paths[i].astype(">u4").tobytes())
        )
        roots: list[Node] = []
        stack = [(sorted_ids, 0, roots)]
        while stack:
            set_ids, depth, siblings = stack.pop()
            first = paths[set_ids[0]]
            last = paths[set_ids[-1]]
            end = min(len(first), len(last))
            mismatches = np.flatnonzero(first[depth:end] != last[depth:end])
            end = depth + mismatches[0] if len(mismatches) else end
            has_suffix = self.lengths[set_ids] > end
            node = Node(first[depth:end], set_ids, set_ids[~has_suffix], [])
            siblings.append(node)
            if has_suffix.any():
                split_points = (
                    np.flatnonzero(
                        np.diff(self.ranks[self.offsets[set_ids[has_suffix]] + end])
                    )
                    + 1
                )
                stack += [
                    (branch, end, node.children)
                    for branch in np.split(set_ids[has_suffix], split_points)
                ]
        return roots[0]

    def _can_link(
        self, node: Node, probes: np.ndarray, overlaps: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Return a mask of probes whose remaining weight allows a new match under ``node``."""
        max_suffix_weight = self._remaining(node.sets, node.edge[0]).max()
        max_overlaps = overlaps + np.minimum(
            self._remaining(probes, node.edge[0]), max_suffix_weight
        )
        is_candidate = self._suffices(
            max_overlaps, self.sizes[probes] + self.sizes[node.sets].min()
        )
        node_groups = groups[node.sets]
        return (
            is_candidate & (groups[probes] != node_groups[0])
            if (node_groups == node_groups[0]).all()
            else is_candidate
        )

    def _remaining(self, set_ids: np.ndarray, rank: int) -> np.ndarray:
        """Return the total weight of each set's elements at or after ``rank``."""
        starts = np.searchsorted(self.places, set_ids * len(self.weights) + rank)
        return (
            self.weight_before[self.offsets[set_ids + 1]] - self.weight_before[starts]
        )

    def _overlaps(self, edge: np.ndarray) -> np.ndarray:
        """Return each set's weighted overlap with ``edge``."""
        starts = self.holder_offsets[edge]
        counts = self.holder_offsets[edge + 1] - starts
        set_ids = self.holders[concat_ranges(starts, counts)]
        weights = self.weights[edge].repeat(counts)
        return np.bincount(set_ids, weights, len(self.sizes)).astype(np.int64)

    def _suffices(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlaps >= numerator * (size_sums - overlaps)


def all_links(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return all matches from a stored set to a set with a higher id, with Jaccard similarity."""
    tile = Tile(rows, threshold)
    pairs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for set_id, match_ids, overlaps in tile.links(
        _get_stored_indices(rows), tile.doc_ids
    ):
        union_sizes = tile.sizes[match_ids] + tile.sizes[set_id] - overlaps
        source_doc_ids = np.full(len(match_ids), tile.doc_ids[set_id])
        pairs.append((source_doc_ids, tile.doc_ids[match_ids], overlaps / union_sizes))
    first, second, jaccard = map(np.concatenate, zip(*pairs))
    return pa.table({"first": first, "second": second, "jaccard": jaccard}).filter(
        first < second
    )


def spanning_links(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a forest with the same connected components as the tile's similarity graph."""
    tile = Tile(rows, threshold)
    groups = tile.doc_ids.copy()
    for set_id, match_ids, _ in tile.links(_get_stored_indices(rows), groups):
        groups_to_merge = np.append(groups[match_ids], groups[set_id])
        groups[(groups[:, None] == groups_to_merge).any(axis=1)] = groups_to_merge.min()
    return pa.table({"first": groups, "second": tile.doc_ids}).filter(
        groups != tile.doc_ids
    )


def _get_stored_indices(rows: pa.Table) -> np.ndarray:
    return np.flatnonzero(rows["is_stored"].to_numpy())
