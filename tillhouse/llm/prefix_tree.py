"""Set similarity join of two bounded collections: build a prefix tree on one side and probe it with the other.

Each set is represented by its sorted elements and its size. The size may exceed the number of listed elements,
because elements that occur in no other set can be omitted.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
)


class Sets(NamedTuple):
    elements: Sequence[np.ndarray]
    sizes: np.ndarray


class _Node(NamedTuple):
    """A trie node covering paths ``first:stop``, whose longest common prefix has length ``depth``."""

    first: int
    stop: int
    depth: int


class PrefixTree:
    """A path-compressed trie, stored as lexicographically sorted paths and their longest common prefix (LCP) array."""

    def __init__(self, sets: Sets):
        self._order = sorted(
            range(len(sets.sizes)),
            key=lambda i: sets.elements[i].astype(">i8").tobytes(),
        )
        self._paths = [sets.elements[i] for i in self._order]
        self._sizes = sets.sizes[self._order]
        self._lengths = np.array([len(path) for path in self._paths])
        self._forks = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)]
        )

    def join(
        self, probes: Sets, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, probe indices, overlap counts) for matches with Jaccard similarity >= ``threshold``.

        The overlap with an edge is computed once for its whole subtree. A probe is pruned as soon as it or the
        longest path has too few remaining elements to reach the overlap required by the subtree's smallest set.
        """
        index = _ProbeIndex(probes.elements)
        all_probes = np.arange(len(probes.sizes))
        stack = [
            (self._node(0, len(self._paths)), 0, all_probes, np.zeros_like(all_probes))
        ]
        while stack:
            (first, stop, depth), parent_depth, active, overlaps = stack.pop()
            path = self._paths[first][:depth]
            overlaps = overlaps + index.overlaps(path[parent_depth:], active)
            max_overlap = overlaps + np.minimum(
                index.remaining(path, active), self._lengths[first:stop].max() - depth
            )
            min_union = probes.sizes[active] + np.maximum(
                self._sizes[first:stop].min() - max_overlap, 0
            )
            is_candidate = (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            active, overlaps = active[is_candidate], overlaps[is_candidate]
            if not len(active):
                continue
            if stop - first == 1:
                yield self._order[first], active, overlaps
            else:
                splits = (
                    first + 1 + np.flatnonzero(self._forks[first : stop - 1] == depth)
                ).tolist()
                stack += [
                    (self._node(*child), depth, active, overlaps)
                    for child in pairwise([first, *splits, stop])
                ]

    def _node(self, first: int, stop: int) -> _Node:
        depth = (
            self._lengths[first]
            if stop - first == 1
            else self._forks[first : stop - 1].min()
        )
        return _Node(first, stop, int(depth))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


class _ProbeIndex:
    """Probe sets stored as bitsets over the union of their elements."""

    def __init__(self, probes: Sequence[np.ndarray]):
        offsets = lengths_to_offsets([len(probe) for probe in probes])
        self._elements, ranks = np.unique(np.concatenate(probes), return_inverse=True)
        probe_indices = offsets_to_row_indices(offsets)
        self._stops, self._entries = (
            offsets[1:],
            probe_indices * len(self._elements) + ranks,
        )
        self._bits = np.zeros((len(probes), len(self._elements) // 64 + 1), np.uint64)
        np.add.at(self._bits, (probe_indices, ranks >> 6), _bit_mask(ranks))

    def overlaps(self, edge: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Count the elements each active probe shares with ``edge``."""
        ranks = np.searchsorted(self._elements, edge)
        ranks = ranks[self._elements.take(ranks, mode="clip") == edge]
        word_starts = np.flatnonzero(run_start_mask(ranks >> 6))
        shared = self._bits[np.ix_(active, ranks[word_starts] >> 6)] & np.add.reduceat(
            _bit_mask(ranks), word_starts
        )
        return np.bitwise_count(shared).sum(axis=1, dtype=np.int64)

    def remaining(self, path: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Count the elements of each active probe that sort after the last element of ``path``."""
        next_rank = (
            np.searchsorted(self._elements, path[-1], "right") if len(path) else 0
        )
        return self._stops[active] - np.searchsorted(
            self._entries, active * len(self._elements) + next_rank
        )


def _bit_mask(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks & 63).astype(np.uint64)
