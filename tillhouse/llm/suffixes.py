"""Sparse suffix sampling for finding every repeated window in a corpus.

Each window is anchored at its minimizer: the position of the k-mer (``core``) with the smallest hash, where k is about
a third of the window size. The minimizer depends only on the window's bytes, so identical windows have the same
relative anchor, and sorting the suffixes that start at anchors groups them together. Adjacent windows usually share an
anchor, giving about one suffix per 35 bytes for 100-byte windows. Each suffix is truncated at the end of the last
window it covers, and also stores the preceding bytes back to the start of the first.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import bytes_and_offsets, run_start_mask
from tillhouse.llm.corpus import KEY_BYTES

# Passage layout: document key, start offset within the document, then the passage bytes.
HEADER_BYTES = KEY_BYTES + 4
HASH_BATCH_SIZE = 1 << 15
POSITION_MASK = np.uint64((1 << 17) - 1)


class Anchors(NamedTuple):
    """Minimizer byte positions in a block. Each anchors the windows that start in ``firsts:stops``."""

    places: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray
    core_hashes: np.ndarray

    def take(self, indices: np.ndarray) -> "Anchors":
        return Anchors(*(column[indices] for column in self))


class SuffixLayout:
    """Fixed-width suffix record layout that sorts bytewise by content, then by document key and offset."""

    def __init__(self, window_size: int):
        if not 1 <= window_size <= 10_000:
            raise ValueError("The window must have 1 to 10,000 bytes")
        self.window = window_size
        self.core = 1 << max((window_size // 3).bit_length() - 1, 0)
        self.lead = window_size - self.core
        content_fields = [
            ("is_window", "u1"),
            ("suffix", "u1", (window_size,)),
            ("before", "u1", (self.lead,)),
            ("n_suffix", ">u2"),
            ("n_before", ">u2"),
        ]
        self.content_bytes = np.dtype(content_fields).itemsize
        self.record = np.dtype(
            [*content_fields, ("key", "u1", (KEY_BYTES,)), ("offset", ">u4")]
        )
        self.string = np.dtype(f"S{self.record.itemsize}")
        random_values = np.random.default_rng(0).integers(
            0, 1 << 64, 256 + 16, np.uint64
        )
        self._byte_hashes = random_values[:256]
        self._multipliers = random_values[256:] | np.uint64(1)

    def anchors(self, passages: pa.Array) -> Anchors:
        data, offsets = bytes_and_offsets(passages)
        lengths = np.diff(offsets) - HEADER_BYTES
        n_windows = np.maximum(lengths - self.window + 1, 0)
        run_lengths = np.column_stack(
            [np.full(len(lengths), HEADER_BYTES), n_windows, lengths - n_windows]
        )
        is_invalid_start = np.repeat(
            np.tile([True, False, True], len(lengths)), run_lengths.ravel()
        )
        anchor_batches = []
        for start in range(0, len(data) - self.window + 1, HASH_BATCH_SIZE):
            hashes = self._core_hashes(
                data[start : start + HASH_BATCH_SIZE + self.window - 1]
            )
            positions = self._least_places(hashes)
            positions[is_invalid_start[start : start + len(positions)]] = -1
            run_bounds = np.append(
                np.flatnonzero(run_start_mask(positions)), len(positions)
            )
            is_valid = positions[run_bounds[:-1]] >= 0
            run_starts, run_stops = run_bounds[:-1][is_valid], run_bounds[1:][is_valid]
            block_columns = (
                (col + start).astype(np.int32)
                for col in (positions[run_starts], run_starts, run_stops)
            )
            anchor_batches.append((*block_columns, hashes[positions[run_starts]]))
        return Anchors(*map(np.concatenate, zip(*anchor_batches)))

    def suffixes(self, passages: pa.Array, anchors: Anchors) -> np.ndarray:
        data, offsets = bytes_and_offsets(passages)
        starts = offsets[np.searchsorted(offsets, anchors.places, "right") - 1]
        headers = sliding_window_view(data, HEADER_BYTES)[starts]
        context = sliding_window_view(
            np.pad(data, (self.lead, self.window)), self.lead + self.window
        )[anchors.places]
        n_before = anchors.places - anchors.firsts
        n_suffix = anchors.stops - 1 + self.window - anchors.places
        records = np.zeros(len(starts), self.record)
        records["suffix"] = context[:, self.lead :] * (
            np.arange(self.window, dtype=np.int32) < n_suffix[:, None]
        )
        records["before"] = context[:, : self.lead] * (
            np.arange(self.lead, 0, -1, dtype=np.int32) <= n_before[:, None]
        )
        records["n_suffix"], records["n_before"], records["key"] = (
            n_suffix,
            n_before,
            headers[:, :KEY_BYTES],
        )
        passage_offsets = (
            np.ascontiguousarray(headers[:, KEY_BYTES:]).view(">u4").ravel()
        )
        records["offset"] = passage_offsets + (anchors.places - starts - HEADER_BYTES)
        return records.view(self.string)

    def cores(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the k-mer prefix that must match for suffixes to share a window. No suffix sorts before its prefix."""
        return suffixes.astype(f"S{1 + self.core}")

    def windows(
        self, suffixes: np.ndarray, max_end: np.ndarray | int
    ) -> Iterator[np.ndarray]:
        """Expand suffixes into one suffix record per window ending within ``max_end`` bytes of the anchor.

        Yields one array per distance from the anchor, so identical windows are always in the same array.
        """
        records = suffixes.view(self.record)
        n_before = records["n_before"].astype(np.int64)
        max_end = np.minimum(records["n_suffix"], max_end)
        for shift in range(self.lead + 1):
            selected = suffixes[
                (n_before >= shift) & (max_end >= self.window - shift)
            ].view(self.record)
            if len(selected):
                windows = np.zeros(len(selected), self.record)
                windows["suffix"][:, :shift] = selected["before"][
                    :, self.lead - shift :
                ]
                windows["suffix"][:, shift:] = selected["suffix"][
                    :, : self.window - shift
                ]
                windows["is_window"], windows["n_suffix"] = True, self.window
                windows["key"], windows["offset"] = (
                    selected["key"],
                    selected["offset"] - shift,
                )
                yield windows.view(self.string)

    def _core_hashes(self, data: np.ndarray) -> np.ndarray:
        hashes = self._byte_hashes.take(data)
        for level in range(self.core.bit_length() - 1):
            hashes = (
                hashes[: -(1 << level)] * self._multipliers[level]
                + hashes[1 << level :]
            )
        return hashes

    def _least_places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimizer position for each window, breaking ties by the leftmost position."""
        minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span <= self.lead:
            step = min(span, self.lead + 1 - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return (minima & POSITION_MASK).view(np.int64)
