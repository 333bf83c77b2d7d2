"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Level 0 holds the lowest bits of every value. A continuation bitmap flags the values that have more bits, and their
next chunks are stored at level 1 in the same order, and so on. A value's index at the next level is therefore the
number of set bits before its own, which a rank directory gives after scanning at most ``RANK_STEP`` bits. See
Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).

Layout (little-endian, least significant bit first):

    number of levels (1 byte), then per level its width (1 byte) and its number of chunks (4 bytes)
    per level: the packed chunks, then (except for the last level) the bitmap and a 4-byte rank per ``RANK_STEP`` bits
"""

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, pack_bits, unpack_bits

RANK_STEP = 512
LEVEL_HEADER_FORMAT = "<BI"


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the per-level chunk widths that minimise the encoded size of ``values``."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]
    flag_cost = 1 + 32 / RANK_STEP
    best_by_start_bit = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        best_by_start_bit[low] = min(
            (
                counts_by_bit[low] * (high - low + flag_cost * (high < n_bits)) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_by_start_bit.items()
        )
    return best_by_start_bit[0][1]


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative integers of up to 32 bits. Requires fewer than ``2**32`` values."""
    widths = optimal_chunk_widths(values)
    header, body = [bytes([len(widths)])], []
    for level, width in enumerate(widths, 1):
        header.append(struct.pack(LEVEL_HEADER_FORMAT, width, len(values)))
        body.append(pack_bits(values, width))
        if level < len(widths):
            has_more_bits = values >= 1 << width
            bitmap = np.packbits(has_more_bits, bitorder="little")
            ranks = lengths_to_offsets(np.bitwise_count(bitmap))[:: RANK_STEP // 8][
                : len(values) // RANK_STEP + 1
            ]
            body += [bitmap.tobytes(), ranks.astype("<u4").tobytes()]
            values = values[has_more_bits] >> width
    return b"".join(header + body)


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class Reader:
    """Random-access decoder that fetches only the required bytes through ``read(offset, size)``."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read, self._levels = read, []
        header = read(1, read(0, 1)[0] * struct.calcsize(LEVEL_HEADER_FORMAT))
        chunks_offset = 1 + len(header)
        for width, count in struct.iter_unpack(LEVEL_HEADER_FORMAT, header):
            bitmap_offset = chunks_offset + (count * width + 7) // 8
            ranks_offset = bitmap_offset + (count + 7) // 8
            self._levels.append(
                _Level(width, chunks_offset, bitmap_offset, ranks_offset)
            )
            chunks_offset = ranks_offset + 4 * (count // RANK_STEP + 1)

    def values(self, start: int, count: int, depth: int = 0) -> np.ndarray:
        """Decode ``count`` values from index ``start`` of level ``depth``, omitting the bits of earlier levels."""
        level = self._levels[depth]
        data, bit_offset = self._bits(
            level.chunks_at, start * level.width, count * level.width
        )
        values = unpack_bits(data, level.width, count, bit_offset)
        if depth + 1 < len(self._levels):
            continued = np.flatnonzero(self._marks(level, start, count))
            if len(continued):
                values[continued] |= (
                    self.values(self._rank(level, start), len(continued), depth + 1)
                    << level.width
                )
        return values

    def _bits(
        self, section_offset: int, bit_offset: int, n_bits: int
    ) -> tuple[bytes, int]:
        return (
            self._read(
                section_offset + bit_offset // 8, (bit_offset % 8 + n_bits + 7) // 8
            ),
            bit_offset % 8,
        )

    def _marks(self, level: _Level, start: int, count: int) -> np.ndarray:
        data, offset = self._bits(level.bitmap_at, start, count)
        return np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little").view(
            bool
        )[offset : offset + count]

    def _rank(self, level: _Level, position: int) -> int:
        block_index, remainder = divmod(position, RANK_STEP)
        block_rank = int.from_bytes(
            self._read(level.ranks_at + 4 * block_index, 4), "little"
        )
        return block_rank + int(
            np.count_nonzero(self._marks(level, position - remainder, remainder))
        )
