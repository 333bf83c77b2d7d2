"""Golomb coding with a power-of-two divisor (Rice coding).

Each value is encoded as a unary quotient and a fixed-width remainder. All remainders are stored before all
quotients, which takes the same space as interleaving them and allows vectorised decoding.
"""

import struct

import numpy as np

from tillhouse.llm.arrays import pack_bits, unpack_bits

# Value count and remainder width in bits.
HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative integers below ``2**56``, tuning the divisor to a geometric distribution with their mean."""
    mean = int(values.mean()) if len(values) else 0
    width = max(mean.bit_length() - 1, 0)
    lengths = (values >> width) + 1
    unary = np.zeros(lengths.sum(), bool)
    unary[np.cumsum(lengths) - 1] = True
    return (
        struct.pack(HEADER_FORMAT, len(values), width)
        + pack_bits(values, width)
        + np.packbits(unary).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    count, width = struct.unpack_from(HEADER_FORMAT, encoded)
    remainders_offset = struct.calcsize(HEADER_FORMAT)
    quotients_offset = remainders_offset + (count * width + 7) // 8
    stop_positions = np.flatnonzero(
        np.unpackbits(np.frombuffer(encoded[quotients_offset:], np.uint8)).view(bool)
    )
    quotients = np.diff(stop_positions, prepend=-1) - 1
    return quotients << width | unpack_bits(
        encoded[remainders_offset:quotients_offset], width, count
    )
