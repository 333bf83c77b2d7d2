"""NumPy and Arrow helpers for ragged arrays, spans and bit packing."""

import numpy as np
import pyarrow as pa

PACK_BATCH_SIZE = 1 << 20


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer of a binary or string array and its ``len(values) + 1`` boundary offsets."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from a byte buffer and offsets. Inverse of ``bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their sorted starts and stops."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = starts[1:] > stops[:-1]
    return np.concatenate([starts[:1], starts[1:][gaps]]), np.concatenate(
        [stops[:-1][gaps], stops[-1:]]
    )


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack the lowest ``width`` bits of each value, least significant first, with no padding between values."""
    parts = []
    for start in range(0, len(values) if width else 0, PACK_BATCH_SIZE):
        octets = (
            values[start : start + PACK_BATCH_SIZE]
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        parts.append(
            np.packbits(
                np.unpackbits(octets, axis=1, count=width, bitorder="little"),
                bitorder="little",
            )
        )
    return b"".join(parts)


def unpack_bits(data: bytes, width: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack ``count`` values written by ``pack_bits``. Supports widths of up to 56 bits."""
    int64_windows = np.ndarray(len(data) + 1, "<i8", data + bytes(8), strides=(1,))
    bit_positions = np.arange(count) * width + bit_offset
    return (int64_windows[bit_positions >> 3] >> (bit_positions & 7)) & (
        (1 << width) - 1
    )
