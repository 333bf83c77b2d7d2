"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import binary_array, bytes_and_offsets, lengths_to_offsets

SPACE = ord(" ")
REMEMBERED_WORDS = 1_000_000
MAX_CACHE_BYTES = 64 << 20


class Words(NamedTuple):
    """A tokenized batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    spellings: pa.LargeBinaryArray
    starts: np.ndarray
    bounds: np.ndarray


def build_fold_table(separator_pattern: bytes) -> bytes:
    """Build a translation table for ``fold`` that lowercases ASCII letters and maps separator bytes to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


def fold(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def split_at_spaces(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray | None = None
) -> Words:
    """Split into words at spaces, at text boundaries, and before each byte flagged in ``split_mask``."""
    in_word = data != SPACE
    is_start = np.concatenate([[True], ~in_word])
    is_start[offsets] = True
    is_start = in_word & (
        is_start[:-1] if split_mask is None else is_start[:-1] | split_mask
    )
    starts = np.flatnonzero(is_start)
    word_bytes = data[in_word]
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return Words(words, starts, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array, table: bytes) -> Words:
    data, offsets = bytes_and_offsets(texts)
    return split_at_spaces(fold(data, table), offsets)


def flatten_word_lists(
    word_lists: pa.ListArray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-word lists, returning the values and the start offset of each text's values."""
    return (
        word_lists.flatten().to_numpy(),
        lengths_to_offsets(word_lists.value_lengths().to_numpy())[bounds],
    )


class WordCache:
    """A size-bounded cache that memoizes an expensive per-word function."""

    def __init__(self, compute: Callable[[pa.LargeBinaryArray], pa.Array]):
        self._compute = compute
        self._known = pa.array([], pa.large_binary())
        self._results = compute(self._known)

    def __call__(self, words: pa.LargeBinaryArray) -> pa.Array:
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, words]).dictionary_encode()
        vocabulary = encoded.dictionary
        results = pa.concat_arrays(
            [self._results, self._compute(vocabulary[n_cached:])]
        )
        batch_results = results.take(encoded.indices[n_cached:])
        # Evict the newest entries first, since frequent words tend to appear early.
        while (
            len(vocabulary) > REMEMBERED_WORDS
            or vocabulary.nbytes + results.nbytes > MAX_CACHE_BYTES
        ):
            n_retained = len(vocabulary) * 7 // 8
            vocabulary = vocabulary[:n_retained]
            results = results[:n_retained]
        self._known, self._results = vocabulary, results
        return batch_results
