"""Compute sets of hashed word n-grams (shingles) for a block of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tillhouse.llm.words import build_fold_table, split_words

WORD_BYTE_MAP = build_fold_table(rb"[\x20\x09-\x0D]")
HASH_BITS = 58
# The golden ratio as a 64-bit fraction, a common multiplier for mixing bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes and each text's offset into it.

    Hashes occupy the upper ``HASH_BITS`` bits. Texts are split on ASCII whitespace and A-Z is lowercased. A text
    with fewer than ``shingle_size`` words produces a single shingle, and a text with no words produces none.
    """
    words = split_words(texts, WORD_BYTE_MAP)
    encoded = words.spellings.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    # Zero-pad after each text so that short texts still fill one shingle.
    padded = np.zeros(len(encoded) + shingle_size * len(texts), np.uint64)
    padded[
        np.arange(len(encoded)) + shingle_size * offsets_to_row_indices(words.bounds)
    ] = word_hashes[encoded.indices.to_numpy()]
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for pos in range(shingle_size):
        hashes = (hashes ^ hashes >> np.uint64(32)) * HASH_MULTIPLIER + padded[
            pos : pos + len(hashes)
        ]
    hashes <<= np.uint64(64 - HASH_BITS)
    sets = []
    for row, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
        offset = start + shingle_size * row
        n_shingles = max(stop - start - shingle_size + 1, stop > start)
        sorted_hashes = np.sort(hashes[offset : offset + n_shingles])
        sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )
