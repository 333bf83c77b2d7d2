"""Batch encoding of texts to token ids with the Hugging Face tokenizers library."""

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.arrays import bytes_and_offsets, list_array, lengths_to_offsets
from tillhouse.llm.words import (
    SPACE,
    WordCache,
    fold,
    flatten_word_lists,
    split_at_spaces,
)

WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
IS_CLOSING_PUNCTUATION = bytes(byte in b".,:;!?" for byte in range(256))
WORDS_PER_CALL = 256


class IdEncoder:
    """Encodes full texts to the same ids as the underlying tokenizer, without special tokens, truncation or padding.

    Set ``uncased_words`` only if the tokenizer lowercases, discards whitespace and splits punctuation from letters.
    A text's ids are then the concatenation of its words' ids, so each word is encoded once and cached.
    """

    def __init__(self, tokenizer_json: str, uncased_words: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encoded = WordCache(self._encode_words) if uncased_words else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offset at which each text's ids start."""
        if self._encoded is None:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in _decode_strings(texts)
            ]
            return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
                list(map(len, ids))
            )
        data, offsets = bytes_and_offsets(texts)
        data = fold(data, WHITESPACE_TO_SPACE)
        is_lower = (data >= ord("a")) & (data <= ord("z"))
        # Lowercase only title-case initials. Other capitals may be part of a special token or carry an accent.
        is_initial = (
            (data[:-2] == SPACE)
            & (data[1:-1] >= ord("A"))
            & (data[1:-1] <= ord("Z"))
            & is_lower[2:]
        )
        data[1:-1][is_initial] += ord("a") - ord("A")
        words = split_at_spaces(
            data,
            offsets,
            fold(data, IS_CLOSING_PUNCTUATION).view(bool) & np.roll(is_lower, 1),
        )
        return flatten_word_lists(self._encoded(words.spellings), words.bounds)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        decoded_words = _decode_strings(words)
        ids = []
        lengths = []
        for start in range(0, len(decoded_words), WORDS_PER_CALL):
            batch = decoded_words[start : start + WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        return list_array(np.array(ids, np.uint32), lengths_to_offsets(lengths))


def _decode_strings(values: pa.Array) -> list[str]:
    return [value.decode(errors="replace") for value in values.to_numpy(False)]
