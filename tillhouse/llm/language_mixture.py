"""Identify the languages in each text and estimate their proportions.

Each text is modelled as a mixture: every word comes from one language, with a likelihood given by its character
n-grams. Expectation-maximisation estimates the proportions for a set of languages. The set starts with the best
single language and grows greedily while the log-likelihood gain exceeds a penalty. See Lui, Lau and
Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import (
    bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tillhouse.llm.blocks import WorkerCache, blocks, map_blocks
from tillhouse.llm.corpus import text_as_valid_utf8, with_struct_fields
from tillhouse.llm.words import SPACE, build_fold_table, split_words

UNDETERMINED = "und"
LETTER_BYTE_MAP = build_fold_table(rb"[^a-z\x80-\xFF]")
MAX_NGRAM_LENGTH = 4
# N-grams are hashed into 2**18 buckets, or fewer if the table would otherwise exceed MODEL_CELLS.
BUCKET_BITS = 18
MODEL_CELLS = 1 << 24
MAX_LANGUAGES = 4096
# Interpolation weight of the cross-language average in each language's n-gram distribution.
SMOOTHING = 0.02
# Floor on a word's relative likelihood, since names and loanwords occur in every language.
MIN_LIKELIHOOD = 1e-3
LETTERS_PER_WORD = 5
LANGUAGE_PENALTY = 10.0
TRIAL_SHARES = (0.02, 0.2)
EM_TOLERANCE, EM_STEPS = 1e-4, 200
INFERENCE_BLOCK_BYTES = 2 << 20
PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Character n-gram model with log-probabilities by language (rows) and n-gram bucket (columns)."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit on the n-gram counts of all rows with a ``lang`` and a letter in ``text``, including duplicates."""
        labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        labelled = labelled.select(
            col("lang").cast("string"), text_as_valid_utf8().alias("text")
        )
        languages = sorted(
            row.lang
            for row in labelled.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"More than {MAX_LANGUAGES} different values of lang")
        bits = min(
            BUCKET_BITS, (MODEL_CELLS // max(len(languages), 1)).bit_length() - 1
        )

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(languages), 1 << bits))
            for batch in batches:
                for lang in pc.unique(batch["lang"]):
                    for texts in blocks(
                        [batch["text"].filter(pc.equal(batch["lang"], lang))]
                    ):
                        counts[languages.index(lang.as_py())] += _count_ngrams(
                            texts, bits
                        )
            cells = np.flatnonzero(counts)
            yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

        totals = (
            labelled.mapInArrow(count_partition, "cell long, count double")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        counts = np.zeros((len(languages), 1 << bits))
        counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        smoothed = (
            (1 - SMOOTHING) * frequencies
            + SMOOTHING * frequencies.sum(axis=0) / max(len(languages), 1)
            + 1e-12
        )
        return cls(languages, np.log(smoothed).astype(np.float32))

    def predict(self, docs: DataFrame, penalty: float = LANGUAGE_PENALTY) -> DataFrame:
        """Add ``languages``, sorted by descending share of letters, and its top entry as ``lang_pred`` and ``score``.

        Each additional language must raise the log-likelihood by ``penalty`` plus half the log word count, in nats.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties are broken by language name. Each row is scored independently on its full text, so duplicate rows and
        nulls in other columns are preserved, and empty input produces empty output. Input columns with the same
        names as the output columns are overwritten.
        """
        model = WorkerCache(
            docs.sparkSession, LanguageModel, self.languages, self.log_probabilities
        )
        predictions = map_blocks(
            text_as_valid_utf8(),
            lambda texts: model.get().infer(texts, penalty),
            PREDICTION_SCHEMA,
            INFERENCE_BLOCK_BYTES,
        )
        return with_struct_fields(docs, predictions)

    def infer(self, texts: pa.Array, penalty: float) -> dict:
        """Compute the ``predict`` output columns for one block of texts."""
        mixtures = [[] for _ in range(len(texts))]
        rows = np.flatnonzero(
            pc.match_substring_regex(texts.cast(pa.large_string()), r"\p{L}").to_numpy(
                False
            )
        )
        if self.languages and len(rows):
            vocabulary, bags = _build_bags_of_words(texts.take(rows))
            for row, shares in zip(
                rows, _select_languages(bags, self._likelihoods(vocabulary), penalty)
            ):
                detected = [
                    (self.languages[lang_idx], float(shares[lang_idx]))
                    for lang_idx in np.flatnonzero(shares)
                ]
                mixtures[row] = sorted(detected, key=lambda entry: -entry[1])
        lang_pred, score = zip(
            *(mixture[0] if mixture else (UNDETERMINED, 0.0) for mixture in mixtures)
        )
        return {"lang_pred": lang_pred, "score": score, "languages": mixtures}

    def _likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return likelihoods by language (rows) and word (columns), relative to each word's most likely language."""
        log_likelihoods = np.zeros((len(self.languages), len(words)), np.float32)
        for word_ids, buckets in _hash_ngrams(
            words, self.log_probabilities.shape[1].bit_length() - 1
        ):
            for lang_idx, log_probabilities in enumerate(self.log_probabilities):
                log_likelihoods[lang_idx] += np.bincount(
                    word_ids, log_probabilities.take(buckets), len(words)
                )
        # Each letter appears in n-grams of every length, so normalise to count it once.
        return np.maximum(
            np.exp((log_likelihoods - log_likelihoods.max(axis=0)) / MAX_NGRAM_LENGTH),
            MIN_LIKELIHOOD,
        )


class _Bags(NamedTuple):
    """Bags of words for a batch of texts, weighted by letter count. ``sizes`` is each text's distinct word count."""

    words: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def sums(self, values: np.ndarray | float) -> np.ndarray:
        """Return per-text weighted sums of ``values``, whose last axis has one entry per word."""
        return np.add.reduceat(
            values * self.weights, lengths_to_offsets(self.sizes)[:-1], axis=-1
        )

    def places_of(self, text_mask: np.ndarray) -> np.ndarray:
        return concat_ranges(
            lengths_to_offsets(self.sizes)[:-1][text_mask], self.sizes[text_mask]
        )

    def only(self, text_mask: np.ndarray) -> "_Bags":
        indices = self.places_of(text_mask)
        return _Bags(self.words[indices], self.weights[indices], self.sizes[text_mask])


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise into lowercase runs of letters and return the vocabulary, word ids and per-text word offsets."""
    lowered = pc.utf8_lower(texts.cast(pa.large_string()))
    words = split_words(
        pc.replace_substring_regex(lowered, r"[^\p{L}\p{M}\x00-\x7F]", " "),
        LETTER_BYTE_MAP,
    )
    encoded = words.spellings.dictionary_encode()
    return (
        encoded.dictionary.view(pa.large_string()),
        encoded.indices.to_numpy(),
        words.bounds,
    )


def _hash_ngrams(words: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield every n-gram's word id and hash bucket. Words are space-padded on both sides."""
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    codepoints = np.frombuffer(
        bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    codepoints = np.insert(codepoints, np.repeat(offsets, 2)[1:-1], SPACE)
    word_ids = offsets_to_row_indices(offsets + 2 * np.arange(len(offsets)))
    hashes = np.zeros(len(codepoints) + 1, np.uint32)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = ((hashes ^ hashes >> 15)[:-1] + codepoints[length - 1 :]) * np.uint32(
            0x9E3779B1
        )
        is_valid = (
            codepoints != SPACE
            if length == 1
            else word_ids[: len(hashes)] == word_ids[length - 1 :]
        )
        yield word_ids[: len(hashes)][is_valid], (hashes[is_valid] >> 32 - bits).astype(
            np.int64
        )


def _count_ngrams(texts: pa.Array, bits: int) -> np.ndarray:
    vocabulary, word_ids, _ = _dictionary_encode_words(texts)
    word_counts = np.bincount(word_ids, minlength=len(vocabulary))
    return sum(
        np.bincount(buckets, word_counts[ids], 1 << bits)
        for ids, buckets in _hash_ngrams(vocabulary, bits)
    )


def _build_bags_of_words(texts: pa.Array) -> tuple[pa.Array, _Bags]:
    vocabulary, word_ids, offsets = _dictionary_encode_words(texts)
    text_word_keys, counts = np.unique(
        offsets_to_row_indices(offsets) << 32 | word_ids, return_counts=True
    )
    words = text_word_keys & 0xFFFFFFFF
    weights = counts * pc.utf8_length(vocabulary).to_numpy()[words] / LETTERS_PER_WORD
    return vocabulary, _Bags(
        words, weights, np.bincount(text_word_keys >> 32, minlength=len(texts))
    )


def _select_languages(
    bags: _Bags, likelihoods: np.ndarray, penalty: float
) -> np.ndarray:
    """Return shares by text (rows) and language (columns); 0 where a language's gain does not exceed the penalty."""
    monolingual_scores = np.array(
        [
            bags.sums(np.log(lang_likelihoods)[bags.words])
            for lang_likelihoods in likelihoods
        ]
    )
    active_rows = np.arange(len(bags.sizes))
    selected = monolingual_scores.argmax(axis=0)[None]
    scores = monolingual_scores.max(axis=0)
    shares = np.ones(selected.shape)
    result = np.zeros((len(active_rows), len(likelihoods)))
    result[active_rows, selected] = shares
    while len(active_rows) and len(selected) < len(likelihoods):
        selected = np.vstack(
            [selected, _select_next_language(bags, likelihoods, selected, shares)]
        )
        initial_shares = np.vstack(
            [
                shares * (1 - TRIAL_SHARES[-1]),
                np.full(len(active_rows), TRIAL_SHARES[-1]),
            ]
        )
        word_likelihoods = _gather_word_likelihoods(bags, likelihoods, selected)
        shares = _expectation_maximisation(bags, word_likelihoods, initial_shares)
        new_scores = bags.sums(
            np.log(_mixture_likelihoods(bags, word_likelihoods, shares))
        )
        improved = new_scores - scores > penalty + np.log1p(bags.sums(1.0)) / 2
        active_rows = active_rows[improved]
        selected = selected[:, improved]
        shares = shares[:, improved]
        scores = new_scores[improved]
        bags = bags.only(improved)
        result[active_rows, selected] = shares
    return result


def _gather_word_likelihoods(
    bags: _Bags, likelihoods: np.ndarray, selected: np.ndarray
) -> np.ndarray:
    """Return each word's likelihood under the languages selected for its text."""
    return likelihoods[np.repeat(selected, bags.sizes, axis=1), bags.words]


def _mixture_likelihoods(
    bags: _Bags, word_likelihoods: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    return (word_likelihoods * np.repeat(shares, bags.sizes, axis=1)).sum(axis=0)


def _select_next_language(
    bags: _Bags, likelihoods: np.ndarray, selected: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """For each text, return the unselected language with the highest log-likelihood at a small trial share."""
    mixture = _mixture_likelihoods(
        bags, _gather_word_likelihoods(bags, likelihoods, selected), shares
    ).astype(np.float32)
    scores = np.zeros((len(likelihoods), len(bags.sizes)))
    for lang_idx, lang_likelihoods in enumerate(likelihoods):
        candidate = lang_likelihoods[bags.words]
        scores[lang_idx] = np.max(
            [
                bags.sums(np.log((1 - share) * mixture + share * candidate))
                for share in TRIAL_SHARES
            ],
            axis=0,
        )
    np.put_along_axis(scores, selected, -np.inf, axis=0)
    return scores.argmax(axis=0)


def _expectation_maximisation(
    bags: _Bags, word_likelihoods: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Update the shares until convergence. Each text stops independently, so results do not depend on batching."""
    active_rows = np.arange(len(bags.sizes))
    for _ in range(EM_STEPS):
        expected_counts = shares[:, active_rows] * bags.sums(
            word_likelihoods
            / _mixture_likelihoods(bags, word_likelihoods, shares[:, active_rows])
        )
        new_shares = expected_counts / expected_counts.sum(axis=0)
        unconverged = (
            np.abs(new_shares - shares[:, active_rows]).max(axis=0) > EM_TOLERANCE
        )
        shares[:, active_rows] = new_shares
        if not unconverged.any():
            break
        if not unconverged.all():
            active_rows = active_rows[unconverged]
            word_likelihoods = word_likelihoods[:, bags.places_of(unconverged)]
            bags = bags.only(unconverged)
    return shares
