"""Token counting without materializing the tokens.

An Aho-Corasick automaton emits vocabulary matches by end position, longest first. The Viterbi pass over these matches
keeps only a score and a token count per position in a ring buffer, with no lattice, backpointers or token ids.
"""

import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import offsets_to_row_indices
from tillhouse.llm.blocks import WorkerCache, map_blocks
from tillhouse.llm.corpus import text_as_bytes, with_struct_fields
from tillhouse.llm.piece_models import PieceModel, read_model
from tillhouse.llm.words import WordCache

COUNTS_SCHEMA = "n_tokens long, path_score double, n_bpe_tokens long"


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens`` and ``path_score``, the length and score of the best unigram segmentation of ``text``.

    Follows unigram tokenizer semantics. A later candidate must score strictly higher, so ties go to the longest final
    piece. An unknown character scores 10 below the lowest-scoring piece. With byte fallback it counts as one token
    per byte; otherwise consecutive unknown characters count as one token. Scores are summed in double precision.

    A BPE model's pieces and scores can be used the same way, although its tokenizer applies merges instead. For BPE
    models, ``n_bpe_tokens`` holds that tokenizer's exact count, computed from the same matches; otherwise it is null.

    Null and empty texts have 0 tokens. Each row is counted independently and in full, so duplicate rows and nulls in
    other columns are preserved, and empty input gives empty output. Existing columns with the same names as the
    output columns are overwritten.
    """
    counter = WorkerCache(docs.sparkSession, TokenCounter, read_model(model_path))
    return with_struct_fields(
        docs,
        map_blocks(
            text_as_bytes(), lambda texts: counter.get().count(texts), COUNTS_SCHEMA
        ),
    )


class TokenCounter:
    def __init__(self, content: bytes):
        model = self._model = PieceModel(content)
        self._automaton = ahocorasick.Automaton()
        for piece_id in model.lattice_ids:
            n_tokens = max(piece_id - model.word_end_id, 1) if model.byte_ids else 1
            match = (
                piece_id,
                model.lengths[piece_id],
                model.scores[piece_id],
                n_tokens,
            )
            self._automaton.add_word(model.spellings[piece_id], match)
        self._automaton.make_automaton()
        self._ring_size = 1 << max(model.lengths).bit_length()
        self._counted = WordCache(self._count_words)

    def count(self, texts: pa.Array) -> dict:
        words = self._model.words(texts)
        row_indices = offsets_to_row_indices(words.bounds)
        word_stats = self._counted(words.spellings).flatten()
        n_tokens, score, n_bpe_tokens = (
            np.bincount(row_indices, col.to_numpy(), len(texts)) for col in word_stats
        )
        return {
            "n_tokens": n_tokens.astype(np.int64),
            "path_score": score,
            "n_bpe_tokens": (
                n_bpe_tokens.astype(np.int64)
                if self._model.is_bpe
                else pa.nulls(len(texts))
            ),
        }

    def _count_words(self, words: pa.Array) -> pa.StructArray:
        text = (
            self._model.lattice_text(words)[1]
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        counts, scores = self._best_paths(text)
        bpe_counts = self._merge_counts(text) if self._model.is_bpe else counts
        columns = [
            np.array(counts, np.int32),
            np.array(scores, np.float64),
            np.array(bpe_counts, np.int32),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "score", "n_merged"])

    def _best_paths(self, text: str) -> tuple[list[int], list[float]]:
        """Return the token count and score of each word's Viterbi path."""
        word_end_id = self._model.word_end_id
        fuse_unknowns = not self._model.byte_ids
        mask = self._ring_size - 1
        best_scores = [0.0] * self._ring_size
        counts = [0] * self._ring_size
        word_counts, word_scores = [], []
        position = -1
        current_best = -math.inf
        last_unknown_pos = -2
        for end, (piece_id, length, score, n_tokens) in self._automaton.iter(text):
            prev_slot = (end - length) & mask
            score += best_scores[prev_slot]
            if end == position and score <= current_best:
                continue
            n_tokens += counts[prev_slot]
            if piece_id == word_end_id:
                word_counts.append(counts[prev_slot])
                word_scores.append(best_scores[prev_slot])
                score, n_tokens = 0.0, 0
            elif piece_id > word_end_id and fuse_unknowns:
                n_tokens = n_tokens - (last_unknown_pos == end - 1)
                last_unknown_pos = end
            position, current_best = end, score
            best_scores[end & mask], counts[end & mask] = score, n_tokens
        return word_counts, word_scores

    def _merge_counts(self, text: str) -> list[int]:
        """Return each word's BPE token count, using the unique path whose adjacent pieces are all compatible."""
        word_end_id = self._model.word_end_id
        may_follow = self._model.may_follow
        mask = self._ring_size - 1
        last_ids = [word_end_id] * self._ring_size
        counts = [0] * self._ring_size
        word_counts = []
        last_end = -1
        fuse_unknowns = not self._model.byte_ids
        for end, (piece_id, length, _, n_tokens) in self._automaton.iter(text):
            if end > last_end and may_follow(
                last_ids[prev_slot := (end - length) & mask], piece_id
            ):
                n_tokens -= (
                    fuse_unknowns
                    and piece_id > word_end_id
                    and last_ids[prev_slot] > word_end_id
                )
                last_end, last_ids[end & mask], counts[end & mask] = (
                    end,
                    piece_id,
                    counts[prev_slot] + n_tokens,
                )
                if piece_id == word_end_id:
                    word_counts.append(counts[prev_slot])
                    counts[end & mask] = 0
        return word_counts
