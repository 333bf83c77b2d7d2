"""SentencePiece encoding (via suffix array matching) and decoding.

Words in a block that are not yet in the worker's cache are concatenated and indexed with a suffix array. Two binary
searches per piece find all its occurrences, which form the lattice edges. The edges are sorted by position and
relaxed from left to right, and the resulting path is the encoding.
"""

import math
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tillhouse.llm.blocks import WorkerCache, map_blocks
from tillhouse.llm.corpus import text_as_bytes, with_struct_fields
from tillhouse.llm.piece_models import WORD_BOUNDARY_MARKER, PieceModel, read_model
from tillhouse.llm.words import WordCache, flatten_word_lists

ENCODE_BLOCK_BYTES = 2 << 20
INDEXED_CHARACTERS = 1 << 16
ENCODED_SCHEMA = "ids array<int>, round_trips boolean"

Edges = Iterable[tuple[int, int]]


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize ``text`` and add ``ids`` (matching the sentencepiece library's output) and ``round_trips``.

    Supports BPE and unigram models. Unigram scores are summed in double precision, whereas the library rounds.
    ``round_trips`` indicates whether the ids decode to the original text, which normalisation or unknown characters
    can prevent.

    Null and empty texts produce no ids. Each row is encoded independently and in full, so duplicate rows and nulls
    in other columns are preserved, and empty input produces empty output. Existing columns with the same names as
    the added columns are overwritten.
    """
    codec = WorkerCache(docs.sparkSession, Codec, read_model(model_path))

    def encode_block(texts: pa.Array) -> dict:
        ids, offsets = codec.get().encode(texts)
        decoded = codec.get().decode(ids, offsets).cast(pa.large_binary())
        return {
            "ids": list_array(ids, offsets),
            "round_trips": pc.equal(decoded, texts),
        }

    return with_struct_fields(
        docs,
        map_blocks(text_as_bytes(), encode_block, ENCODED_SCHEMA, ENCODE_BLOCK_BYTES),
    )


def decode(rows: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, overwriting it if it exists.

    A null list is treated as empty. Null and out-of-range ids map to the unknown piece, control pieces produce no
    text, and each invalid UTF-8 byte decodes to U+FFFD.
    """
    codec = WorkerCache(rows.sparkSession, Codec, read_model(model_path))

    def decode_batch(ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return codec.get().decode(ids.flatten().fill_null(-1).to_numpy(), offsets)

    return rows.withColumn("text", arrow_udf(decode_batch, "string")("ids"))


class Codec:
    def __init__(self, content: bytes):
        model = self._model = PieceModel(content)
        self._piece_ids = np.array(
            sorted(model.lattice_ids, key=model.spellings.__getitem__)
        )
        self._piece_lengths = np.array(model.lengths)[self._piece_ids]
        self._depth = int(self._piece_lengths.max())
        pieces = [model.spellings[piece_id] for piece_id in self._piece_ids]
        self._least_suffixes = np.array(pieces, f"U{self._depth}")
        self._greatest_suffixes = np.array(
            [piece.ljust(self._depth, "\U0010ffff") for piece in pieces]
        )
        surfaces = [self._surface(piece) for piece in model.proto.pieces]
        # The second half of _surfaces is used at the start of a text and omits the leading space added by encoding.
        self._is_marked = [
            piece.piece.startswith(WORD_BOUNDARY_MARKER) for piece in model.proto.pieces
        ]
        self._surfaces = [
            *surfaces,
            *(
                surface[has_marker:]
                for surface, has_marker in zip(surfaces, self._is_marked)
            ),
        ]
        self._surface_array = pa.array(self._surfaces, pa.large_binary())
        self._encoded = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        words = self._model.words(texts)
        return flatten_word_lists(self._encoded(words.spellings), words.bounds)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        vocab_size = self._model.word_end_id
        rules = self._model.proto.normalizer_spec
        ids = np.where(
            (ids >= 0) & (ids < vocab_size), ids, self._model.unknown_id
        ).astype(np.int32)
        if rules.add_dummy_prefix or rules.remove_extra_whitespaces:
            for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
                for pos in range(start, stop):
                    piece_id = ids[pos]
                    ids[pos] += vocab_size
                    if (
                        self._surfaces[ids[pos]]
                        or self._is_marked[piece_id]
                        and not rules.remove_extra_whitespaces
                    ):
                        break
        data, piece_offsets = bytes_and_offsets(self._surface_array.take(ids))
        texts = binary_array(data, piece_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "�", text) for text in escaped], pa.string()
            )

    def _surface(self, piece) -> bytes:
        if piece.type == piece.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        if piece.type == piece.UNKNOWN:
            return self._model.proto.trainer_spec.unk_surface.encode()
        return (
            b""
            if piece.type == piece.CONTROL
            else piece.piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        original, text = self._model.lattice_text(words)
        edges = chain.from_iterable(
            self._edges(text, start)
            for start in range(0, len(text), INDEXED_CHARACTERS)
        )
        relax = self._relax_by_merges if self._model.is_bpe else self._relax_by_score
        ids = np.array(
            self._trace_back(relax(edges, len(text)), original)[::-1], np.int32
        )
        word_ends = np.flatnonzero(ids == self._model.word_end_id)
        return list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _edges(self, text: np.ndarray, start: int) -> Edges:
        """Return (position, piece id) for every piece that starts in one chunk of the text, ordered by position.

        No piece is longer than ``_depth``, so suffixes only need to be sorted on their first ``_depth`` characters.
        """
        n_suffixes = min(INDEXED_CHARACTERS, len(text) - start)
        chunk = np.pad(text[start : start + n_suffixes + self._depth], (0, self._depth))
        suffixes = np.array(
            sliding_window_view(chunk, self._depth)[:n_suffixes], order="C"
        ).view(f"U{self._depth}")[:, 0]
        suffix_array = np.argsort(suffixes)
        lower_bounds = np.searchsorted(
            suffixes, self._least_suffixes, "left", suffix_array
        )
        counts = (
            np.searchsorted(suffixes, self._greatest_suffixes, "right", suffix_array)
            - lower_bounds
        )
        edges = np.sort(
            (suffix_array[concat_ranges(lower_bounds, counts)] + start) << 32
            | np.repeat(self._piece_ids, counts)
        )
        return zip((edges >> 32).tolist(), (edges & 0xFFFFFFFF).tolist())

    def _relax_by_score(self, edges: Edges, size: int) -> list[int]:
        """Return the last piece on the best (Viterbi) path to each position. Ties go to the longest piece, seen first."""
        lengths = self._model.lengths
        scores = self._model.scores
        word_end_id = self._model.word_end_id
        best_scores = [0.0] + [-math.inf] * size
        backpointers = [word_end_id] * (size + 1)
        for start, piece in edges:
            stop = start + lengths[piece]
            score = 0.0 if piece == word_end_id else best_scores[start] + scores[piece]
            if score > best_scores[stop]:
                best_scores[stop], backpointers[stop] = score, piece
        return backpointers

    def _relax_by_merges(self, edges: Edges, size: int) -> list[int]:
        """Return the last piece on the unique valid BPE path to each position."""
        lengths = self._model.lengths
        may_follow = self._model.may_follow
        backpointers = [self._model.word_end_id] + [-1] * size
        for start, piece in edges:
            stop = start + lengths[piece]
            if backpointers[stop] < 0 and may_follow(backpointers[start], piece):
                backpointers[stop] = piece
        return backpointers

    def _trace_back(self, backpointers: list[int], original: np.ndarray) -> list[int]:
        """Backtrack through the lattice and return the piece ids in reverse order.

        Unknown characters use byte fallback if the model supports it; otherwise each run becomes one unknown piece.
        """
        model, path, stop = self._model, [], len(original)
        while stop:
            piece = backpointers[stop]
            stop -= model.lengths[piece]
            if piece <= model.word_end_id:
                path.append(piece)
            elif model.byte_ids:
                path += [
                    model.byte_ids[byte] for byte in chr(original[stop]).encode()[::-1]
                ]
            elif path[-1] != model.unknown_id:
                path.append(model.unknown_id)
        return path
