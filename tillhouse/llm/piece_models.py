"""Load a SentencePiece model file as the vocabulary for lattice-based tokenization.

The sentencepiece library is only used to parse the file and apply the model's normalisation rules, never to
tokenize text.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tillhouse.llm.arrays import binary_array, bytes_and_offsets
from tillhouse.llm.words import Words

WORD_BOUNDARY_MARKER = "▁"
# Surrogates never occur in valid text. The first marks a word end; the next four replace unknown 1-4 byte characters.
WORD_END = "\ud800"
PLACEHOLDER_CHARS = [chr(ord(WORD_END) + n_bytes) for n_bytes in range(1, 5)]
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
MAX_MODEL_BYTES = 64 << 20
PAIR_CACHE_SIZE = 600_000


def read_model(path: str) -> bytes:
    """Return the bytes of a model file after validating that it is supported and small enough to broadcast."""
    if Path(path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large for a SentencePiece model")
    content = Path(path).read_bytes()
    PieceModel(content)
    return content


class PieceModel:
    """A parsed SentencePiece vocabulary.

    ``spellings``, ``lengths`` and ``scores`` are indexed by piece id. The ids for ``WORD_END`` and
    ``PLACEHOLDER_CHARS`` follow the model's own ids.
    """

    def __init__(self, content: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(content)
        piece_type = proto.SentencePiece
        trainer = proto.trainer_spec
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the start of a word are supported"
            )
        if any(
            piece.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
            for piece in proto.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
        self.proto = proto
        self.is_bpe = trainer.model_type == trainer.BPE
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.unknown_id = self._library.unk_id()
        self.word_end_id = len(proto.pieces)
        self.byte_ids = [
            self._library.piece_to_id(f"<0x{byte:02X}>")
            for byte in range(256 * trainer.byte_fallback)
        ]
        normal_ids = [
            piece_id
            for piece_id, piece in enumerate(proto.pieces)
            if piece.type == piece_type.NORMAL
        ]
        self._score_of = {
            proto.pieces[piece_id].piece: proto.pieces[piece_id].score
            for piece_id in normal_ids
        }
        unknown_score = min(self._score_of.values()) - UNKNOWN_PENALTY
        self.spellings = [
            *(piece.piece for piece in proto.pieces),
            WORD_END,
            *PLACEHOLDER_CHARS,
        ]
        self.scores = [
            *(piece.score for piece in proto.pieces),
            0.0,
            *[unknown_score] * len(PLACEHOLDER_CHARS),
        ]
        self.lengths = [len(piece) for piece in self.spellings]
        self.lattice_ids = [*range(self.word_end_id, len(self.spellings)), *normal_ids]
        self._is_known = np.zeros(0x110000, bool)
        self._is_known[
            [ord(piece) for piece in (WORD_END, *self._score_of) if len(piece) == 1]
        ] = True
        self._is_inside_a_piece = np.zeros(1 << 16, bool)
        for piece in map(str.encode, self._score_of):
            for first, second in zip(piece, piece[1:]):
                self._is_inside_a_piece[first << 8 | second] = True
        self._pairs: dict[int, bool] = {}

    def words(self, texts: pa.Array) -> Words:
        """Normalise texts and split them at boundaries no piece can span, so each segment is an independent lattice."""
        normalised = pa.array(
            [self._library.normalize(text) for text in texts.to_pylist()],
            pa.large_binary(),
        )
        data, offsets = bytes_and_offsets(normalised)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._is_inside_a_piece.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[:-1] &= (
            data & 0xC0 != 0x80 if self.byte_ids else self._starts_known_character(data)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words(
            binary_array(data, boundaries),
            boundaries[:-1],
            np.searchsorted(boundaries, offsets),
        )

    def lattice_text(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert words to code points, appending ``WORD_END`` to each word.

        Returns the original code points and a copy with unknown characters replaced by placeholders.
        """
        data, offsets = bytes_and_offsets(words)
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        original = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        original = np.insert(
            original, np.searchsorted(character_starts, offsets[1:]), ord(WORD_END)
        )
        placeholders = ord(PLACEHOLDER_CHARS[0]) + np.searchsorted(
            [0x80, 0x800, 0x10000], original, "right"
        )
        return original, np.where(
            self._is_known[original], original, placeholders.astype(np.uint32)
        )

    def may_follow(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE encodes the concatenation of two pieces as those same two pieces.

        A piece sequence is the BPE encoding of its text if and only if this holds for every adjacent pair, so only
        one lattice path is valid. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
        """
        is_allowed = self._pairs.get(left_id << 32 | right_id)
        if is_allowed is None:
            if len(self._pairs) >= PAIR_CACHE_SIZE:
                self._pairs.clear()
            pieces = [
                self.spellings[piece_id]
                for piece_id in (left_id, right_id)
                if piece_id < self.word_end_id
            ]
            is_allowed = self._pairs[left_id << 32 | right_id] = (
                self._merged("".join(pieces)) == pieces
            )
        return is_allowed

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        get_score = self._score_of.get
        neg_inf = -np.inf
        scores = [
            get_score(left + right, neg_inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        while (best_score := max(scores, default=neg_inf)) > neg_inf:
            merge_idx = scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
            del scores[merge_idx]
            for pair_idx in range(
                max(merge_idx - 1, 0), min(merge_idx + 1, len(scores))
            ):
                scores[pair_idx] = get_score(
                    symbols[pair_idx] + symbols[pair_idx + 1], neg_inf
                )
        return symbols

    def _starts_known_character(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a known ASCII character or word boundary marker.

        Splitting only at these positions keeps runs of unknown characters intact.
        """
        is_start = (data < 0x80) & self._is_known[:256].take(data)
        if self._is_known[ord(WORD_BOUNDARY_MARKER)]:
            first, second, third = WORD_BOUNDARY_MARKER.encode()
            is_start[:-2] |= (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
        return is_start
