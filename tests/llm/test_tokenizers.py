"""Test encoding and token counting against the sentencepiece and tokenizers libraries. No tokenizer is trained."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    create_df,
    edge_case_documents,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, collect_rows
from tillhouse.llm import queries, sentence_pieces
from tillhouse.llm.arrays import list_array
from tillhouse.llm.corpus import tokenizer_file
from tillhouse.llm.piece_models import read_model
from tillhouse.llm.token_counts import TokenCounter, count_tokens

EDGE_CASE_DOCS = [
    *edge_case_documents(),
    (None, "twice"),
    (None, "twice"),
    (99, "so long, " * 100_000 + "z" * 150_000),
]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


def build_synthetic_model(model_type: str, byte_fallback: bool, seed: int) -> bytes:
    """Build a serialized SentencePiece model with few distinct scores to force frequent ties."""
    rng = random.Random(seed)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    proto.normalizer_spec.name, proto.normalizer_spec.remove_extra_whitespaces = (
        "identity",
        seed % 2,
    )
    proto.pieces.add(piece="<unk>", type="UNKNOWN")
    proto.pieces.add(piece="<s>", type="CONTROL")
    for byte in range(256 * byte_fallback):
        proto.pieces.add(piece=f"<0x{byte:02X}>", type="BYTE")
    for piece in sorted(
        {
            *"▁abé",
            *("".join(rng.choices("▁abé", k=rng.randint(2, 4))) for _ in range(40)),
        }
    ):
        proto.pieces.add(piece=piece, score=-rng.randint(1, 3))
    return proto.SerializeToString()


def test_sample_encoding_matches_sentencepiece_and_round_trips(
    spark, sample_shop, library
):
    encoded = [
        (doc_id, library.encode(text))
        for doc_id, text in read_sample_documents(sample_shop)
    ]
    assert_same_rows(
        queries.piece_ids(spark, sample_shop),
        [(doc_id, ids, len(ids), True) for doc_id, ids in encoded],
    )


def test_edge_case_texts_round_trip(spark, model, library):
    encoded = collect_rows(
        sentence_pieces.encode(create_df(spark, EDGE_CASE_DOCS), model)
    )
    assert_same_rows(
        encoded,
        [
            (doc_id, text, library.encode(text or ""), True)
            for doc_id, text in EDGE_CASE_DOCS
        ],
    )
    decoded_df = sentence_pieces.decode(
        create_df(spark, [row[2:3] for row in encoded], "ids array<int>"), model
    )
    assert_same_rows(
        decoded_df.select("text"), [(text or "",) for _, text in EDGE_CASE_DOCS]
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(0)
    id_sequences = [
        rng.choices([0, 35, 198, 172, 229, 153, 259, 264, 28705], k=rng.randint(0, 5))
        for _ in range(300)
    ]
    expected = [([1, *ids, 2], library.decode([1, *ids, 2])) for ids in id_sequences]
    expected += [(None, ""), ([None, -5, 10**6], library.decode([0, 0, 0]))]
    decoded_df = sentence_pieces.decode(
        create_df(spark, [row[:1] for row in expected], "ids array<int>"), model
    )
    assert_same_rows(decoded_df, expected)


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("kind", ["UNIGRAM", "BPE"])
def test_tie_breaking_and_unknown_characters_match_sentencepiece(
    monkeypatch, kind, byte_fallback, seed
):
    monkeypatch.setattr(sentence_pieces, "INDEXED_CHARACTERS", 100)
    rng = random.Random(seed)
    model_bytes = build_synthetic_model(kind, byte_fallback, seed)
    texts = [
        "".join(rng.choices("aabbé  z漢", k=rng.randint(0, 30))) for _ in range(300)
    ] + EDGE_CASE_TEXTS[1:]
    reference = SentencePieceProcessor(model_proto=model_bytes)
    block = pa.array(texts, pa.large_binary())
    codec = sentence_pieces.Codec(model_bytes)
    expected = reference.encode(texts)
    assert list_array(*codec.encode(block)).to_pylist() == expected
    assert codec.decode(*codec.encode(block)).to_pylist() == [
        reference.decode(ids) for ids in expected
    ]
    counts = TokenCounter(model_bytes).count(block)[
        "n_bpe_tokens" if kind == "BPE" else "n_tokens"
    ]
    assert counts.tolist() == list(map(len, expected))


def test_token_counts_match_unigram_and_sentencepiece_tokenizers(
    spark, tiny_shop, model, library
):
    pieces = [
        (library.id_to_piece(piece_id), library.get_score(piece_id))
        for piece_id in range(len(library))
    ]
    unigram = Tokenizer(Unigram(pieces, library.unk_id(), True))

    def get_expected_counts(docs):
        texts = [(doc_id, text or "") for doc_id, text in docs]
        return [
            (
                doc_id,
                len(unigram.encode(library.normalize(text))),
                len(library.encode(text)),
            )
            for doc_id, text in texts
        ]

    assert_same_rows(
        queries.token_counts(spark, tiny_shop).drop("path_score"),
        get_expected_counts(read_sample_documents(tiny_shop)),
    )
    assert_same_rows(
        count_tokens(create_df(spark, EDGE_CASE_DOCS), model).drop(
            "text", "path_score"
        ),
        get_expected_counts(EDGE_CASE_DOCS),
    )


@pytest.mark.parametrize(
    "operator, added", [(sentence_pieces.encode, "ids"), (count_tokens, "n_tokens")]
)
def test_preserves_input_columns_and_handles_empty_input(spark, model, operator, added):
    assert_input_columns_preserved(
        operator(
            with_conflicting_columns(
                create_df(spark, edge_case_documents(), partitions=1)
            ),
            model,
        ),
        added,
    )
    assert operator(create_df(spark, []), model).isEmpty()


def test_rejects_model_with_user_defined_pieces(tmp_path):
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        build_synthetic_model("BPE", False, 0)
    )
    proto.pieces.add(piece="<sep>", type="USER_DEFINED")
    Path(tmp_path / "own.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="user-defined"):
        read_model(str(tmp_path / "own.model"))
