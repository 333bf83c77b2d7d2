"""Tests for the corpus pipeline. The toxic text and the benchmark question are synthetic."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import (
    assert_input_columns_preserved,
    apply_random_edits,
    create_df,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support.rows import assert_same_rows
from tillhouse.llm.corpus import tokenizer_file
from tillhouse.llm.queries import PIECE_MODEL_FILE

RNG = random.Random(0)
STORY = words(RNG, 300)
QUESTION = " ".join(words(RNG, 14))
TEXTS = {
    1: "You are an idiot. I will hurt you.",
    2: " ".join(STORY),
    3: "  ".join(STORY),
    4: " ".join(apply_random_edits(RNG, STORY, 2)),
    5: f"Homework: {QUESTION}?",
    6: None,
    7: " ",
    8: " ".join(words(RNG, 100_000)),
    None: "A row without an id.",
}
ROWS = [*TEXTS.items(), *[(9, "A row that comes twice.")] * 2]
# IDs each stage drops when run on the full input. For ID 9, only one of its two rows is dropped.
DROPPED_IDS_BY_STAGE = {
    "toxicity": [1],
    "exact_dedup": [2, 6, 9],
    "near_dedup": [3, 4, 9],
    "decontamination": [5],
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), ROWS, [(1, QUESTION)])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_drops_expected_rows_and_preserves_input_columns(
    spark, corpus, name, stage
):
    docs = with_conflicting_columns(create_df(spark, ROWS))
    expected = list(ROWS)
    for doc_id in DROPPED_IDS_BY_STAGE[name]:
        expected.remove((doc_id, dict(ROWS)[doc_id]))
    filtered_df = stage(spark, docs, corpus)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), expected)
    assert_input_columns_preserved(filtered_df)


def test_each_stage_reads_previous_stage_output(spark, corpus, tmp_path):
    encode = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL_FILE)).encode
    encoded_df = corpus_pipeline.run(spark, corpus, str(tmp_path)).select(
        "doc_id", "ids"
    )
    assert_same_rows(
        encoded_df,
        [(doc_id, encode(dict(ROWS)[doc_id])) for doc_id in (3, 7, 8, 9, None)],
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(
        name for name, _ in corpus_pipeline.STAGES
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
