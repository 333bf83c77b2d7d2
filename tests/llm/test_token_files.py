import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows
from tillhouse.llm import queries, token_files
from tillhouse.llm.corpus import tokenizer_file
from tillhouse.llm.token_files import TokenFiles

SORTED_DOCS = [
    (-5, "First. Then Some"),
    *edge_case_documents(),
    (50, "So long, " * 100_000),
]
SORTED_DOCS += [(51, "twice"), (51, "twice"), (None, "last")]


def expected_token_stream(
    docs: list[tuple], tokenizer: str, eos_id: int
) -> list[tuple]:
    encode = Tokenizer.from_file(tokenizer_file(tokenizer)).encode
    encoded_docs = [
        [*encode(text or "", add_special_tokens=False).ids, eos_id] for _, text in docs
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(docs, offsets, encoded_docs)
    ]


def test_sample_round_trips_through_token_files(spark, tiny_shop):
    expected = expected_token_stream(
        read_sample_documents(tiny_shop), queries.WORD_TOKENIZER_FILE, 1
    )
    checksum_rows = [(*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in expected]
    assert_same_rows(queries.stored_tokens(spark, tiny_shop), checksum_rows)


@pytest.mark.parametrize(
    "tokenizer, uncased_words",
    [(queries.WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_writes_edge_cases_in_order_and_supports_random_access(
    strained_spark, tmp_path, tokenizer, uncased_words
):
    docs = with_conflicting_columns(create_df(strained_spark, SORTED_DOCS[::-1]))
    expected = expected_token_stream(SORTED_DOCS, tokenizer, 70_000)
    files = TokenFiles(strained_spark, str(tmp_path / "with space"))
    files.write(docs, tokenizer_file(tokenizer), 70_000, uncased_words, file_tokens=20)
    assert_same_rows(files.documents(), expected)
    tokens = [token for *_, ids in expected for token in ids]
    valid_positions = [*range(300), len(tokens) // 2, len(tokens) - 1]
    positions_df = create_df(
        strained_spark,
        [(pos,) for pos in (*valid_positions, 0, None, -1, len(tokens))],
        "position bigint",
    )
    assert_same_rows(
        files.tokens_at(positions_df), [(pos, tokens[pos]) for pos in valid_positions]
    )
    with pytest.raises(FileExistsError):
        files.write(docs, tokenizer_file(tokenizer), 1)


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    def fail_after_write(*args, original_fn=token_files._in_files):
        yield from original_fn(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(token_files, "_in_files", fail_after_write)
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        create_df(spark, edge_case_documents()),
        tokenizer_file(queries.WORD_TOKENIZER_FILE),
        1,
    )
    assert len(list(tmp_path.glob("*.dac"))) == 2 * files.manifest().count()
    assert_same_rows(
        files.documents(),
        expected_token_stream(edge_case_documents(), queries.WORD_TOKENIZER_FILE, 1),
    )


def test_empty_input_writes_no_token_files(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path)).write(
        create_df(spark, []), tokenizer_file(queries.WORD_TOKENIZER_FILE), 1
    )
    assert files.documents().isEmpty() and not list(tmp_path.glob("*.dac"))
