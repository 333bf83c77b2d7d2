import random
from hashlib import sha256

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_input_columns_preserved,
    apply_random_edits,
    create_df,
    edge_case_documents,
    read_sample_documents,
    with_conflicting_columns,
    words,
)
from tests.support.rows import assert_same_rows, collect_rows
from tillhouse.llm import suffix_dedup, suffix_sort
from tillhouse.llm.queries import repeated_passages
from tillhouse.llm.suffix_dedup import remove_duplicate_substrings


def cut(docs, *args):
    rows = collect_rows(
        remove_duplicate_substrings(docs, *args).select(
            "doc_id", "kept_bytes", "removed_spans"
        )
    )
    return [
        (doc_id, kept_bytes, [tuple(span.values()) for span in spans])
        for doc_id, kept_bytes, spans in rows
    ]


def test_sample_matches_brute_force(spark, sample_shop):
    docs = read_sample_documents(sample_shop)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, kept_bytes, spans) in zip(
            docs, brute_force.remove_repeated_spans(docs, 100)
        )
    ]
    assert_same_rows(repeated_passages(spark, sample_shop), expected)


@pytest.mark.parametrize(
    "window, range_bytes, fan_out", [(100, 8000, 3), (9, 30_000, 256)]
)
def test_handles_skewed_passages_short_runs_and_multiple_levels(
    strained_spark, monkeypatch, window, range_bytes, fan_out
):
    monkeypatch.setattr(suffix_sort, "RUN_BYTES", 30_000)
    monkeypatch.setattr(suffix_dedup, "PASSAGE_BYTES", 333)
    rng = random.Random(0)
    passage = " ".join(words(rng, 30))
    original = words(rng, 200)
    excerpts = [passage[rng.randint(0, 30) : rng.randint(100, 140)] for _ in range(500)]
    texts = [
        f"{' '.join(words(rng, 3))}{excerpt}{i}" for i, excerpt in enumerate(excerpts)
    ]
    texts += [
        " ".join(apply_random_edits(rng, original, rng.randint(0, 9)))
        for _ in range(20)
    ]
    texts += ["".join(rng.choices("\0a", [1, 40], k=900)) for _ in range(5)]
    docs = [
        *zip(rng.sample(range(-999, 999), len(texts)), texts),
        *edge_case_documents(2**62),
    ]
    actual = cut(create_df(strained_spark, docs), window, range_bytes, fan_out)
    assert_same_rows(actual, brute_force.remove_repeated_spans(docs, window))


def test_removes_duplicate_substring_at_end_of_long_document(spark):
    text = random.Random(0).randbytes(1_200_000).hex()
    assert cut(create_df(spark, [(1, f"{text}|{text[1_048_500:1_048_600]}")])) == [
        (1, f"{text}|".encode(), [(len(text) + 1, len(text) + 101)])
    ]


def test_matches_respect_document_boundaries_and_ids_may_be_null_or_duplicated(spark):
    docs = [
        (1, "ab"),
        (2, "cd"),
        (3, "abcd"),
        (3, "abcd"),
        (None, "-abcd"),
        (5, "wxyz1"),
        (5, "wxyz2"),
    ]
    actual = cut(create_df(spark, docs), 4)
    expected = [
        (1, b"ab", []),
        (2, b"cd", []),
        (3, b"abcd", []),
        (3, b"abcd", []),
        (None, b"-", [(1, 5)]),
    ]
    assert_same_rows([row for row in actual if row[0] != 5], expected)
    assert sorted(spans for doc_id, _, spans in actual if doc_id == 5) == [[], [(0, 4)]]


def test_preserves_input_columns_and_handles_empty_input(spark):
    assert_input_columns_preserved(
        remove_duplicate_substrings(
            with_conflicting_columns(create_df(spark, edge_case_documents()))
        ),
        "kept_bytes",
    )
    assert cut(create_df(spark, [])) == []
