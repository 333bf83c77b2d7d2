import random

import pytest
from pyspark.sql.functions import count, count_if, struct

from tests.llm.corpora import (
    assert_input_columns_preserved,
    create_df,
    edge_case_documents,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support.rows import assert_matches_sql, assert_same_rows
from tillhouse.jobs import get_reference_sql
from tillhouse.llm import fingerprints
from tillhouse.llm.exact_dedup import mark_duplicates, flag_duplicate_candidates
from tillhouse.llm.queries import exact_copies

LONG_TEXT = "very long " * 300_000
TEXT_VARIANT_DOCS = [
    (40, "a b"),
    (41, "a  b"),
    (39, "a\t\nb"),
    (None, "a\r b"),
    (42, "A b"),
    (43, "é é"),
    (44, "éé\u00a0"),
]
DUPLICATE_DOCS = [
    (50, "twice"),
    (50, "twice"),
    (50, "other"),
    (None, "no id"),
    (None, "no id"),
    (-(2**63), LONG_TEXT),
    (7, LONG_TEXT),
]
EDGE_CASE_DOCS = edge_case_documents() + TEXT_VARIANT_DOCS + DUPLICATE_DOCS


def test_sample_matches_reference_sql(spark, sample_shop):
    assert_matches_sql(
        exact_copies(spark, sample_shop), get_reference_sql(exact_copies), sample_shop
    )


@pytest.mark.parametrize("documents", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_edge_cases_match_reference_sql(strained_spark, tmp_path, documents):
    corpus = write_corpus(tmp_path, documents)
    assert_matches_sql(
        exact_copies(strained_spark, corpus), get_reference_sql(exact_copies), corpus
    )


def test_finds_duplicates_across_partitions_with_few_false_positive_candidates(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else " ".join(words(rng, 9)))
        for doc_id in range(3000)
    ]
    docs = create_df(spark, [*rows, (3000, rows[1][1])], partitions=5)
    n_candidates = (
        flag_duplicate_candidates(docs, struct("doc_id"))
        .filter("suspect_text IS NOT NULL")
        .count()
    )
    assert 1002 <= n_candidates < 1020
    groups = (
        mark_duplicates(docs, ["doc_id"])
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size")
    )
    assert_same_rows(
        groups.agg(count("*"), count_if("kept")), [(0, 1000, 1000, 1), (1, 2, 2, 1)]
    )


def test_falls_back_to_verification_when_replies_are_missing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        fingerprints.storage,
        "arrow_uri",
        lambda spark, path: f"file://{tmp_path}/nowhere",
    )
    corpus = write_corpus(tmp_path, edge_case_documents() + TEXT_VARIANT_DOCS)
    assert_matches_sql(
        exact_copies(spark, corpus), get_reference_sql(exact_copies), corpus
    )


def test_preserves_input_columns(spark):
    assert_input_columns_preserved(
        mark_duplicates(with_conflicting_columns(create_df(spark, TEXT_VARIANT_DOCS))),
        "kept",
        "text_sha256",
    )
