import random

import pytest
from pyspark.sql.functions import size

from tests.llm.corpora import (
    assert_input_columns_preserved,
    create_df,
    edge_case_documents,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support.rows import assert_matches_sql, assert_same_rows, collect_rows
from tillhouse.jobs import get_reference_sql
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import find_benchmark_passages
from tillhouse.llm.queries import benchmark_overlap
from tillhouse.session import materialize

ITEM_SCHEMA = "item_id bigint, text string"
PASSAGE = words(random.Random(1), 2500)
BENCHMARK = [
    (9, " ".join(PASSAGE)),
    (10, "Ab, ab!"),
    (2, "ab ab"),
    (2, "x"),
    (None, "12 34"),
    (4, None),
    (5, "?"),
]
DOCUMENTS = [
    *edge_case_documents(),
    (50, " ".join(PASSAGE[:9])),
    (51, "Ünï: " + "_\n".join(PASSAGE[985:1020]).replace("k", "K") + " ab-ab x"),
    (52, " ".join([*PASSAGE[:12], "gap", *PASSAGE[2490:], "abab", "cab", "ab"])),
    *[(None, "x x")] * 2,
]


def test_sample_matches_reference_sql(spark, sample_shop):
    assert_matches_sql(
        benchmark_overlap(spark, sample_shop),
        get_reference_sql(benchmark_overlap),
        sample_shop,
    )


@pytest.mark.parametrize(
    "documents, benchmark", [(DOCUMENTS, BENCHMARK), (DOCUMENTS, []), ([], BENCHMARK)]
)
def test_edge_cases_match_reference_sql(spark, tmp_path, documents, benchmark):
    corpus = write_corpus(tmp_path, documents, benchmark)
    assert_matches_sql(
        benchmark_overlap(spark, corpus), get_reference_sql(benchmark_overlap), corpus
    )


def test_hit_spans_index_original_text_at_end_of_long_document(spark):
    text = "🏠 é filler " * 200_000 + "WHAT is   the café's name?? -- It is: Blue Door."
    items = [("q1", "What is the café's name?", "blue door")]
    benchmark = create_df(
        spark, items, "item_id string, question string, answer string"
    )
    row = find_benchmark_passages(
        create_df(spark, [(1, text)]), benchmark, ["question", "answer"]
    ).first()
    assert [text[span.start : span.stop] for span in row.hit_spans] == [
        "WHAT is   the café's name",
        "Blue Door",
    ]
    assert (row.item_ids, row.n_hit) == (["q1"], 8)


def test_sharded_benchmark_matches_single_automaton(spark):
    docs = create_df(spark, DOCUMENTS)
    benchmark = create_df(spark, BENCHMARK, ITEM_SCHEMA)
    sharded_df = find_benchmark_passages(docs, benchmark, automaton_bytes=7000)
    assert_same_rows(sharded_df, collect_rows(find_benchmark_passages(docs, benchmark)))


def test_sharded_benchmark_materializes_distinct_hits_without_text(spark, monkeypatch):
    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    docs = create_df(
        spark,
        [
            (doc_id, "one two" if doc_id % 3 else f"clean {doc_id}")
            for doc_id in range(30)
        ],
    )
    result_df = find_benchmark_passages(
        with_conflicting_columns(docs),
        create_df(spark, [(1, "one"), (2, "two")], ITEM_SCHEMA),
        automaton_bytes=3,
    )
    assert [(df.columns, df.count()) for df in materialized_dfs] == [
        (["digest", "found"], 1)
    ]
    assert_input_columns_preserved(result_df, "n_hit")
    assert_same_rows(
        result_df.groupBy("item_ids", size("hit_spans")).count(),
        [(["1", "2"], 1, 20), ([], 0, 10)],
    )


def test_preserves_input_columns_and_avoids_shuffle(spark):
    result_df = find_benchmark_passages(
        with_conflicting_columns(create_df(spark, DOCUMENTS)),
        create_df(spark, BENCHMARK, ITEM_SCHEMA),
    )
    assert_input_columns_preserved(result_df, "n_hit")
    plan = result_df.filter("n_hit = 0")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
