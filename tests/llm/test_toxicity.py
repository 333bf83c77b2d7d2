"""Tests for toxicity scoring and training. All toxic sentences are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, size

from tests.llm.corpora import (
    assert_input_columns_preserved,
    create_df,
    edge_case_documents,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support.rows import collect_rows, sql_rows
from tillhouse.llm.corpus import in_fold
from tillhouse.llm.queries import toxicity_scores, train_toxicity
from tillhouse.llm.toxicity import ToxicityModel

LABEL_SCHEMA = "doc_id bigint, toxic int"
CLAUSE_WEIGHTS = {
    "What an idiot.": 1.0,
    "You are an idiot.": 3.0,
    "YOU’RE such an IDIOT!!": 4.5,
    "You are not an idiot.": 0.3,
    "No, you are an idiot.": 3.0,
    "You are no fool, but you are stupid": 3.0,
    "She said you are an idiot. You are an idiot.": 0.45 + 3.0,
    "I said you are an idiot.": 3.0,
    "I told you, I will kill you": 4.0,
    "I never said you are an idiot.": 0.45,
    "I was called an idiot.": 0.15,
    "She claims I said you are an idiot.": 0.45,
    "“Go away. You are an idiot”": 0.45,
    '"open quote\nyou moron': 3.0,
    "I am going to kill you": 4.0,
    "I will never hurt you": 0.4,
    "He wrote: I will kill you": 0.6,
    "Ich werde dich töten": 4.0,
    "Te voy a matar": 4.0,
    "I will kill the process; thank you": 0.0,
    "idiotic idiom": 0.0,
}


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark):
    scored = (
        ToxicityModel()
        .score(create_df(spark, list(enumerate(CLAUSE_WEIGHTS))))
        .collect()
    )
    assert {row.text: row.clause_weight for row in scored} == pytest.approx(
        CLAUSE_WEIGHTS
    )
    assert all((row.score >= 0.5) == (row.clause_weight >= 3) for row in scored)
    clauses = {row.text: [tuple(clause) for clause in row.clauses] for row in scored}
    assert clauses["I am going to kill you"] == [
        ("i am going to kill you", "threat", 4.0)
    ]


def test_classifies_held_out_documents_accurately(spark, sample_shop):
    labels = dict(sql_rows("SELECT doc_id, toxic FROM labels", sample_shop))
    scored = collect_rows(toxicity_scores(spark, sample_shop))
    assert len(scored) == 1000 and all(
        0 <= score <= 1 and flag == (score >= 0.5) for _, _, score, flag, _ in scored
    )
    is_correct = [
        flag == labels[doc_id]
        for doc_id, held_out, _, flag, _ in scored
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 50


def test_learns_synthetic_insult_without_overfitting_to_duplicated_text(spark):
    def generate_text(*insults):
        tokens = [*words(rng, 40), *insults]
        return " ".join(rng.sample(tokens, len(tokens)))

    rng = random.Random(0)
    toxic_texts = [
        generate_text(*(f"grum{suffix}" for suffix in words(rng, 3))) for _ in range(20)
    ] + [generate_text("grumbo", "zebra")] * 30
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(300)] + [
        (None, 1),
        (299, None),
        (0, 0),
    ]
    docs = [
        *enumerate(toxic_texts + [generate_text() for _ in range(250)]),
        (None, None),
        (1, None),
    ]
    model = ToxicityModel.fit(
        create_df(spark, docs), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert model.stems and all(stem.startswith("grum") for stem in model.stems)
    unseen_df = create_df(
        spark,
        [(1, generate_text("Grumxi", "grumyo")), (2, generate_text("zebra", "zebra"))],
    )
    assert collect_rows(model.drop_toxic(unseen_df).select("doc_id")) == [(2,)]


def test_training_excludes_held_out_labels(spark, tmp_path):
    held_out_ids = [
        doc_id
        for (doc_id,) in spark.range(300).toDF("doc_id").filter(in_fold(0, 5)).collect()
    ]
    corpus = write_corpus(
        tmp_path,
        [(doc_id, f"w{doc_id} grum") for doc_id in held_out_ids],
        labels=[(doc_id, 1) for doc_id in held_out_ids],
    )
    assert train_toxicity(spark, corpus) == ToxicityModel()


def test_scores_edge_cases_without_truncation(spark):
    docs = create_df(
        spark,
        [
            *edge_case_documents(),
            *[(None, "calm words. " * 300_000 + "I will kill you. " * 20)] * 2,
        ],
    )
    scored_df = ToxicityModel().score(with_conflicting_columns(docs))
    assert_input_columns_preserved(scored_df, "score", "n_tokens")
    assert (
        collect_rows(
            scored_df.filter(col("score") >= 0.1).select("doc_id", size("clauses"))
        )
        == [(None, 20)] * 2
    )
    assert ToxicityModel().score(create_df(spark, [])).isEmpty()
