import random

import pytest

from tests.llm.corpora import (
    assert_input_columns_preserved,
    create_df,
    edge_case_documents,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support.rows import assert_same_rows, collect_rows, sql_rows
from tillhouse.llm.language_mixture import LanguageModel
from tillhouse.llm.queries import document_languages

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi ne su",
    "bb": "ka str gno ütz ber",
    "cc": "жа ло ми ты",
    "dd": "漢 字 か な",
}
LABELLED_SCHEMA = "lang string, text string"


def generate_text(lang: str, n_words: int, seed: int = 0) -> str:
    return " ".join(words(random.Random(seed), n_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(lang, 300, seed))
        for lang in SYLLABLES
        for seed in range(1, 4)
    ]
    return LanguageModel.fit(
        create_df(
            spark,
            [*rows, (None, "unknown"), ("ee", None), ("ee", "12")],
            LABELLED_SCHEMA,
        )
    )


def test_predicts_language_of_held_out_documents(spark, sample_shop):
    languages = dict(sql_rows("SELECT doc_id, lang FROM documents", sample_shop))
    predictions = collect_rows(document_languages(spark, sample_shop))
    is_correct = [
        lang == languages[doc_id]
        for doc_id, held_out, lang, *_ in predictions
        if held_out
    ]
    assert (
        len(predictions) == len(languages)
        and sum(is_correct) >= 0.99 * len(is_correct) > 200
    )


def test_detects_languages_and_proportions_in_mixed_documents(spark, model):
    mixtures = [
        {"aa": 80},
        {"aa": 150, "bb": 50},
        {"aa": 40, "cc": 200, "dd": 90},
        {"bb": 300_000, "cc": 3000},
    ]
    docs = [
        (i, ". ".join(generate_text(*part) for part in mixture.items()))
        for i, mixture in enumerate(mixtures)
    ]
    for row in model.predict(create_df(spark, docs)).drop("text").collect():
        letter_counts = {
            lang: len(generate_text(lang, count).replace(" ", ""))
            for lang, count in mixtures[row.doc_id].items()
        }
        shares = {
            lang: count / sum(letter_counts.values())
            for lang, count in letter_counts.items()
        }
        assert dict(row.languages) == pytest.approx(shares, abs=0.03)
        assert (row.lang_pred, row.score) == tuple(
            row.languages[0]
        ) and row.lang_pred == max(shares, key=shares.get)


def test_penalty_suppresses_language_of_single_foreign_word(spark, model):
    docs = create_df(spark, [(1, f"{generate_text('aa', 30)} жаломиты")])
    assert [
        len(model.predict(docs, penalty).first().languages) for penalty in (10, 0)
    ] == [1, 2]


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = [*edge_case_documents(), (None, "ka"), (None, "ka"), (99, "\u0301")]
    predictions_df = model.predict(with_conflicting_columns(create_df(spark, docs)))
    assert_input_columns_preserved(predictions_df, "lang_pred", "score")
    expected = [
        (doc_id, *[not any(map(str.isalpha, text or ""))] * 2) for doc_id, text in docs
    ]
    assert_same_rows(
        predictions_df.selectExpr("doc_id", "lang_pred = 'und'", "score = 0"), expected
    )


def test_breaks_ties_alphabetically(spark):
    tied_model = LanguageModel.fit(
        create_df(spark, [("zz", "same words"), ("yy", "same words")], LABELLED_SCHEMA)
    )
    assert tied_model.predict(create_df(spark, [(1, "same")])).first().lang_pred == "yy"


@pytest.mark.parametrize("documents", [[(1, "no lang")], []])
def test_language_is_undetermined_without_training_data(spark, tmp_path, documents):
    predictions_df = document_languages(spark, write_corpus(tmp_path, documents))
    assert collect_rows(predictions_df.select("lang_pred", "score")) == [
        ("und", 0.0)
    ] * len(documents)
