"""Test language span detection on mixed synthetic languages, and held-out accuracy on the sample data."""

import random

import pytest
from pyspark.sql import functions as F

from lakedeps.llm.language import fit_languages, identify_languages
from lakedeps.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    random_text,
    read_corpus_table,
)
from tests.odd_lake import make_df

ALPHABETS = {
    "aa": "aeimnrst",
    "bb": "oukprstü",
    "cy": "абвгдежз",
    "zh": "的一是不了人我在",
}
VOCABULARIES = {
    language: random_words(300, 6, alphabet) for language, alphabet in ALPHABETS.items()
}
LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


def make_text(language: str, num_words: int, seed: int = 0) -> str:
    return random_text(random.Random(seed), VOCABULARIES[language], num_words)


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa", *ALPHABETS] * 30
    rows = [
        (doc_id, make_text(language, 60, doc_id), language)
        for doc_id, language in enumerate(languages)
    ]
    edge_case_rows = [(-1, None, "aa"), (-2, "unlabelled", None), (None, "", "bb")]
    return fit_languages(
        make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows),
        documents_per_language=40,
    )


def collect_predictions(spark, model, texts, **options):
    docs = make_documents_df(spark, texts).withColumn("lang_pred", F.lit(7))
    return identify_languages(docs, model, **options).orderBy("doc_id").collect()


def test_splits_mixed_text_at_language_boundaries(spark, model):
    parts = [
        ("bb", make_text("bb", 8).upper()),
        ("cy", make_text("cy", 1)),
        ("aa", make_text("aa", 40_000)),
        ("und", "λόγος"),
    ]
    parts += [("zh", make_text("zh", 3)), ("bb", make_text("bb", 5))]
    text = "… " + ", 12 ".join(part for _, part in parts) + "."
    (row,) = collect_predictions(spark, model, [text])
    assert [
        (span.lang, text[span.start : span.end]) for span in row.lang_spans
    ] == parts
    assert row.lang_pred == "aa" and 0.99 < row.lang_score < 1


def test_switch_penalty_keeps_loanword_in_surrounding_span(spark, model):
    text = f"{make_text('aa', 9)} {make_text('bb', 1)} {make_text('aa', 9)}"
    spans_per_penalty = [
        collect_predictions(spark, model, [text], switch_penalty=penalty)[0].lang_spans
        for penalty in (12, 1)
    ]
    assert [[span.lang for span in spans] for spans in spans_per_penalty] == [
        ["aa"],
        ["aa", "bb", "aa"],
    ]


def test_only_text_without_letters_is_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "λόγος", "́ ½ 😀"]
    rows = collect_predictions(spark, model, texts)
    assert [row.lang_pred != "und" for row in rows] == [
        any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(0 <= row.lang_score <= 1 for row in rows) and (
        rows[-2].lang_pred,
        rows[-2].lang_score,
    ) == ("aa", 0)
    assert [
        row.lang_spans for row in collect_predictions(spark, model, [None, "1"])
    ] == [[], []]


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_languages(make_df(spark, LABELLED_SCHEMA, []))
    assert [
        (row.lang_pred, row.lang_score)
        for row in collect_predictions(spark, empty_model, ["word", None])
    ] == [("und", 0)] * 2
    assert collect_predictions(spark, empty_model, []) == []


def test_held_out_accuracy_on_sample_data(spark, snapshot):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_corpus_table(snapshot, "documents")
    }
    rows = document_languages(spark, snapshot).filter("held_out").collect()
    assert sum(row.lang_pred == labels[row.doc_id] for row in rows) > 0.98 * len(rows)
