"""Tests for rank-order language identification against a reference implementation and held-out documents."""

from __future__ import annotations

from collections import Counter

import pytest
import regex

from speclink.llm import language, queries


def reference_ngram_profile(text: str, size: int) -> dict[str, int]:
    words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return {
        gram: rank
        for rank, gram in enumerate(
            sorted(counts, key=lambda gram: (-counts[gram], gram))[:size]
        )
    }


@pytest.fixture(scope="module")
def profiles(spark, larger_sample_dir):
    return language.fit_language_profiles(
        queries.read_table(spark, larger_sample_dir, "documents")
    )


def test_distances_match_reference_implementation(
    documents_of, sample_documents, profiles
):
    reference_profiles = {
        lang: reference_ngram_profile(
            " ".join(row["text"] for row in sample_documents if row["lang"] == lang),
            1000,
        )
        for lang in {row["lang"] for row in sample_documents}
    }
    texts = [row["text"] for row in sample_documents[:150]]
    for row in language.identify_languages(
        documents_of(*texts, " ".join(texts), "a", "«É»"), profiles
    ).collect():
        doc_profile = reference_ngram_profile(row.text, 300)
        distance, lang = min(
            (
                sum(
                    abs(ranks[gram] - rank) if gram in ranks else 1000
                    for gram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in reference_profiles.items()
        )
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(1 - distance / (1000 * len(doc_profile))),
        )


def test_held_out_accuracy(spark, larger_sample_dir, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = queries.predict_document_languages(spark, larger_sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_prediction_uses_full_text(documents_of, sample_documents, profiles):
    english, german = (
        " ".join(row["text"] for row in sample_documents if row["lang"] == lang)
        for lang in ("en", "de")
    )
    assert (
        language.identify_languages(
            documents_of(english[:70_000] + german * 5), profiles
        )
        .first()
        .lang_pred
        == "de"
    )


def test_texts_without_letters_are_undetermined(documents_of, profiles):
    rows = language.identify_languages(
        documents_of(None, "", " 12 -- ", "\u0301\U0001f600"), profiles
    ).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0.0)] * 4


def test_handles_ties_nulls_duplicates_and_column_collisions(spark):
    rows = [
        ("same words", "b", 7),
        ("same words", "a", 7),
        ("other", None, 7),
        (None, "c", 7),
    ] * 2
    documents = spark.createDataFrame(
        rows, "text string, lang string, fields int"
    ).selectExpr("*", "'old' AS score")
    profiles = language.fit_language_profiles(documents)
    actual = language.identify_languages(documents, profiles)
    assert profiles.languages == ["a", "b"]
    assert actual.columns == ["text", "lang", "fields", "score", "lang_pred"]
    assert actual.count() == 8 and tuple(actual.first()) == (
        "same words",
        "b",
        7,
        1.0,
        "a",
    )


def test_filter_drops_unknown_and_undetermined_languages(
    documents_of, sample_documents, profiles
):
    documents = documents_of(
        sample_documents[0]["text"], "Это совсем другой язык", "1234", None
    )
    assert language.filter_known_languages(documents, profiles).collect() == [
        documents.first()
    ]


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(documents_of):
    profiles = language.fit_language_profiles(
        documents_of().selectExpr("text", "'en' AS lang")
    )
    documents = documents_of("words", "1234")
    assert [
        row.lang_pred
        for row in language.identify_languages(documents, profiles).collect()
    ] == ["und", "und"]
    assert [
        row.text
        for row in language.filter_known_languages(documents, profiles).collect()
    ] == ["words"]
    assert language.identify_languages(documents_of(), profiles).collect() == []
