"""Tests for language identification on synthetic languages and held-out sample documents."""

import pytest

from stormledger.llm import jobs, language
from stormledger.llm.language import identify_languages, train_dictionaries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    generate_text,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (lang, generate_text(n, lang=lang)) for lang in SYLLABLES for n in range(30)
    ]
    rows += [("bb", generate_text(n, lang="bb")) for n in range(30, 50)] + [
        ("aa", generate_text(0))
    ] * 100
    rows += [(None, generate_text(1)), ("dd", None), ("dd", "123")]
    return train_dictionaries(
        with_clashing_columns(table(spark, rows, LABELLED_SCHEMA)), sample_size=25
    )


def test_held_out_predictions_meet_accuracy_and_acceptance_thresholds(
    spark, sample_dir
):
    predictions_df = jobs.language_predictions(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(
        jobs.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    accuracy, acceptance_rate = labelled_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(kept))"
    ).first()
    assert accuracy >= 0.96 and acceptance_rate >= 0.98


def test_training_uses_only_labelled_texts_containing_letters(dictionaries):
    assert list(dictionaries)[0] == "bb" and set(dictionaries) == set(SYLLABLES)


def test_classifies_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    rows = [
        (lang, generate_text(99, num_words, lang))
        for lang in SYLLABLES
        for num_words in (12, 5000)
    ]
    rows += [
        ("cc", f"{generate_text(98, 600, 'aa')} {generate_text(98, 3000, 'cc')}"),
        (None, "xqj wyf zzk"),
    ]
    for row in identify_languages(
        table(spark, rows, LABELLED_SCHEMA), dictionaries
    ).collect():
        assert (row.lang_pred, row.lang_accepted) == (
            row.lang or "bb",
            row.lang is not None,
        )


def test_handles_edge_case_documents(spark, dictionaries):
    documents_df = with_clashing_columns(table(spark, EDGE_CASE_DOCUMENTS))
    result = identify_languages(documents_df, dictionaries).collect()
    assert len(result) == len(EDGE_CASE_DOCUMENTS)
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (dictionaries if has_letter else ["und"])
        assert 0 <= row.lang_margin <= has_letter and row.lang_accepted <= has_letter
    assert identify_languages(table(spark, []), dictionaries).collect() == []


def test_handles_zero_or_one_language_and_rejects_too_many(spark, monkeypatch):
    documents_df = table(spark, [(1, "some words")])
    for rows, expected in (([], ("und", 0, False)), ([("aa", "a")], ("aa", 1, True))):
        trained_dictionaries = train_dictionaries(table(spark, rows, LABELLED_SCHEMA))
        assert (
            identify_languages(documents_df, trained_dictionaries).first()[2:]
            == expected
        )
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError):
        train_dictionaries(table(spark, [("aa", "a"), ("bb", "b")], LABELLED_SCHEMA))
