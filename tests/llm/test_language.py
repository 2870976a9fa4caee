"""Tests for language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import pytest

from tests.helpers import assert_rows
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from textduet.llm.language import fit_dictionaries, identify_languages

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(seed, 100, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return create_documents_df(
        spark, [*rows, (1, None, "dd"), (2, "unlabelled", None)], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(labelled, n_snippets=50)


def test_dictionaries_are_bounded_and_unaffected_by_partitioning_or_duplicates(
    labelled, dictionaries
):
    assert (
        set(dictionaries) == set(SYLLABLES)
        and max(map(len, dictionaries.values())) <= 50 * 256
    )
    assert (
        fit_dictionaries(labelled.union(labelled).repartition(5), n_snippets=50)
        == dictionaries
    )
    with pytest.raises(ValueError, match="languages"):
        fit_dictionaries(labelled, max_languages=2)


def test_identifies_held_out_languages_from_full_text_ignoring_case(
    spark, dictionaries
):
    cases = [
        (generate_text(seed, 40, lang).upper(), lang)
        for lang in SYLLABLES
        for seed in range(100, 110)
    ]
    cases.append(
        (f"{generate_text(200, 1000, 'aa')} {generate_text(201, 20_000, 'bb')}", "bb")
    )
    predictions_df = identify_languages(
        create_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        ),
        dictionaries,
    )
    assert_rows(
        predictions_df.select("doc_id", "lang"),
        [(doc_id, lang) for doc_id, (_, lang) in enumerate(cases)],
    )


def test_tie_is_undetermined_but_reports_best_lang(spark, dictionaries):
    identical_dictionaries = {"second": dictionaries["aa"], "first": dictionaries["aa"]}
    assert_rows(
        identify_languages(
            create_documents_df(spark, [(1, generate_text(1, 50))]),
            identical_dictionaries,
        ),
        [(1, "und", "first", 0.0, 0.5)],
    )


def test_best_lang_is_undetermined_only_for_texts_without_letters(spark, dictionaries):
    predictions = identify_languages(
        create_documents_df(spark, make_edge_case_rows(0)), dictionaries
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.best_lang == "und"
    } == {(0, 0), (1, 0), (2, 0), (5, 0)}


def test_handles_empty_input(spark, dictionaries):
    empty_df = create_documents_df(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty_df, dictionaries).count() == 0
    assert_rows(
        identify_languages(
            create_documents_df(spark, [(1, "text")]), fit_dictionaries(empty_df)
        ),
        [(1, "und", "und", 0.0, 0.0)],
    )
