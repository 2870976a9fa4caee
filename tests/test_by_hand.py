"""Test queries on small inputs against hand-computed expected values."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF

from tests.helpers import assert_rows, create_dataframe, write_tables
from textduet import cli
from textduet.operators.isotonic import apply_isotonic, fit_isotonic
from textduet.plans import calibration
from textduet.queries import evaluation, ingestion, similarity, terms
from textduet.sources.tables import SCHEMAS, table_path

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def make_score_log_rows(
    *rows: tuple[str, float | None, float], model: str = "m", first_id: int = 0
) -> list[tuple]:
    """Build score log rows from ``(dataset, label, score)`` tuples."""
    return [
        (i, model, dataset, i, label, float(score > 0.5), [1 - score, score], NOON)
        for i, (dataset, label, score) in enumerate(rows, first_id)
    ]


def make_question_rows(*pairs: tuple[str, str]) -> list[tuple]:
    return [(i, None, None, *pair, "0") for i, pair in enumerate(pairs)]


def test_infer_file_types(run):
    lines = ["a\tb\tc\td\te", "1\t2147483648\t1e3\t1\t", " ", "-7\t\t2\tx"]
    actual = run(
        ingestion.infer_file_types,
        tsv_lines=[(i, "f", i + 1, line) for i, line in enumerate(lines)],
    )
    expected = [
        ("a", "int", 2, 0),
        ("b", "bigint", 1, 1),
        ("c", "double", 2, 0),
        ("d", "string", 2, 0),
        ("e", "string", 0, 2),
    ]
    assert_rows(
        actual, [("f", position, *row) for position, row in enumerate(expected, 1)]
    )


def test_class_report(run):
    outcomes = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0)]
    actual = run(
        evaluation.class_report,
        class_scores=[
            (i, "m", "Test", i, *row, None, NOON) for i, row in enumerate(outcomes)
        ],
    )
    expected = [
        ("Entailment", 1.0, 2 / 3, 4 / 5, 3),
        ("Contradiction", 1 / 2, 1.0, 2 / 3, 1),
        ("Neutral", 0.0, 0.0, 0.0, 0),
        ("macro avg", 1 / 2, 5 / 9, 22 / 45, 4),
        ("weighted avg", 7 / 8, 3 / 4, 23 / 30, 4),
        ("accuracy", 3 / 4, 3 / 4, 3 / 4, 4),
    ]
    assert_rows(actual.drop("model_name", "dataset"), expected)


def test_best_threshold(run):
    training_rows = [
        ("Training", label, score)
        for label, score in [(1.0, 0.9), (1.0, 0.4), (0.0, 0.3), (0.0, 0.1)]
    ]
    log_rows = make_score_log_rows(
        *training_rows, ("Test", 1.0, 0.35), ("Test", 0.0, 0.8), ("Test", 1.0, 0.6)
    )
    assert_rows(
        run(evaluation.best_threshold, binary_scores=log_rows),
        [("m", 0.3, 1.0, 4 / 5, 1 / 2)],
    )


def test_precision_recall_points(run):
    log_rows = make_score_log_rows(
        ("Test", 1.0, 0.9), ("Test", 0.0, 0.6), ("Test", 1.0, 0.6), ("Test", 0.0, 0.2)
    )
    expected = [
        (0, None, 1.0, 0.0),
        (1, 0.9, 1.0, 0.5),
        (2, 0.6, 2 / 3, 1.0),
        (3, 0.2, 0.5, 1.0),
    ]
    assert_rows(
        run(evaluation.precision_recall_points, binary_scores=log_rows).drop(
            "model_name", "dataset"
        ),
        expected,
    )


def test_probability_histogram(run):
    log_rows = make_score_log_rows(
        *[("Test", None, score) for score in (0.25, 0.26, 0.5, 0.74, 0.75)]
    )
    expected = [
        (i, 0.25 + i / 20, 0.3 + i / 20, n_rows)
        for i, n_rows in enumerate([2, 0, 0, 0, 0, 1, 0, 0, 0, 2])
    ]
    assert_rows(
        run(evaluation.probability_histogram, binary_scores=log_rows).drop(
            "model_name", "dataset"
        ),
        expected,
    )


def test_hash_slot_load(run):
    get_slot = HashingTF(numFeatures=1000).indexOf
    first_word_by_slot = {}
    words = (
        f"q{first}{second}"
        for first in "abcdefghijklmnop"
        for second in "abcdefghijklmnop"
    )
    colliding_word = next(
        word
        for word in words
        if first_word_by_slot.setdefault(get_slot(word), word) != word
    )
    first_word = first_word_by_slot[get_slot(colliding_word)]
    actual = run(
        terms.hash_slot_load,
        question_train=make_question_rows(
            (
                f"{colliding_word} the {colliding_word} {first_word}",
                f"{colliding_word} {first_word}",
            )
        ),
    )
    assert_rows(
        actual,
        [
            (1, get_slot(colliding_word), 2, 3, colliding_word, 2 / 3),
            (2, get_slot(colliding_word), 2, 2, first_word, 1 / 2),
        ],
    )


def test_vocabulary_coverage(run):
    training_rows = [(0, "cat dog", "fish", 1), (1, "cat", "dog", 0)]
    actual = run(
        terms.vocabulary_coverage,
        entail_train=training_rows,
        entail_test=[(0, "cat bird bird", "dog", 1), (1, "ant", "the ant", 0)],
    )
    assert_rows(
        actual,
        [
            ("sentence1", 1, 4, 3, 2, 1, 1 / 4),
            ("sentence2", 0, 2, 2, 2, 2, 0.0),
            ("combined", 2, 6, 4, 2, 1, 1 / 3),
        ],
    )


def test_pair_tfidf_cosine(run):
    training_rows = make_question_rows(("cat dog", "cat"), ("cat dog", "bird"))
    actual = run(
        similarity.pair_tfidf_cosine,
        question_train=training_rows,
        question_test=[(0, "Cat dog dog", "cat"), (1, "bird", "bird")],
    )
    cat_idf = math.log(5 / 4)
    dog_idf = math.log(5 / 3)
    assert_rows(actual, [(0, cat_idf / math.hypot(cat_idf, 2 * dog_idf)), (1, 0.0)])


def test_label_cue_words(run):
    pairs = [
        (0, "a", "not not", "contradiction"),
        (1, "a", "not", "contradiction"),
        (2, "a", "x", "entailment"),
        (3, "a", "y", "entailment"),
    ]
    assert_rows(
        run(terms.label_cue_words, inference_train=pairs),
        [(1, "a", 2, 2, 0, 0.0, 0), (2, "not", 0, 2, 0, 4.0, 1)],
    )


def test_calibration_pools_adjacent_violators_and_interpolates(spark, tmp_path):
    training_rows = [
        ("Training", label, score)
        for label, score in [(0.0, 0.1), (1.0, 0.3), (0.0, 0.5), (1.0, 0.9)]
    ]
    log_rows = make_score_log_rows(
        *training_rows,
        ("Test", 1.0, 0.7),
        ("Test", None, 0.0),
        ("Training", None, 1.0),
        ("Test", 1.0, 1.5),
    )
    log_df = create_dataframe(
        spark,
        log_rows
        + log_rows[:2]
        + make_score_log_rows(("Test", 1.0, 0.5), model="new", first_id=9),
        SCHEMAS["binary_scores"],
    )
    result = calibration.calibrate_log(log_df, str(tmp_path))
    expected = [*enumerate([0.0, 0.5, 0.5, 1.0, 0.75, 0.0, 1.0]), (9, None)]
    assert_rows(result.scores.select("score_id", "calibrated"), expected)
    assert_rows(
        result.errors,
        [
            ("m", "Training", 4, 0.19, 0.125),
            ("m", "Test", 1, 0.09, 0.0625),
            ("new", "Test", 1, 0.25, None),
        ],
    )
    recalibrated_df = calibration.calibrate_with_saved_maps(
        spark, str(tmp_path), log_df
    )
    assert_rows(recalibrated_df.select("score_id", "calibrated").distinct(), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_merged_isotonic_ranges_match_max_min_formula(spark):
    rng = np.random.default_rng(2)
    scores = np.sort(rng.random(70))
    labels = (rng.random(70) < scores).astype(float)
    scored_df = create_dataframe(
        spark,
        [("m", *row) for row in zip(labels, scores)],
        "model string, label double, score double",
    )
    actual = apply_isotonic(
        scored_df, fit_isotonic(scored_df, ["model"], ranges_per_merge=3), ["model"]
    )
    expected = [
        max(
            min(labels[start : end + 1].mean() for end in range(i, 70))
            for start in range(i + 1)
        )
        for i in range(70)
    ]
    assert_rows(actual.select("score", "calibrated"), zip(scores, expected))


def test_calibration_handles_edge_case_and_empty_logs(
    spark, odd_dir, empty_dir, tmp_path, capsys
):
    assert evaluation.calibrate_scores(spark, empty_dir).count() == 0
    cli.main(
        [
            "calibrate",
            "--scores",
            table_path(odd_dir, "binary_scores"),
            "--output",
            str(tmp_path),
        ]
    )
    assert "error_after" in capsys.readouterr().out
