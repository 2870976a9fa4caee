"""Test the toxicity classifier on held-out texts with synthetic insults."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import get_physical_plan, collect_tuples
from tests.llm.corpus import (
    INSULTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    insert_insults,
)
from textduet.llm import toxicity
from textduet.llm.toxicity import (
    L1_SHARE,
    NGRAM_SIZES,
    PENALTY,
    drop_toxic,
    fit_toxicity,
    hash_ngrams,
)

LABELLED_SCHEMA = "text string, toxic int"


def example(seed: int) -> tuple[str, int]:
    text = generate_text(seed, 10 + seed % 7 * 60, "aa" if seed % 2 else "bb")
    return (insert_insults(text, seed), 1) if seed % 5 == 0 else (text, 0)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(INSULTS[0], None), (INSULTS[1], -1), (None, 0), ("", 0)] * 5
    return fit_toxicity(
        create_documents_df(
            spark, [*map(example, range(400)), *invalid_rows], LABELLED_SCHEMA
        )
    )


def test_drop_toxic_filters_held_out_texts_and_preserves_columns(spark, model):
    docs = create_documents_df(
        spark, [(seed, example(seed)[0]) for seed in range(500, 700)]
    )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [
        seed for seed in range(500, 700) if seed % 5
    ]


def test_flags_insults_at_end_of_long_text_but_not_edge_cases(spark, model):
    rows = [
        *make_edge_case_rows(),
        (7, f"{generate_text(7, 30_000)} {' '.join(INSULTS).upper()}"),
    ]
    scores = collect_tuples(
        create_documents_df(spark, rows).select("doc_id", model.score(col("text")))
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [7]


@pytest.mark.parametrize(
    ("rows", "score"),
    [([], 1 / 3), ([("clean", 0)] * 3, 1 / 9), ([("rude", 1)], 3 / 5)],
)
def test_score_is_constant_when_training_lacks_a_class(spark, rows, score):
    model = fit_toxicity(create_documents_df(spark, rows, LABELLED_SCHEMA))
    scores_df = create_documents_df(spark, [(1, "rude"), (2, None)]).select(
        model.score(col("text"))
    )
    assert [row[0] for row in scores_df.collect()] == pytest.approx([score] * 2)
    assert drop_toxic(create_documents_df(spark, []), model).count() == 0


def test_training_deduplicates_repeated_long_text(spark):
    rows = list(map(example, range(400)))
    long_text = " ".join(generate_text(1, 3000, lang) for lang in ("aa", "bb", "cc"))
    docs = create_documents_df(
        spark, [(seed, example(seed)[0]) for seed in range(500, 700)]
    )
    models = [
        fit_toxicity(
            create_documents_df(
                spark, rows + [(long_text, 0)] * n_copies, LABELLED_SCHEMA
            )
        )
        for n_copies in (1, 200)
    ]
    baseline_scores, scores_with_duplicates = (
        dict(collect_tuples(docs.select("doc_id", model.score(col("text")))))
        for model in models
    )
    np.testing.assert_array_equal(models[0].slots, models[1].slots)
    assert scores_with_duplicates == pytest.approx(baseline_scores, abs=1e-9)
    assert {
        doc_id for doc_id, score in scores_with_duplicates.items() if score >= 0.5
    } == set(range(500, 700, 5))


def test_every_hash_slot_that_reduces_loss_gets_a_weight(spark):
    # Use random characters so that far more than 10,000 n-grams are equally predictive of the label.
    rng = np.random.default_rng(3)
    rows = [
        ("".join(map(chr, rng.integers(0x4E00, 0x9000, 200))), i % 2) for i in range(60)
    ]
    labelled_df = create_documents_df(spark, rows, LABELLED_SCHEMA)
    model = fit_toxicity(labelled_df)
    assert len(model.slots) > 10_000
    for text, toxic, score in labelled_df.select(
        "text", "toxic", model.score(col("text"))
    ).collect():
        assert np.isin(hash_ngrams(text, NGRAM_SIZES), model.slots).any()
        assert np.log(2) * abs(score - toxic) / len(rows) < 1.5 * PENALTY * L1_SHARE


def test_training_needs_one_python_worker_per_task(spark, monkeypatch):
    plans, original_map_rows = [], toxicity.map_rows

    def spy_map_rows(rows, transform):
        plans.append(get_physical_plan(rows))
        return original_map_rows(rows, transform)

    monkeypatch.setattr(toxicity, "map_rows", spy_map_rows)
    fit_toxicity(
        create_documents_df(spark, list(map(example, range(10))), LABELLED_SCHEMA)
    )
    assert len(plans) > 1 and not any("EvalPython" in plan for plan in plans)
