"""Tests for domain posteriors, fitting sampling rates to token targets, and document resampling."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    assert_rows,
    create_dataframe,
    get_physical_plan,
    collect_tuples,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from textduet.llm import mixing

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
LABELLED_SCHEMA = "text string, domain string"


@pytest.fixture(scope="module")
def members(spark):
    rng = np.random.default_rng(6)
    sources = rng.choice(["hot", "warm", "cold"], 500, p=[0.7, 0.2, 0.1])
    rows = zip(
        range(500),
        sources,
        rng.integers(200, size=500),
        rng.dirichlet([0.6, 0.2, 0.2], 500),
    )
    memberships_df = create_dataframe(
        spark,
        rows,
        "doc_id long, source string, n_tokens long, posterior array<double>",
    )
    return mixing.DomainMemberships(memberships_df, ["x", "y", "z"])


def compute_token_totals(rates) -> list[float]:
    expected_tokens = rates.rate * rates.n_tokens
    return [
        *(expected_tokens.to_numpy() @ np.stack(rates.posterior)),
        *expected_tokens.groupby(rates.source).sum(),
    ]


def test_expected_tokens_match_domain_and_source_targets(members):
    target = mixing.TokenMix(
        {"x": 10_000, "y": 12_000, "z": 8_000},
        {"cold": 9_000, "hot": 11_000, "warm": 10_000},
    )
    rates = mixing.fit_sampling_rates(members, target).toPandas()
    assert compute_token_totals(rates) == pytest.approx(
        [*target.domains.values(), *target.sources.values()], rel=0.005
    )
    assert (
        rates.rate.min() >= 0
        and rates.rate.max() > 1
        and (abs(rates.copies - rates.rate) < 1).all()
    )
    assert (rates.copies * rates.n_tokens).sum() == pytest.approx(30_000, rel=0.1)


def test_rates_stay_in_bounds_for_infeasible_target(members):
    rates = mixing.fit_sampling_rates(
        members, mixing.TokenMix({}, {"cold": 1e6, "hot": 0, "absent": 5}), max_rate=1
    ).toPandas()
    assert rates.groupby("source").rate.mean()[
        ["cold", "hot"]
    ].tolist() == pytest.approx([1, 0])


def test_predicts_held_out_and_edge_case_posteriors_without_python_udfs(
    spark, monkeypatch
):
    plans, original_checkpoint = [], mixing.checkpoint
    monkeypatch.setattr(
        mixing,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    training_rows = [
        (generate_text(seed, 100, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ] + [("unlabelled", None)]
    classifier = mixing.fit_domain_classifier(
        create_documents_df(spark, training_rows, LABELLED_SCHEMA)
    )
    rows = [
        (doc_id, generate_text(99, 80, lang), "web")
        for doc_id, lang in enumerate(SYLLABLES)
    ] + [(*row, None) for row in make_edge_case_rows()]
    predictions = {
        row.doc_id: row
        for row in mixing.predict_memberships(
            create_documents_df(spark, rows, DOCUMENT_SCHEMA), classifier
        ).rows.collect()
    }

    assert (
        all(predictions[i].posterior[i] > 0.99 for i in range(3))
        and None not in predictions
    )
    assert all(sum(row.posterior) == pytest.approx(1) for row in predictions.values())
    assert (
        predictions[1000].posterior == pytest.approx([1 / 3] * 3)
        and predictions[1000].source == "unknown"
    )
    assert [
        predictions[doc_id].n_tokens for doc_id in (1000, 1002, 1004, 1009, 1010)
    ] == [0, 0, 2, 30_000, 180]
    assert plans and not any(
        keyword in plan for plan in plans for keyword in ("Python", "InArrow", "Pandas")
    )


def test_resample_repeats_rows_by_copy_count_and_preserves_columns(spark):
    docs = create_documents_df(spark, [(1, "a"), (2, None), (3, "c")])
    resampled_df = mixing.resample(
        docs,
        create_dataframe(spark, [(1, 0), (2, 1), (3, 2)], "doc_id long, copies int"),
    )
    assert resampled_df.columns == docs.columns
    assert_rows(
        resampled_df.select("doc_id", "copies"),
        [(2, "extra"), (3, "extra"), (3, "extra")],
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "four words in all", "web")], [0.5])]
)
def test_falls_back_to_single_unknown_domain_without_labels(spark, rows, expected):
    classifier = mixing.fit_domain_classifier(
        create_documents_df(spark, [], LABELLED_SCHEMA)
    )
    memberships = mixing.predict_memberships(
        create_documents_df(spark, rows, DOCUMENT_SCHEMA), classifier
    )
    assert [
        row.rate
        for row in mixing.fit_sampling_rates(
            memberships, mixing.TokenMix({"unknown": 2}, {})
        ).collect()
    ] == expected


def test_redistributes_excess_budget_from_capped_groups():
    shares = mixing.allocate_budget(
        90, {"a": 1, "b": 1, "c": 1, "d": 0}, {"a": 10, "b": 100, "c": 100, "d": 100}
    )
    assert shares == {"a": 10, "b": 40, "c": 40, "d": 0}


@pytest.mark.parametrize("total", [0, 90, 150, 1000])
def test_dataframe_budget_allocation_matches_dict_version(spark, total):
    weights = {"a": 1, "b": 1, "c": 2, "d": 0}
    limits = {"a": 10, "b": 100, "c": 80, "d": 100}
    groups_df = create_dataframe(
        spark,
        [(name, weights[name], limits[name]) for name in weights],
        "name string, weight int, most int",
    )
    shares_df = mixing.allocate_budget_df(total, groups_df, col("weight"), col("most"))
    assert dict(collect_tuples(shares_df.select("name", "share"))) == pytest.approx(
        mixing.allocate_budget(total, weights, limits)
    )
