"""Tests for physical plan properties that keep queries efficient on large inputs."""

from __future__ import annotations

import re

import pytest

from tests.helpers import get_physical_plan
from textduet.queries import evaluation, ingestion, preparation, similarity, terms


@pytest.mark.parametrize(
    "query",
    [
        preparation.prepare_entail_pairs,
        preparation.tokens_and_stop_words,
        preparation.question_bigrams,
        preparation.lemmatize_tokens,
        similarity.token_overlap_dice,
        similarity.content_overlap_ratio,
        similarity.edit_distance,
        terms.hashed_term_counts,
        terms.vocabulary_counts,
    ],
)
def test_row_wise_queries_clean_each_text_once_without_grouping_shuffle(
    spark, odd_dir, query
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count("regexp_replace") == 2
    assert "hashpartitioning" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    ("query", "columns", "pushed"),
    [
        (
            ingestion.read_question_files,
            "file_name,line_no,line_text",
            "StringStartsWith(file_name,question_)",
        ),
        (
            evaluation.binary_metrics,
            "model_name,dataset,label,prediction",
            "In(label, [0.0,1.0])",
        ),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(
    spark, odd_dir, query, columns, pushed
):
    plan = re.sub(r"#\d+L?", "", get_physical_plan(query(spark, odd_dir)))
    assert f"FileScan parquet [{columns}]" in plan and pushed in plan


def test_vocabulary_ranking_uses_partial_window_group_limit(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* 300, Partial",
        get_physical_plan(terms.word_vocabulary(spark, odd_dir)),
    )
