"""Tests for the distributed Katz model against the reference implementation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.plain_katz import UNKNOWN, ReferenceKatzModel, tokenize
from textduet.llm import katz
from textduet.llm.ngrams import NGramIndex, deduplicate_ngrams
from textduet.llm.parcels import pack_columns, unpack_columns

TRAINING_TEXTS = [
    *(generate_text(seed, 60) for seed in range(40)),
    *EDGE_CASE_TEXTS,
    *["always the very same"] * 9,
]


def expected_rows(rows, training_texts, order):
    model = ReferenceKatzModel(training_texts, order)
    unigram_counts = Counter(
        token for text in training_texts for token in tokenize(text)
    )
    total_tokens = unigram_counts.total()
    for doc_id, text in rows:
        token_counts = [unigram_counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + len(unigram_counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), total_tokens, base_score, model.score(text)


@pytest.mark.parametrize("order", [2, 4])
@pytest.mark.usefixtures("as_on_a_cluster")
def test_saved_sharded_model_matches_reference_scores(spark, tmp_path, order):
    katz.fit_katz(
        create_documents_df(spark, enumerate(TRAINING_TEXTS)),
        str(tmp_path),
        order,
        tokens_per_shard=200,
        block_bytes=2000,
    )
    rows = list(
        enumerate(
            [
                *TRAINING_TEXTS[35:],
                generate_text(99, 80),
                "always the very last",
                "never seen words",
            ]
        )
    )
    scores_df = katz.KatzModel(spark, str(tmp_path)).score(
        create_documents_df(spark, rows), block_bytes=500
    )
    assert_rows(scores_df, expected_rows(rows, TRAINING_TEXTS, order))


def test_scores_edge_cases_and_fits_only_on_training_rows(spark, tmp_path):
    rows = [*enumerate(TRAINING_TEXTS), *make_edge_case_rows()]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    scores_df = katz.fit_and_score(
        create_documents_df(spark, rows), col("doc_id") % 3 > 0, str(tmp_path)
    )
    assert_rows(scores_df, expected_rows(rows, training_texts, 3))


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKatzModel(TRAINING_TEXTS, 3)
    vocabulary = [*model.followers[()], UNKNOWN]
    for context in [
        *list(model.followers)[::40],
        (b"the", b"very"),
        (b"never", b"seen"),
    ]:
        assert math.fsum(
            model.probability(context, token) for token in vocabulary
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_all_tokens_are_unknown_without_training_rows(spark, tmp_path, rows):
    scores_df = katz.fit_and_score(
        create_documents_df(spark, rows), lit(False), str(tmp_path)
    )
    assert_rows(scores_df, [(1, 3, 0, 0, 0.0, 0.0)] * len(rows))


def test_total_good_turing_discount_equals_singleton_count():
    count_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    assert katz.compute_good_turing_discounts(count_of_counts)[:6] @ count_of_counts[
        :6
    ] == pytest.approx(1000)


def test_ngram_sorting_and_lookup_support_large_ids():
    rows = np.random.default_rng(1).choice([3, 2**35, 2**36 - 1], (60, 4))
    unique_ngrams, inverse_indices = deduplicate_ngrams(list(rows.T))
    assert np.array_equal(np.column_stack(unique_ngrams), np.unique(rows, axis=0))
    index = NGramIndex(unique_ngrams, id_bits=36)
    assert (
        np.array_equal(index.find(list(rows.T)), inverse_indices)
        and (index.find(list(rows.T - 1)) == -1).all()
    )


def test_packed_columns_round_trip_exactly():
    columns = [
        np.array([0, 2**63 - 1, 255]),
        np.zeros(4, np.int64),
        np.zeros(0, np.int64),
        np.array([-1 / 3, 1e300]),
    ]
    assert [column.tolist() for column in unpack_columns(pack_columns(columns))] == [
        column.tolist() for column in columns
    ]
