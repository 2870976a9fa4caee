"""Test fitted features against MLlib stages, and word vectors against their definition."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tests.helpers import create_dataframe, run_sql, collect_tuples
from textduet.functions.vectors import nonzero_positions, nonzero_values
from textduet.models.embeddings import fit_word_vectors
from textduet.models.features import (
    ENTAIL_FEATURE_SPEC,
    INFERENCE_FEATURE_SPEC,
    FittedFeatures,
    FeatureStats,
    fit_features,
)
from textduet.models.stages import PairPreparer, PairSimilarity
from textduet.operators.pairs import prepare_entail
from textduet.queries import sql, terms
from textduet.sources.tables import read_table


def collect_feature_matrix(df, key: str, column: str = "features") -> np.ndarray:
    return np.array(
        [row[column].toArray() for row in df.select(key, column).orderBy(key).collect()]
    )


def to_dense_vector(row) -> np.ndarray:
    vector = np.zeros(row.width)
    vector[row.feature_indexes] = row.feature_values
    return vector


def mean_cosine_similarity(vectors) -> float:
    normalized = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    return ((normalized.sum(axis=0) ** 2).sum() - len(normalized)) / (
        len(normalized) * (len(normalized) - 1)
    )


def test_nonzero_positions_and_values_exclude_explicit_zeros(spark):
    sparse = [
        Vectors.sparse(3, entries) for entries in ({1: 2.0}, {0: -0.0, 2: 3.0}, {})
    ]
    vectors = [*sparse, Vectors.dense([4, 0, 5]), Vectors.dense([6, 7, 8])]
    df = spark.createDataFrame([(vector,) for vector in vectors], ["vector"])
    vector = col("vector")
    expected = [
        ([1], [2]),
        ([2], [3]),
        ([], []),
        ([0, 2], [4, 5]),
        ([0, 1, 2], [6, 7, 8]),
    ]
    assert (
        collect_tuples(
            df.select(
                nonzero_positions(vector).alias("at"),
                nonzero_values(vector).alias("value"),
            )
        )
        == expected
    )


def test_as_lists_skips_filter_without_explicit_zeros(spark, monkeypatch):
    vectors_df = spark.createDataFrame(
        [(Vectors.sparse(3, {0: 4.0, 2: 0.5}),)], ["features"]
    )
    fitted = FittedFeatures(
        PipelineModel([]),
        vectors_df,
        list("abc"),
        np.ones(3),
        FeatureStats(1, np.array([1, 0, 1])),
    )
    error_expr = raise_error("The entries were filtered.").cast(
        "array<struct<position int, value double>>"
    )
    monkeypatch.setattr(F, "filter", lambda *_: error_expr)
    assert collect_tuples(fitted.as_lists()) == [(3, [0, 2], [4, 0.5])]


def test_entail_feature_names_match_tfidf_terms(spark, odd_dir):
    fitted = fit_features(
        ENTAIL_FEATURE_SPEC, read_table(spark, odd_dir, "entail_train"), []
    )
    test_df = fitted.model.transform(read_table(spark, odd_dir, "entail_test"))
    actual = {
        (pair_index, fitted.names[feature_index]): value
        for pair_index, vector in enumerate(
            collect_feature_matrix(test_df, "pair_index")
        )
        for feature_index, value in enumerate(vector)
        if value and "tfidf" in fitted.names[feature_index]
    }
    columns = {
        "combined": "words_combined",
        "sentence1": "words1",
        "sentence2": "words2",
    }
    weights = collect_tuples(
        run_sql(f"FROM ({terms.TFIDF_THREE_VIEWS_SQL}) WHERE dataset = 'test'", odd_dir)
    )
    assert actual == pytest.approx(
        {(row[1], f"{columns[row[2]]}_tfidf[{row[3]}]"): row[5] for row in weights}
    )


def test_rows_excluded_by_fit_on_do_not_leak_into_features(spark, odd_dir):
    pairs_df = read_table(spark, odd_dir, "inference_train")
    is_train = col("pair_index") < 20
    fitted_with_predicate = fit_features(
        INFERENCE_FEATURE_SPEC, pairs_df, ["pair_index"], fit_on=is_train
    )
    fitted_on_subset = fit_features(
        INFERENCE_FEATURE_SPEC, pairs_df.filter(is_train), ["pair_index"]
    )
    assert fitted_with_predicate.names == fitted_on_subset.names
    expected = collect_feature_matrix(
        fitted_on_subset.model.transform(pairs_df), "pair_index"
    )
    np.testing.assert_allclose(
        collect_feature_matrix(fitted_with_predicate.vectors, "pair_index"), expected
    )


def test_empty_vocabulary_yields_empty_feature_blocks(spark):
    pair_df = create_dataframe(
        spark, [("one lonely", "pair")], "sentence1 string, sentence2 string"
    )
    assert len(fit_features(ENTAIL_FEATURE_SPEC, pair_df, []).names) == 7
    assert (
        fit_features(INFERENCE_FEATURE_SPEC, pair_df, [])
        .vectors.first()
        .features.toArray()
        .tolist()
        == [0.0] * 407
    )


def test_pair_stages_save_load_round_trip(spark, odd_dir, tmp_path):
    jaccard = PairSimilarity(
        measure="jaccard", inputCols=["words1", "words2"], outputCol="jaccard"
    )
    PipelineModel([PairPreparer(task="entail"), jaccard]).save(str(tmp_path / "model"))
    pairs_df = PipelineModel.load(str(tmp_path / "model")).transform(
        read_table(spark, odd_dir, "entail_train")
    )
    for words1, words2, actual in collect_tuples(
        pairs_df.select("words1", "words2", "jaccard")
    ):
        assert actual == len({*words1} & {*words2}) / max(1, len({*words1, *words2}))


def test_text_embedding_is_mean_of_word_vectors_with_broadcast_or_join(
    spark, set_conf, odd_dir, tmp_path
):
    train_df, test_df = (
        prepare_entail(read_table(spark, odd_dir, f"entail_{split}"))
        for split in ("train", "test")
    )
    model = fit_word_vectors(train_df, "words1", 8)
    word_vectors = dict(collect_tuples(model.table.select("word", "embedding")))
    counts = Counter(
        word for (words,) in collect_tuples(train_df.select("words1")) for word in words
    )
    assert set(word_vectors) == {
        word for word, count in counts.items() if count > 1
    } and all(map(any, word_vectors.values()))

    PipelineModel([model]).save(str(tmp_path / "model"))
    for broadcast_bytes in ("1000000", "-1"):
        set_conf("spark.textduet.maxBroadcastBytes", broadcast_bytes)
        embedded_rows = (
            PipelineModel.load(str(tmp_path / "model"))
            .transform(test_df.select("words1"))
            .collect()
        )
        assert len(embedded_rows) == test_df.count()
        for words, embedding in embedded_rows:
            total = sum(
                (
                    np.array(word_vectors[word])
                    for word in words
                    if word in word_vectors
                ),
                np.zeros(8),
            )
            np.testing.assert_array_equal(
                embedding.toArray(), total / max(1, len(words))
            )


@pytest.mark.parametrize("pairs_per_block", [15_000, 1_000_000])
def test_word_vectors_are_deterministic_and_cluster_by_topic_for_any_block_count(
    spark, pairs_per_block
):
    # Synthetic corpus of 64,000 tokens. Each text comes from one of four topics with disjoint vocabularies.
    rng = np.random.default_rng(5)
    texts = [
        ([f"{'abcd'[i % 4]}{word}" for word in rng.integers(120, size=8)],)
        for i in range(8000)
    ]
    df = create_dataframe(spark, texts, "words array<string>")
    first, second = (
        dict(
            collect_tuples(
                fit_word_vectors(
                    partitioned_df, "words", 16, pairs_per_block=pairs_per_block
                ).table.drop("n_occurrences")
            )
        )
        for partitioned_df in (df.coalesce(1), df.repartition(7))
    )
    assert len(first) == 480 and first == second
    assert (
        mean_cosine_similarity([first[f"a{word}"] for word in range(120)])
        > mean_cosine_similarity(list(first.values())) + 0.2
    )
