"""Tests for random forests on feature vectors too wide to densify."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector

from tests.helpers import create_dataframe, pairwise_auc, collect_tuples
from textduet.models import classifiers
from textduet.models.classifiers import ForestClassifier, feature_importances, predict
from textduet.models.features import compute_feature_stats


def make_synthetic_vectors(spark, n_hash_features: int):
    """Build vectors of hashed words and three numeric features. Labels depend on the first feature and one word."""
    rng = np.random.default_rng(7)
    numbers = rng.normal(size=(1200, 3))
    has_cue = rng.random(1200) < 0.3
    words = [
        [f"w{word}" for word in rng.integers(200, size=1)] + ["cue"] * int(cue)
        for cue in has_cue
    ]
    labels = (numbers[:, 0] + 2 * has_cue + rng.normal(0, 0.3, 1200) > 0.6).astype(
        float
    )
    schema = "id bigint, label double, words array<string>, numbers array<double>"
    df = create_dataframe(spark, zip(range(1200), labels, words, numbers), schema)
    df = HashingTF(
        inputCol="words", outputCol="slots", numFeatures=n_hash_features
    ).transform(df)
    df = df.withColumn("numbers", array_to_vector("numbers"))
    df = VectorAssembler(
        inputCols=["numbers", "slots"], outputCol="features"
    ).transform(df)
    vectors = (
        df.select("id", "label", "features")
        .withMetadata("features", {"width": n_hash_features + 3})
        .localCheckpoint()
    )
    return vectors, compute_feature_stats(vectors, "features", n_hash_features + 3)


@pytest.fixture(scope="module")
def narrow(spark):
    return make_synthetic_vectors(spark, 128)


@pytest.fixture
def always_sparse(monkeypatch):
    monkeypatch.setattr(classifiers, "_MAX_DENSE_WIDTH", 0)
    monkeypatch.setattr(classifiers, "_MAX_DENSE_BYTES", 0)


def compute_auc(model, df) -> float:
    scored = predict(model, df, ["label"])
    return pairwise_auc(
        *zip(*collect_tuples(scored.select("label", scored.probability[1])))
    )


def test_fits_wide_vectors_without_densifying(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("Every position was stored."),
    )
    vectors, stats = make_synthetic_vectors(spark, 2**17)
    forest = ForestClassifier(4, 3).fit(vectors, stats)
    assert forest.numFeatures == 2**17 + 3
    assert [
        sum(row.probability) for row in predict(forest, vectors, []).collect()
    ] == pytest.approx([1] * 1200)


def test_sparse_forest_ranks_informative_features_first(spark, narrow, always_sparse):
    forest = ForestClassifier(60, 4).fit(*narrow)
    ranked = feature_importances(
        spark, forest, list(map(str, range(131))), top=131
    ).collect()
    assert {row.feature_index for row in ranked[:2]} == {
        0,
        3 + HashingTF(numFeatures=128).indexOf("cue"),
    }
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_saved_sparse_forest_matches_dense_holdout_auc(narrow, always_sparse, tmp_path):
    vectors, stats = narrow
    train = vectors.filter("id % 3 > 0")
    holdout = vectors.filter("id % 3 = 0")
    classifier = ForestClassifier(100, 6)
    PipelineModel([sparse := classifier.fit(train, stats)]).save(
        str(tmp_path / "model")
    )
    dense = classifier.fit_rows(classifier.training_rows(train, stats))
    loaded_auc = compute_auc(PipelineModel.load(str(tmp_path / "model")), holdout)
    assert loaded_auc == compute_auc(sparse, holdout) and loaded_auc >= max(
        0.95, compute_auc(dense, holdout) - 0.02
    )
