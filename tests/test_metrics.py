"""Test metrics against MLlib evaluators, and binned curves against exact curves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)

from tests.helpers import create_dataframe, collect_tuples
from textduet.operators import curves, metrics
from textduet.queries import evaluation
from textduet.sources.tables import read_table


def test_weighted_metrics_match_mllib(spark, small_dir):
    scores_df = metrics.filter_valid_predictions(
        read_table(spark, small_dir, "class_scores"), 3
    )
    metric_names = ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(scores_df)
        for name in metric_names
    ]
    assert metrics.compute_weighted_metrics(scores_df, [], 3).first()[
        1:
    ] == pytest.approx(expected, abs=1e-12)


def test_regression_metrics_match_mllib(spark, small_dir):
    scores_df = metrics.filter_valid_predictions(
        read_table(spark, small_dir, "binary_scores")
    )
    expected = [
        RegressionEvaluator(metricName=name).evaluate(scores_df)
        for name in ("mse", "rmse", "mae", "r2")
    ]
    assert metrics.compute_regression_metrics(scores_df, []).first()[
        1:
    ] == pytest.approx(expected, abs=1e-12)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_roc_auc_matches_mllib(spark, small_dir):
    scores_df = curves.filter_labelled(
        curves.with_score(read_table(spark, small_dir, "binary_scores"))
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scores_df)
    assert curves.roc_area(scores_df, []).first().auc == pytest.approx(
        expected, abs=1e-12
    )


@pytest.fixture(scope="module")
def hard_scores(spark):
    """Return score distributions that equal-width or equal-frequency binning approximates poorly."""
    rng, n = np.random.default_rng(6), 20_000
    balanced = rng.integers(2, size=n)
    imbalanced = np.arange(n) < 15
    models = {
        "smooth": (balanced, rng.normal(balanced, 1)),
        "narrow": (
            balanced,
            np.append(0.5 + 1e-9 * rng.normal(balanced, 1)[:-2], [0, 1]),
        ),
        "rare": (
            imbalanced,
            np.where(imbalanced, 0.7 + 1e-6 * rng.random(n), rng.random(n)),
        ),
        "tied": (
            balanced,
            np.where(rng.random(n) < 0.6, 0.5, 0.5 + 1e-7 * rng.normal(balanced, 1)),
        ),
    }
    rows = [
        (name, float(label), score)
        for name, columns in models.items()
        for label, score in zip(*columns)
    ]
    return (
        create_dataframe(spark, rows, "model string, label double, score double")
        .repartition(8)
        .cache()
    )


def test_binned_auc_approximates_exact_auc(hard_scores):
    exact = sorted(collect_tuples(curves.roc_area(hard_scores, ["model"])))
    binned = sorted(collect_tuples(curves.estimate_roc_auc(hard_scores, ["model"])))
    assert binned == [(*row[:3], pytest.approx(row[3], abs=0.0022)) for row in exact]


def test_downsampled_roc_is_a_subset_that_approximates_full_curve(hard_scores):
    full = (
        curves.roc_points(hard_scores, ["model"])
        .where("point_no > 0")
        .drop("point_no")
        .toPandas()
    )
    downsampled = curves.downsample_roc_curve(hard_scores, ["model"]).toPandas()
    assert len(downsampled.merge(full)) == len(downsampled)
    for model, points in full.groupby("model"):
        sampled = downsampled[downsampled.model == model]
        assert (
            len(sampled) <= 1000 and sampled.threshold.min() == points.threshold.min()
        )
        distances = [
            abs(points[rate].to_numpy()[:, None] - sampled[rate].to_numpy())
            for rate in ("fpr", "tpr")
        ]
        assert np.maximum(*distances).min(axis=1).max() <= 0.005


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_binning_is_lossless_for_small_inputs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert set(collect_tuples(evaluation.roc_area_binned(spark, data_dir))) == set(
        collect_tuples(evaluation.roc_area(spark, data_dir))
    )
    full = evaluation.roc_points(spark, data_dir).where("point_no > 0").drop("point_no")
    assert sorted(
        collect_tuples(evaluation.roc_curve_thinned(spark, data_dir))
    ) == sorted(collect_tuples(full))
