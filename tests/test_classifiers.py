"""Tests for classifiers and hyperparameter tuning, covering exact equivalences and held-out accuracy."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, desc

from tests.helpers import create_dataframe, pairwise_auc, run_sql, collect_tuples
from tests.learnable_rows import FIRST_ID, LEARNABLE_TABLES
from textduet.models.classifiers import (
    ENTAIL_FOREST,
    ForestClassifier,
    LogisticClassifier,
    feature_importances,
    predict,
)
from textduet.models.features import (
    ENTAIL_FEATURE_SPEC,
    fit_features,
    compute_feature_stats,
)
from textduet.operators.pairs import INFERENCE_SCALARS, QUESTION_SCALARS
from textduet.queries import sql, training


@pytest.fixture(scope="module")
def vectors(spark):
    """Return synthetic rows whose label depends on the first two of six features. The last feature is almost always 0."""
    rng = np.random.default_rng(7)
    values = rng.normal(3, 1, size=(600, 6))
    values[2:, 5] = 0
    labels = values[:, 0] - values[:, 1] + rng.normal(size=600) > 0
    df = create_dataframe(
        spark,
        zip(range(600), labels.astype(float), values),
        "id bigint, label double, list array<double>",
    )
    return (
        df.select("id", "label", array_to_vector("list").alias("features"))
        .coalesce(2)
        .cache()
    )


@pytest.fixture(scope="module")
def moments(vectors):
    return compute_feature_stats(vectors, "features", 6)


def predict_positive_scores(model, df) -> list[float]:
    return [row.probability[1] for row in predict(model, df, []).collect()]


def test_logistic_regression_is_invariant_to_centring(vectors, moments):
    scaler = StandardScaler(
        inputCol="features", outputCol="centred", withMean=True
    ).fit(vectors)
    centred_df = scaler.transform(vectors).select(
        "label", col("centred").alias("features")
    )
    classifier = LogisticClassifier(penalty=0.01, l1_share=1.0, max_iterations=100)
    expected = predict_positive_scores(classifier.fit(centred_df, moments), centred_df)
    assert predict_positive_scores(
        classifier.fit(vectors, moments), vectors
    ) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    "setting",
    [
        LogisticClassifier(0.01, 0.1, 10, n_classes=3),
        ForestClassifier(3, 2, n_classes=3),
    ],
)
def test_probabilities_include_classes_absent_from_training(vectors, moments, setting):
    for train_df in (vectors, vectors.where("label = 0")):
        (probability,) = (
            predict(setting.fit(train_df, moments), vectors, [])
            .select("probability")
            .first()
        )
        assert len(probability) == 3 and sum(probability) == pytest.approx(1)


def test_fit_raises_on_empty_input(vectors):
    empty_df = vectors.where("id < 0")
    with pytest.raises(ValueError, match="no usable rows"):
        ForestClassifier(3, 2).fit(
            empty_df, compute_feature_stats(empty_df, "features", 6)
        )


def test_forest_ranks_informative_features_first(spark, vectors, moments):
    importances = collect_tuples(
        feature_importances(
            spark, ForestClassifier(10, 4).fit(vectors, moments), "abcdef"
        )
    )
    assert {row[2] for row in importances[:2]} == {"a", "b"} and importances[-1][
        :3
    ] == (6, 5, "f")
    assert sum(row[3] for row in importances) == pytest.approx(1)


def test_forest_retains_rare_word_features(spark):
    rows = [
        (i, "zebra" if i < 2 else "horse", "runs", float(i < 2)) for i in range(2100)
    ]
    rows += [(2100 + i, f"{i:05}", "runs", 0.0) for i in range(100)]
    pairs_df = create_dataframe(
        spark,
        rows,
        "pair_index bigint, sentence1 string, sentence2 string, label double",
    )
    feature_spec = replace(ENTAIL_FEATURE_SPEC, blocks=ENTAIL_FEATURE_SPEC.blocks[:3])
    features = fit_features(feature_spec, pairs_df, ["pair_index", "label"])
    forest = ENTAIL_FOREST.fit(features.vectors, features.moments)
    assert forest.numFeatures == len(features.names)
    assert (
        "[zebra]"
        in feature_importances(spark, forest, features.names).first().feature_name
    )


@pytest.mark.parametrize("max_fit_rows", [200, 1000])
def test_forest_is_independent_of_partitioning_and_row_order(
    vectors, moments, max_fit_rows
):
    forest = ForestClassifier(8, 4, max_fit_rows=max_fit_rows)
    assert forest.training_rows(vectors, moments).count() == pytest.approx(
        min(max_fit_rows, 600), abs=30
    )
    repartitioned_df = vectors.repartition(5).sortWithinPartitions(desc("id"))
    original_scores, repartitioned_scores = (
        predict_positive_scores(forest.fit(df, moments), vectors)
        for df in (vectors, repartitioned_df)
    )
    assert original_scores == repartitioned_scores


def fit_reference_elastic_net(
    table, n_classes: int, reg_param: float, l1_ratio: float
) -> np.ndarray:
    """Fit elastic-net logistic regression by proximal gradient descent and return one row of weights per class."""
    labels, *columns = (column.to_numpy() for column in table.columns)
    design_matrix = np.column_stack(
        [*((c - c.mean()) / c.std(ddof=1) for c in columns), np.ones(len(labels))]
    )
    targets = np.eye(n_classes)[labels.astype(int)]
    penalties = reg_param * np.append(np.ones(len(columns)), 0)
    step_size = len(labels) / np.linalg.norm(design_matrix, 2) ** 2
    weights = np.zeros((n_classes, design_matrix.shape[1]))
    for _ in range(20_000):
        exp_logits = np.exp(design_matrix @ weights.T)
        gradient = (
            (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets).T
            @ design_matrix
            / len(labels)
        )
        updated_weights = weights - step_size * (
            gradient + penalties * (1 - l1_ratio) * weights
        )
        weights = np.sign(updated_weights) * np.maximum(
            abs(updated_weights) - step_size * penalties * l1_ratio, 0
        )
        weights[0] *= n_classes > 2
    return weights


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_duplicate_odds_ratios_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = f"{sql.DUPLICATE_LABEL} AS label, {', '.join(QUESTION_SCALARS)}"
    table = run_sql(
        f"SELECT {columns} FROM {sql.questions()} WHERE label IN (0, 1)", data_dir
    )
    expected = {
        (*params, term): np.exp(weight)
        for params in [(0.01, 0.0), (0.01, 1.0), (0.1, 0.0), (0.1, 1.0)]
        for term, weight in zip(
            [*QUESTION_SCALARS, "intercept"],
            fit_reference_elastic_net(table, 2, *params)[1],
        )
    }
    actual = {
        row[:3]: row[3]
        for row in collect_tuples(training.duplicate_logistic_weights(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_inference_odds_ratios_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    feature_names = INFERENCE_SCALARS[:-1]
    table = run_sql(
        f"SELECT {sql.INFERENCE_LABEL}, {', '.join(feature_names)} FROM {sql.inference()}",
        data_dir,
    )
    expected = {
        (label, term): np.exp(weight)
        for label, weights in enumerate(fit_reference_elastic_net(table, 3, 0.01, 0.1))
        for term, weight in zip([*feature_names, "intercept"], weights)
    }
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(training.inference_logistic_weights(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=1e-6)


def test_logistic_weights_are_empty_when_classes_are_missing(spark, empty_dir):
    assert training.duplicate_logistic_weights(spark, empty_dir).count() == 0
    assert training.inference_logistic_weights(spark, empty_dir).count() == 0


def collect_and_validate_predictions(scored_df, key: str):
    predictions = scored_df.toPandas()
    probabilities = np.array(predictions.probability.tolist())
    assert (
        predictions[key].is_unique
        and (predictions.held_out == (predictions[key] % 5 == 0)).all()
    )
    assert (probabilities >= 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert (predictions.prediction == probabilities.argmax(axis=1)).all()
    return predictions


@pytest.mark.slow
@pytest.mark.parametrize(
    "query", [training.inference_logistic, training.inference_forest]
)
def test_three_class_accuracy_on_held_out_rows(spark, small_dir, query):
    held_out = collect_and_validate_predictions(
        query(spark, small_dir), "pair_index"
    ).query("held_out")
    assert (held_out.label == held_out.prediction).mean() >= 0.7


@pytest.mark.slow
@pytest.mark.parametrize(
    ("query", "key", "least"),
    [
        (training.duplicate_logistic, "id", 0.8),
        (training.entail_forest, "pair_index", 0.65),
    ],
)
def test_roc_auc_on_held_out_rows(spark, small_dir, query, key, least):
    held_out = collect_and_validate_predictions(query(spark, small_dir), key).query(
        "held_out"
    )
    assert pairwise_auc(held_out.label, held_out.probability.str[1]) >= least


@pytest.mark.slow
@pytest.mark.parametrize(
    ("query", "key", "labels"),
    [
        (
            training.inference_logistic,
            "pair_index",
            f"{sql.INFERENCE_LABEL} FROM inference_train",
        ),
        (
            training.inference_forest,
            "pair_index",
            f"{sql.INFERENCE_LABEL} FROM inference_train",
        ),
        (
            training.duplicate_logistic,
            "id",
            f"{sql.DUPLICATE_LABEL} AS y FROM question_train WHERE y IN (0, 1)",
        ),
        (
            training.entail_forest,
            "pair_index",
            "label FROM entail_train WHERE label IN (0, 1)",
        ),
    ],
    ids=[
        "inference_logistic",
        "inference_forest",
        "duplicate_logistic",
        "entail_forest",
    ],
)
def test_model_scores_each_valid_row_once_and_learns_simple_rule(
    spark, learnable_dir, query, key, labels
):
    predictions = collect_and_validate_predictions(query(spark, learnable_dir), key)
    assert set(zip(predictions[key], predictions.label)) == set(
        collect_tuples(run_sql(f"SELECT {key}, {labels}", learnable_dir))
    )
    held_out = predictions[predictions.held_out & (predictions[key] >= FIRST_ID)]
    assert (held_out.prediction == held_out.label).mean() >= 0.9

    table_name = next(name for name in LEARNABLE_TABLES if name in labels)
    texts = predictions[key].map(
        {row[0]: repr(row[-3:-1]) for row in LEARNABLE_TABLES[table_name]}
    )
    assert (
        texts.duplicated().any()
        and predictions.probability.map(tuple).groupby(texts).nunique().max() == 1
    )


@pytest.mark.slow
def test_binary_forest_is_deterministic_across_shuffle_settings(
    spark, set_conf, learnable_dir
):
    baseline = sorted(collect_tuples(training.entail_forest(spark, learnable_dir)))
    set_conf("spark.sql.shuffle.partitions", "3")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        sorted(collect_tuples(training.entail_forest(spark, learnable_dir))) == baseline
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    ("query", "n_folds", "least"),
    [(training.duplicate_grid_search, 2, 0.8), (training.entail_grid_search, 5, 0.7)],
)
def test_grid_search_selects_highest_mean_auc(spark, small_dir, query, n_folds, least):
    trials = query(spark, small_dir).collect()
    assert [len(trial.fold_aucs) for trial in trials] == [n_folds] * 4
    assert all(
        trial.mean_auc == pytest.approx(np.mean(trial.fold_aucs)) for trial in trials
    )
    (best_auc,) = [trial.mean_auc for trial in trials if trial.is_best]
    assert (
        best_auc == max(trial.mean_auc for trial in trials)
        and least <= best_auc <= 0.97
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    "query", [training.duplicate_grid_search, training.entail_grid_search]
)
def test_grid_search_learns_simple_rule_despite_edge_case_rows(
    spark, learnable_dir, query
):
    (best_trial,) = query(spark, learnable_dir).where("is_best").collect()
    assert min(best_trial.fold_aucs) >= 0.9


@pytest.mark.slow
def test_model_selection_flags_best_model_per_split(spark, learnable_dir):
    candidates = (
        training.inference_model_choice(spark, learnable_dir)
        .toPandas()
        .set_index("model_name")
    )
    assert (candidates.n_training == 4 * candidates.n_held_out).all() and (
        candidates.held_out_accuracy > 0.8
    ).all()
    for split in ("training", "held_out"):
        (best_model,) = candidates.index[candidates[f"best_on_{split}"]]
        assert (
            candidates[f"{split}_accuracy"][best_model]
            == candidates[f"{split}_accuracy"].max()
        )


@pytest.mark.slow
def test_candidate_model_accuracy_on_sample_tables_is_in_expected_range(
    spark, small_dir
):
    assert (
        training.inference_model_choice(spark, small_dir)
        .toPandas()
        .held_out_accuracy.between(0.65, 0.95)
        .all()
    )


@pytest.mark.slow
@pytest.mark.parametrize("folder", ["small_dir", "learnable_dir"])
def test_token_overlap_is_among_top_forest_features(spark, request, folder):
    importances = training.forest_feature_importance(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert (
        importances.importance_rank.tolist() == list(range(1, 16))
        and importances.importance.is_monotonic_decreasing
    )
    assert (
        importances.feature_name.is_unique
        and importances.feature_name.str.startswith("token_overlap").any()
    )
