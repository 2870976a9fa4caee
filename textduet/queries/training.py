"""Queries for classifier training, tuning and interpretation, and the end-to-end jobs built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textduet.cluster import make_scratch_path
from textduet.models import classifiers, selection, tuning
from textduet.models.features import (
    DUPLICATE_FEATURE_SPEC,
    ENTAIL_FEATURE_SPEC,
    INFERENCE_FEATURE_SPEC,
    FittedFeatures,
    FeatureSpec,
    fit_features,
)
from textduet.models.odds import compute_odds_ratios
from textduet.operators.labelling import (
    deduplicate_pairs,
    encode_entail_labels,
    encode_inference_labels,
    encode_question_labels,
)
from textduet.operators.pairs import (
    INFERENCE_SCALARS,
    QUESTION_SCALARS,
    prepare_inference,
    prepare_questions,
)
from textduet.operators.sampling import is_held_out
from textduet.plans import duplicates, entailment, inference
from textduet.sources.tables import read_pairs, read_table, table_path


def _read_inference_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_inference_labels(read_pairs(spark, data_dir, "inference_train"))


def _read_entail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_entail_labels(read_pairs(spark, data_dir, "entail_train"))


def _read_distinct_question_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = encode_question_labels(read_table(spark, data_dir, "question_train"))
    return deduplicate_pairs(pairs.select("id", "question1", "question2", "label"))


def _fit_on_train_split(
    spec: FeatureSpec, pairs: DataFrame, key: str
) -> tuple[FittedFeatures, DataFrame]:
    """Fit features on the 80% training split and return them with the training feature vectors."""
    is_training = ~col("held_out")
    split_df = pairs.withColumn("held_out", is_held_out(col(key)))
    features = fit_features(
        spec, split_df, [key, "held_out", "label"], fit_on=is_training
    )
    return features, features.vectors.filter(is_training)


def inference_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three-class logistic regression and score its training and held-out rows."""
    features, train_df = _fit_on_train_split(
        INFERENCE_FEATURE_SPEC, _read_inference_pairs(spark, data_dir), "pair_index"
    )
    model = classifiers.INFERENCE_LOGISTIC.fit(train_df, features.moments)
    return classifiers.predict(
        model, features.vectors, ["pair_index", "held_out", "label"]
    )


def inference_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three-class random forest and score its training and held-out rows."""
    features, train_df = _fit_on_train_split(
        INFERENCE_FEATURE_SPEC, _read_inference_pairs(spark, data_dir), "pair_index"
    )
    model = classifiers.INFERENCE_FOREST.fit(train_df, features.moments)
    return classifiers.predict(
        model, features.vectors, ["pair_index", "held_out", "label"]
    )


def duplicate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the duplicate detector on distinct pairs and score its training and held-out rows."""
    features, train_df = _fit_on_train_split(
        DUPLICATE_FEATURE_SPEC, _read_distinct_question_pairs(spark, data_dir), "id"
    )
    model = classifiers.DUPLICATE_LOGISTIC.fit(train_df, features.moments)
    return classifiers.predict(model, features.vectors, ["id", "held_out", "label"])


def entail_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the two-class random forest and score its training and held-out rows."""
    features, train_df = _fit_on_train_split(
        ENTAIL_FEATURE_SPEC, _read_entail_pairs(spark, data_dir), "pair_index"
    )
    model = classifiers.ENTAIL_FOREST.fit(train_df, features.moments)
    return classifiers.predict(
        model, features.vectors, ["pair_index", "held_out", "label"]
    )


def duplicate_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search four logistic regression configurations with two-fold cross-validation and refit the best."""
    features = fit_features(
        DUPLICATE_FEATURE_SPEC,
        _read_distinct_question_pairs(spark, data_dir),
        ["id", "label"],
    )
    search = tuning.tune_logistic(features.vectors, features.moments, "id")
    return search.report(spark, ["penalty", "l1_share", "threshold"])


def entail_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search four random forest configurations with five-fold cross-validation and refit the best."""
    features = fit_features(
        ENTAIL_FEATURE_SPEC,
        _read_entail_pairs(spark, data_dir),
        ["pair_index", "label"],
    )
    param_names = ["num_trees", "max_depth"]
    report = tuning.tune_forest(
        features.vectors, features.moments, "pair_index"
    ).report(spark, param_names)
    return report.withColumns({name: col(name).cast("int") for name in param_names})


def inference_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the best three-class classifier on the training set is also the best on the held-out set."""
    features, train_df = _fit_on_train_split(
        INFERENCE_FEATURE_SPEC, _read_inference_pairs(spark, data_dir), "pair_index"
    )
    return selection.compare_rivals(
        selection.fit_rivals(train_df, features.moments), features.vectors
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-class random forest's top 15 feature importances, with feature names."""
    features = fit_features(
        ENTAIL_FEATURE_SPEC,
        _read_entail_pairs(spark, data_dir),
        ["pair_index", "label"],
    )
    forest = classifiers.ENTAIL_FOREST.fit(features.vectors, features.moments)
    return classifiers.feature_importances(spark, forest, features.names)


def duplicate_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each engineered feature's odds ratio for the duplicate class under the four grid configurations."""
    pairs = prepare_questions(
        encode_question_labels(read_pairs(spark, data_dir, "question_train"))
    )
    return compute_odds_ratios(pairs, QUESTION_SCALARS, tuning.DUPLICATE_GRID).drop(
        "label"
    )


def inference_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the odds ratios of the length and overlap features for each of the three classes."""
    feature_cols = [name for name in INFERENCE_SCALARS if name != "edit_distance"]
    pairs = prepare_inference(_read_inference_pairs(spark, data_dir))
    return compute_odds_ratios(
        pairs, feature_cols, [classifiers.INFERENCE_LOGISTIC]
    ).drop("penalty", "l1_share")


def _get_job_paths(
    spark: SparkSession, data_dir: str, task: str
) -> tuple[str, str, str]:
    return (
        table_path(data_dir, f"{task}_train"),
        table_path(data_dir, f"{task}_test"),
        make_scratch_path(spark, task),
    )


def inference_train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three-class job end to end and return its test predictions."""
    return inference.train_and_predict(
        spark, *_get_job_paths(spark, data_dir, "inference")
    ).tables["predictions"]


def inference_job_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three-class job end to end on the raw quoted files without sampling, and score every row."""
    lines = read_table(spark, data_dir, "quoted_lines")
    train_lines, test_lines = (
        lines.filter(col("file_name").startswith(f"inference_{split}/"))
        for split in ("train", "test")
    )
    return inference.train_and_score_lines(
        train_lines,
        test_lines,
        make_scratch_path(spark, "inference"),
        quoted=True,
        sample_fraction=1,
    )


def duplicate_train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the duplicate-question job end to end and return its test predictions."""
    return duplicates.train_and_predict(
        spark, *_get_job_paths(spark, data_dir, "question")
    ).tables["predictions"]


def entail_train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-class job end to end and return its training and test metrics."""
    return entailment.train_and_evaluate(
        spark, *_get_job_paths(spark, data_dir, "entail")
    ).tables["metrics_summary"]


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three-class model, then reload it and score the test pairs.

    ``probability_before_save`` comes from the in-memory model, to verify a lossless save/load round trip.
    """
    train_path, test_path, output_dir = _get_job_paths(spark, data_dir, "inference")
    model = inference.train_model(spark, train_path, f"{output_dir}/model")
    reloaded_scores = inference.score_pairs(
        spark, f"{output_dir}/model", test_path, f"{output_dir}/predictions"
    )
    in_memory_scores = classifiers.predict(
        model, read_pairs(spark, data_dir, "inference_test"), ["pair_index"]
    )
    return reloaded_scores.join(
        in_memory_scores.select(
            "pair_index", col("probability").alias("probability_before_save")
        ),
        "pair_index",
    )
