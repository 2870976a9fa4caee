"""Training and evaluation job for binary textual entailment."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from textduet.cluster import checkpoint
from textduet.functions.labels import is_valid_class
from textduet.models.classifiers import feature_importances, predict
from textduet.models.features import ENTAIL_FEATURE_SPEC, fit_features
from textduet.models.tuning import tune_forest
from textduet.operators import curves, metrics
from textduet.plans.common import JobResult, pair_key, publish
from textduet.sources.inputs import read_input

_TEXT_COLUMNS = ("sentence1", "sentence2")
_NUMERIC_COLUMNS = ("pair_index", "label")


def _as_dataset(pairs: DataFrame, dataset_name: str) -> DataFrame:
    key = pair_key("pair_index", *_TEXT_COLUMNS)
    label = col("label").try_cast("double")
    return pairs.select(
        lit(dataset_name).alias("dataset"),
        key.alias("key"),
        label.alias("label"),
        *_TEXT_COLUMNS,
    )


def train_and_evaluate(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    file_format: str = "parquet",
) -> JobResult:
    """Tune a random forest by cross-validation and evaluate it on the training and test sets.

    Test labels are optional. Rows not labelled 0 or 1 are excluded from training and metrics,
    but are scored and appear in the histograms. Writes the tables ``metrics_summary``,
    ``key_metrics``, ``confusion_matrix``, ``roc_points``, ``precision_recall_points``,
    ``prediction_histogram``, ``probability_histogram``, ``feature_importance`` and ``grid_search``.
    """
    training_name, test_name = curves.DATASETS
    inputs = {
        training_name: read_input(
            spark,
            train,
            file_format,
            [*_TEXT_COLUMNS, "label"],
            ["pair_index"],
            _NUMERIC_COLUMNS,
        ),
        test_name: read_input(
            spark, test, file_format, _TEXT_COLUMNS, _NUMERIC_COLUMNS, _NUMERIC_COLUMNS
        ),
    }
    pairs = _as_dataset(inputs[training_name], training_name).unionByName(
        _as_dataset(inputs[test_name], test_name)
    )
    is_labelled = is_valid_class(col("label"))
    is_training = (col("dataset") == training_name) & is_labelled

    features = fit_features(
        ENTAIL_FEATURE_SPEC, pairs, ["dataset", "key", "label"], fit_on=is_training
    )
    search = tune_forest(features.vectors.filter(is_training), features.moments, "key")
    group_columns = ["dataset"]
    predictions = checkpoint(
        predict(search.model, features.vectors, [*group_columns, "label"])
    )
    scored = curves.with_score(predictions)
    ranked = curves.RankedScores(scored, group_columns)
    metrics_df = checkpoint(
        metrics.compute_binary_summary_metrics(
            predictions, group_columns, ranked.roc_area()
        )
    )

    row_counts = (
        predictions.groupBy(*group_columns)
        .agg(count("*"), count_if(is_labelled))
        .collect()
    )
    report = {
        "schemas": {name: df.schema.simpleString() for name, df in inputs.items()},
        "rows": dict.fromkeys(inputs, 0)
        | {name: n_rows for name, n_rows, _ in row_counts},
        "skipped_rows": dict.fromkeys(inputs, 0)
        | {name: n_rows - n_labelled for name, n_rows, n_labelled in row_counts},
        "num_trees": search.best.num_trees,
        "max_depth": search.best.max_depth,
    }
    tables = {
        "metrics_summary": metrics.metrics_summary(metrics_df, []),
        "key_metrics": metrics.key_metrics(metrics_df, group_columns),
        "confusion_matrix": metrics.confusion_matrix(predictions, group_columns, 2),
        "roc_points": ranked.roc_points(),
        "precision_recall_points": ranked.precision_recall_points(),
        "prediction_histogram": metrics.prediction_histogram(
            predictions, group_columns
        ),
        "probability_histogram": curves.compute_score_histogram(scored, group_columns),
        "feature_importance": feature_importances(spark, search.model, features.names),
        "grid_search": search.report(spark, ["num_trees", "max_depth"]),
    }
    return publish(
        spark,
        output,
        report,
        tables,
        PipelineModel([*features.model.stages, search.model]),
    )
