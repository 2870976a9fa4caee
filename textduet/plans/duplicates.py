"""Training and prediction jobs for duplicate question detection."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from textduet.cluster import checkpoint
from textduet.models.classifiers import DUPLICATE_LOGISTIC, predict
from textduet.models.features import DUPLICATE_FEATURE_SPEC, fit_features
from textduet.models.store import train_once
from textduet.models.tuning import tune_logistic
from textduet.operators import curves, metrics
from textduet.operators.labelling import encode_question_labels
from textduet.operators.pairs import prepare_questions
from textduet.operators.sampling import sample_by_key
from textduet.plans.common import JobResult, collect_preview_rows, pair_key, publish
from textduet.sources.inputs import read_input

SAMPLE_FRACTION = 0.3

_TEXT_COLUMNS = ("question1", "question2")
_PREVIEW_COLUMNS = (
    "question1_cleaned",
    "question2_cleaned",
    "is_duplicate",
    "label",
    "q1_length",
    "q2_length",
    "length_diff",
)


def training_sample(pairs: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Return a deterministic training sample. Identical rows are included or excluded together."""
    return sample_by_key(
        pairs, pair_key("id", *_TEXT_COLUMNS), fraction, "question sample"
    )


def _read_training(spark: SparkSession, location: str, file_format: str) -> DataFrame:
    return read_input(
        spark, location, file_format, [*_TEXT_COLUMNS, "is_duplicate"], ["id"]
    )


def train_and_predict(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    file_format: str = "parquet",
    sample_fraction: float = SAMPLE_FRACTION,
) -> JobResult:
    """Tune a logistic regression on a sample by cross-validation and score the test pairs.

    Writes the tables ``predictions``, ``training_metrics``, ``training_roc_points`` and
    ``grid_search``.
    """
    train_pairs = _read_training(spark, train, file_format)
    test_pairs = read_input(spark, test, file_format, ["id", *_TEXT_COLUMNS])
    sample = checkpoint(training_sample(train_pairs, sample_fraction))
    labelled_pairs = encode_question_labels(sample).withColumn(
        "key", pair_key("id", *_TEXT_COLUMNS)
    )

    features = fit_features(DUPLICATE_FEATURE_SPEC, labelled_pairs, ["key", "label"])
    search = tune_logistic(features.vectors, features.moments, "key")
    model = PipelineModel([*features.model.stages, search.model])
    group_columns = ["dataset"]
    train_predictions = predict(search.model, features.vectors, ["label"]).withColumn(
        "dataset", lit("Training")
    )
    scored = curves.with_score(checkpoint(train_predictions))
    ranked = curves.RankedScores(scored, group_columns)

    n_sampled = sample.count()
    report = {
        "training_rows": train_pairs.count(),
        "sampled_rows": n_sampled,
        "sampled_rows_with_unusable_label": n_sampled - features.moments.n_rows,
        "test_rows": test_pairs.count(),
        "prepared_rows": collect_preview_rows(
            prepare_questions(labelled_pairs), _PREVIEW_COLUMNS, 5
        ),
        "penalty": search.best.penalty,
        "l1_share": search.best.l1_share,
        "threshold": search.best.threshold,
    }
    tables = {
        "predictions": predict(model, test_pairs, test_pairs.columns),
        "training_metrics": metrics.compute_binary_metrics(scored, group_columns).join(
            ranked.roc_area().select(*group_columns, "auc"), group_columns
        ),
        "training_roc_points": ranked.roc_points(),
        "grid_search": search.report(spark, ["penalty", "l1_share"]),
    }
    return publish(spark, output, report, tables, model)


def train_model(
    spark: SparkSession, train: str, model_dir: str, file_format: str = "parquet"
) -> PipelineModel:
    """Fit the feature pipeline and logistic regression on all pairs with valid labels and save to ``model_dir``.

    If a complete model already exists there, return it without retraining.
    """

    def fit() -> PipelineModel:
        pairs = encode_question_labels(_read_training(spark, train, file_format))
        features = fit_features(DUPLICATE_FEATURE_SPEC, pairs, ["label"])
        return PipelineModel(
            [
                *features.model.stages,
                DUPLICATE_LOGISTIC.fit(features.vectors, features.moments),
            ]
        )

    return train_once(spark, fit, model_dir)
