"""Metrics, curves and histograms of logged model scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from textduet.cluster import checkpoint, make_scratch_path
from textduet.functions.labels import CLASS_TITLES
from textduet.operators import curves, metrics
from textduet.operators.sampling import sample_per_group
from textduet.plans.calibration import calibrate_log
from textduet.queries import sql
from textduet.sources.csv_files import export_csv
from textduet.sources.tables import read_table

CURVE_SAMPLE_ROWS = 10_000

_BY = ("model_name", "dataset")


def _read_binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.with_score(read_table(spark, data_dir, "binary_scores"))


def _valid_predictions_sql(table: str, n_classes: int) -> str:
    classes = tuple(range(n_classes))
    return f"(FROM {table} WHERE label IN {classes} AND prediction IN {classes})"


def _per_class_sql(table: str, n_classes: int) -> str:
    return f"""(
        SELECT model_name, dataset, class, count(*) FILTER (label = class) AS support,
            count(*) FILTER (label = class AND prediction = class) AS correct,
            {sql.safe_divide("correct", "count(*) FILTER (prediction = class)")} AS p,
            {sql.safe_divide("correct", "support")} AS r,
            {sql.safe_divide("2 * p * r", "p + r")} AS f
        FROM (SELECT *, unnest(range({n_classes})) AS class FROM {_valid_predictions_sql(table, n_classes)})
        GROUP BY model_name, dataset, class)"""


def _weighted_metrics_sql(table: str, n_classes: int) -> str:
    return f"""
SELECT model_name, dataset, sum(support)::BIGINT AS n_rows, sum(correct) / n_rows AS accuracy,
    sum(p * support) / n_rows AS weighted_precision, sum(r * support) / n_rows AS weighted_recall,
    sum(f * support) / n_rows AS weighted_f1
FROM {_per_class_sql(table, n_classes)} GROUP BY model_name, dataset"""


def _regression_metrics_sql(table: str) -> str:
    return f"""
SELECT model_name, dataset, count(*) AS n_rows, avg((label - prediction) ** 2) AS mse, sqrt(mse) AS rmse,
    avg(abs(label - prediction)) AS mae, 1 - mse / nullif(var_pop(label), 0) AS r2
FROM {_valid_predictions_sql(table, 2)} GROUP BY model_name, dataset"""


def _unpivot_metrics_sql(names: dict[str, str]) -> str:
    return f"""(
        SELECT model_name, dataset, unnest({sql.string_list_literal(names)}) AS metric,
            unnest([{", ".join(names.values())}]) AS amount
        FROM (SELECT DISTINCT model_name, dataset FROM binary_scores)
        LEFT JOIN ({_regression_metrics_sql(sql.SCORED)}) USING (model_name, dataset)
        LEFT JOIN ({_weighted_metrics_sql(sql.SCORED, 2)}) USING (model_name, dataset)
        LEFT JOIN {sql.roc_area(_valid_predictions_sql(sql.SCORED, 2), "model_name, dataset")} USING (model_name, dataset))"""


_CURVE_COUNTS = f"""(
    SELECT DISTINCT model_name, dataset, dense_rank() OVER falling AS point_no, score AS threshold,
        sum(label) OVER falling AS tp, sum(1 - label) OVER falling AS fp,
        sum(label) OVER model AS positives, sum(1 - label) OVER model AS negatives
    FROM {sql.LABELLED_SCORES}
    WINDOW model AS (PARTITION BY model_name, dataset), falling AS (model ORDER BY score DESC))"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary model's confusion counts, accuracy, and positive-class precision, recall and F1."""
    return metrics.compute_binary_metrics(
        read_table(spark, data_dir, "binary_scores"), _BY
    )


BINARY_METRICS_SQL = f"SELECT * FROM {sql.outcome_metrics('binary_scores')}"


def weighted_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each three-class model's accuracy and support-weighted precision, recall and F1."""
    return metrics.compute_weighted_metrics(
        read_table(spark, data_dir, "class_scores"), _BY, 3
    )


WEIGHTED_CLASS_METRICS_SQL = _weighted_metrics_sql("class_scores", 3)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared, treating binary predictions as numeric values."""
    return metrics.compute_regression_metrics(
        read_table(spark, data_dir, "binary_scores"), _BY
    )


REGRESSION_METRICS_SQL = _regression_metrics_sql("binary_scores")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of every binary and three-class model."""
    binary = metrics.confusion_matrix(
        read_table(spark, data_dir, "binary_scores"), _BY, 2
    )
    three_class = metrics.confusion_matrix(
        read_table(spark, data_dir, "class_scores"), _BY, 3
    )
    return binary.select(lit("binary").alias("task"), "*").union(
        three_class.select(lit("three_class"), "*")
    )


CONFUSION_MATRIX_SQL = " UNION ALL ".join(
    f"""
SELECT '{task}' AS task, model_name, dataset, (cell // {n})::INT AS label, (cell % {n})::INT AS prediction,
    count(*) FILTER (own_cell = cell) AS n_rows
FROM (SELECT *, label * {n} + prediction AS own_cell, unnest(range({n * n})) AS cell FROM {_valid_predictions_sql(table, n)})
GROUP BY model_name, dataset, cell"""
    for task, table, n in [
        ("binary", "binary_scores", 2),
        ("three_class", "class_scores", 3),
    ]
)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class for three-class models, with their averages."""
    return metrics.build_classification_report(
        read_table(spark, data_dir, "class_scores"), _BY, CLASS_TITLES
    )


CLASS_REPORT_SQL = f"""
WITH classes AS {_per_class_sql("class_scores", 3)}, overall AS ({WEIGHTED_CLASS_METRICS_SQL})
SELECT model_name, dataset, {sql.string_list_literal(CLASS_TITLES)}[class + 1] AS entry,
    p AS "precision", r AS recall, f AS f1, support
FROM classes
UNION ALL SELECT model_name, dataset, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL SELECT model_name, dataset, 'weighted avg', weighted_precision, weighted_recall, weighted_f1, n_rows
FROM overall
UNION ALL SELECT model_name, dataset, 'accuracy', accuracy, accuracy, accuracy, n_rows FROM overall"""


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a train/test comparison of nine metrics per binary model to CSV and return it."""
    metrics_df = metrics.compute_binary_summary_metrics(
        read_table(spark, data_dir, "binary_scores"), _BY
    )
    return export_csv(
        metrics.metrics_summary(metrics_df, ["model_name"]),
        make_scratch_path(spark, "metrics-summary"),
    )


METRICS_SUMMARY_SQL = f"""
SELECT model_name, metric, max(amount) FILTER (dataset = 'Training') AS training,
    max(amount) FILTER (dataset = 'Test') AS test
FROM {_unpivot_metrics_sql(metrics.SUMMARY_METRICS)} GROUP BY model_name, metric"""


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five key metrics of each binary model and dataset, filling undefined values with 0."""
    return metrics.key_metrics(
        metrics.compute_binary_summary_metrics(
            read_table(spark, data_dir, "binary_scores"), _BY
        ),
        _BY,
    )


KEY_METRICS_SQL = f"""
SELECT model_name, dataset, metric, coalesce(amount, 0) AS metric_value, amount IS NULL AS is_missing
FROM {_unpivot_metrics_sql(metrics.KEY_METRICS)}"""


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of each binary model and dataset."""
    return curves.roc_points(_read_binary_scores(spark, data_dir), _BY)


ROC_POINTS_SQL = f"""
WITH points AS (FROM {_CURVE_COUNTS} WHERE positives > 0 AND negatives > 0)
SELECT model_name, dataset, point_no, threshold, fp / negatives AS fpr, tp / positives AS tpr FROM points
UNION ALL SELECT DISTINCT model_name, dataset, 0, NULL, 0, 0 FROM points"""


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each binary model and dataset."""
    return curves.roc_area(_read_binary_scores(spark, data_dir), _BY)


ROC_AREA_SQL = (
    f"SELECT * FROM {sql.roc_area(sql.LABELLED_SCORES, 'model_name, dataset')}"
)


def roc_area_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each binary model's ROC AUC from about 1,000 score bins."""
    return curves.estimate_roc_auc(_read_binary_scores(spark, data_dir), _BY)


def roc_curve_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each ROC curve to at most 1,000 points that closely approximate the full curve."""
    return curves.downsample_roc_curve(_read_binary_scores(spark, data_dir), _BY)


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve of each binary model and dataset."""
    return curves.precision_recall_points(_read_binary_scores(spark, data_dir), _BY)


PRECISION_RECALL_POINTS_SQL = f"""
WITH points AS (FROM {_CURVE_COUNTS} WHERE positives > 0)
SELECT model_name, dataset, point_no, threshold, tp / (tp + fp) AS "precision", tp / positives AS recall FROM points
UNION ALL SELECT DISTINCT model_name, dataset, 0, NULL, 1, 0 FROM points"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each binary model's training F1 and compare it with 0.5 on the test set."""
    scored = _read_binary_scores(spark, data_dir)
    train_scores, test_scores = (
        scored.filter(col("dataset") == name) for name in curves.DATASETS
    )
    thresholds = checkpoint(curves.find_best_threshold(train_scores, ["model_name"]))
    return curves.compare_thresholds(thresholds, test_scores, ["model_name"])


def _test_f1_sql(threshold: str) -> str:
    f1 = sql.safe_divide(
        f"2 * sum(label * (score > {threshold})::INT)",
        f"sum(label + (score > {threshold})::INT)",
    )
    return f"CASE WHEN count(score) > 0 THEN {f1} END"


BEST_THRESHOLD_SQL = f"""
WITH training AS (SELECT model_name, score, label FROM {sql.LABELLED_SCORES} WHERE dataset = 'Training'),
candidates AS (
    SELECT model_name, score AS threshold,
        {sql.safe_divide("2 * sum(label) OVER above", "count(label) OVER above + sum(label) OVER model")} AS training_f1
    FROM (FROM training UNION ALL SELECT DISTINCT model_name, 0.5, NULL FROM training)
    WINDOW model AS (PARTITION BY model_name),
        above AS (model ORDER BY score DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)),
best AS (SELECT DISTINCT ON (model_name) * FROM candidates ORDER BY training_f1 DESC, threshold DESC)
SELECT model_name, threshold, training_f1,
    {_test_f1_sql("threshold")} AS test_f1, {_test_f1_sql("0.5")} AS test_f1_default
FROM best LEFT JOIN (FROM {sql.LABELLED_SCORES} WHERE dataset = 'Test') USING (model_name)
GROUP BY model_name, threshold, training_f1"""


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary model's predicted class distribution, including unlabelled rows."""
    return metrics.prediction_histogram(
        read_table(spark, data_dir, "binary_scores"), _BY
    )


PREDICTION_HISTOGRAM_SQL = """
SELECT model_name, dataset, class AS prediction, count(*) FILTER (predicted = class) AS n_rows,
    n_rows / count(*) AS share
FROM (SELECT *, prediction AS predicted, unnest([0, 1]) AS class FROM binary_scores WHERE prediction IN (0, 1))
GROUP BY model_name, dataset, class"""


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each binary model's positive-class probabilities in ten equal-width bins, including unlabelled rows."""
    return curves.compute_score_histogram(_read_binary_scores(spark, data_dir), _BY)


PROBABILITY_HISTOGRAM_SQL = f"""
WITH ranged AS (
    SELECT *, min(score) OVER model AS lowest, max(score) OVER model AS highest
    FROM {sql.SCORED} WINDOW model AS (PARTITION BY model_name, dataset)),
placed AS (
    SELECT model_name, dataset, unnest(range(10))::INT AS bin_no,
        if(lowest = highest, lowest - 0.5, lowest) AS lo, if(lowest = highest, highest + 0.5, highest) AS hi,
        if(lowest = highest, 5, least(floor((score - lo) / (hi - lo) * 10), 9)) AS own_bin
    FROM ranged)
SELECT model_name, dataset, bin_no, lo + (hi - lo) * bin_no / 10 AS bin_low,
    lo + (hi - lo) * (bin_no + 1) / 10 AS bin_high, count(*) FILTER (own_bin = bin_no) AS n_rows
FROM placed GROUP BY model_name, dataset, bin_no, lo, hi"""


def capped_score_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to about 10,000 scored rows per model and dataset for plotting curves."""
    scored = curves.filter_labelled(_read_binary_scores(spark, data_dir)).select(
        "score_id", *_BY, "label", "score"
    )
    return sample_per_group(scored, "score_id", _BY, CURVE_SAMPLE_ROWS).select(
        *scored.columns, "group_rows"
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each binary model's scores to observed positive rates, saving the mappings, scores and errors."""
    output = make_scratch_path(spark, "calibration")
    calibration = calibrate_log(read_table(spark, data_dir, "binary_scores"), output)
    logging.getLogger(__name__).info(
        "Wrote the maps, the scores and their errors before and after to %s", output
    )
    return calibration.scores.drop("label")
