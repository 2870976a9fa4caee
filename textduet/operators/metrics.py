"""Classification metrics.

``scores`` has ``label`` and ``prediction`` columns; ``by`` names the non-null grouping columns, such
as the model and the dataset. A single aggregation reduces the input to one confusion matrix per
group, and the metrics are derived from its cells.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from textduet.functions.labels import is_valid_class
from textduet.functions.numeric import safe_divide
from textduet.operators import curves
from textduet.operators.reshape import stack

_CLASS_METRICS = ("precision", "recall", "f1")

# Maps each metric's display name to its column in the output of ``compute_binary_summary_metrics``.
SUMMARY_METRICS = {
    "MSE": "mse",
    "RMSE": "rmse",
    "MAE": "mae",
    "R²": "r2",
    "AUC": "auc",
    "Accuracy": "accuracy",
    "Precision": "weighted_precision",
    "Recall": "weighted_recall",
    "F1": "weighted_f1",
}
KEY_METRICS = {
    "AUC": "auc",
    "Accuracy": "accuracy",
    "Precision": "weighted_precision",
    "Recall": "weighted_recall",
    "F1 Score": "weighted_f1",
}

# The four binary classification outcomes as (label, prediction).
OUTCOMES = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def _confusion_cell_name(label: int, prediction: int) -> str:
    return f"n_{label}_as_{prediction}"


def _count_confusion_cell(label: int, prediction: int) -> Column:
    return expr(f"count_if(label = {label} AND prediction = {prediction})")


def filter_valid_predictions(scores: DataFrame, n_classes: int = 2) -> DataFrame:
    """Keep the rows whose label and prediction are both valid class indices."""
    return scores.filter(
        is_valid_class(col("label"), n_classes)
        & is_valid_class(col("prediction"), n_classes)
    )


def _aggregate_confusion_counts(
    scores: DataFrame, by: Sequence[str], n_classes: int
) -> DataFrame:
    cells = [
        _count_confusion_cell(*pair).alias(_confusion_cell_name(*pair))
        for pair in product(range(n_classes), repeat=2)
    ]
    return (
        filter_valid_predictions(scores, n_classes)
        .groupBy(*by)
        .agg(count("*").alias("n_rows"), *cells)
    )


def _compute_class_metrics(
    scores: DataFrame, by: Sequence[str], n_classes: int
) -> DataFrame:
    """Compute ``accuracy``, ``support_<class>``, ``<metric>_<class>`` and ``weighted_<metric>`` per group."""
    classes = range(n_classes)
    n_rows = col("n_rows")
    per_class = {
        "accuracy": _sum_columns(col(_confusion_cell_name(k, k)) for k in classes)
        / n_rows
    }
    for k in classes:
        correct = col(_confusion_cell_name(k, k))
        support = _sum_columns(col(_confusion_cell_name(k, other)) for other in classes)
        predicted = _sum_columns(
            col(_confusion_cell_name(other, k)) for other in classes
        )
        per_class[f"support_{k}"] = support
        per_class[f"precision_{k}"] = safe_divide(correct, predicted)
        per_class[f"recall_{k}"] = safe_divide(correct, support)
        per_class[f"f1_{k}"] = safe_divide(2 * correct, predicted + support)
    weighted = {
        f"weighted_{metric}": _sum_columns(
            col(f"{metric}_{k}") * col(f"support_{k}") for k in classes
        )
        / n_rows
        for metric in _CLASS_METRICS
    }
    return (
        _aggregate_confusion_counts(scores, by, n_classes)
        .withColumns(per_class)
        .withColumns(weighted)
    )


def confusion_matrix(scores: DataFrame, by: Sequence[str], n_classes: int) -> DataFrame:
    """Count the rows for every (``label``, ``prediction``) combination, including zero counts."""
    records = [
        {
            "label": label,
            "prediction": prediction,
            "n_rows": col(_confusion_cell_name(label, prediction)),
        }
        for label, prediction in product(range(n_classes), repeat=2)
    ]
    return stack(_aggregate_confusion_counts(scores, by, n_classes), by, records)


def count_outcomes(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the binary outcomes ``tp``, ``tn``, ``fp`` and ``fn``."""
    return (
        filter_valid_predictions(scores)
        .groupBy(*by)
        .agg(
            *[
                _count_confusion_cell(*pair).alias(name)
                for name, pair in OUTCOMES.items()
            ]
        )
    )


def with_outcome_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy and positive-class precision, recall and F1 to outcome counts; 0 where undefined."""
    tp, tn, fp, fn = (col(name) for name in OUTCOMES)
    return counts.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tp + tn + fp + fn),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def compute_binary_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, the four outcome counts, accuracy and positive-class precision, recall and F1."""
    n_rows = _sum_columns(col(name) for name in OUTCOMES).alias("n_rows")
    return with_outcome_metrics(
        count_outcomes(scores, by).select(*by, n_rows, *OUTCOMES)
    )


def compute_weighted_metrics(
    scores: DataFrame, by: Sequence[str], n_classes: int
) -> DataFrame:
    """Return accuracy and support-weighted precision, recall and F1."""
    weighted_cols = [f"weighted_{metric}" for metric in _CLASS_METRICS]
    return _compute_class_metrics(scores, by, n_classes).select(
        *by, "n_rows", "accuracy", *weighted_cols
    )


def build_classification_report(
    scores: DataFrame, by: Sequence[str], class_names: Sequence[str]
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    classes = range(len(class_names))
    n_rows = col("n_rows")

    def build_entry(name: str, values: Iterable[Column], support: Column) -> dict:
        return {"entry": name, **dict(zip(_CLASS_METRICS, values)), "support": support}

    entries = [
        *(
            build_entry(
                class_names[k],
                (col(f"{m}_{k}") for m in _CLASS_METRICS),
                col(f"support_{k}"),
            )
            for k in classes
        ),
        build_entry("accuracy", (col("accuracy") for _ in _CLASS_METRICS), n_rows),
        build_entry(
            "macro avg",
            (
                _sum_columns(col(f"{m}_{k}") for k in classes) / len(classes)
                for m in _CLASS_METRICS
            ),
            n_rows,
        ),
        build_entry(
            "weighted avg", (col(f"weighted_{m}") for m in _CLASS_METRICS), n_rows
        ),
    ]
    return stack(_compute_class_metrics(scores, by, len(classes)), by, entries)


def _regression_metric_columns() -> dict[str, Column]:
    """Derive regression metrics from binary confusion counts. Absolute errors are 0 or 1, so MAE equals MSE."""
    n_rows = col("n_rows")
    mse = (col(_confusion_cell_name(0, 1)) + col(_confusion_cell_name(1, 0))) / n_rows
    positives = col(_confusion_cell_name(1, 0)) + col(_confusion_cell_name(1, 1))
    label_variance = (positives / n_rows) * ((n_rows - positives) / n_rows)
    return {
        "mse": mse,
        "rmse": sqrt(mse),
        "mae": mse,
        "r2": 1 - try_divide(mse, label_variance),
    }


def compute_regression_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared (null if all labels are equal) for binary predictions."""
    return _aggregate_confusion_counts(scores, by, 2).select(
        *by,
        "n_rows",
        *[value.alias(name) for name, value in _regression_metric_columns().items()],
    )


def compute_binary_summary_metrics(
    scores: DataFrame, by: Sequence[str], roc_auc: DataFrame | None = None
) -> DataFrame:
    """Compute all :data:`SUMMARY_METRICS` for every group; null where undefined.

    Only rows with a valid label, prediction and ``probability`` are used, so that all metrics
    describe the same rows. Pass ``roc_auc`` to reuse a precomputed ROC AUC for those rows.
    """
    valid_scores = filter_valid_predictions(curves.with_score(scores))
    metrics = _compute_class_metrics(valid_scores, by, 2).withColumns(
        _regression_metric_columns()
    )
    return (
        scores.select(*by)
        .distinct()
        .join(metrics, list(by), "left")
        .join(
            curves.roc_area(valid_scores, by) if roc_auc is None else roc_auc,
            list(by),
            "left",
        )
        .select(*by, *SUMMARY_METRICS.values())
    )


def metrics_summary(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pivot :func:`compute_binary_summary_metrics` output on ``dataset`` to compare 'Training' and 'Test'."""
    records = [
        {"metric": name, "value": col(column)}
        for name, column in SUMMARY_METRICS.items()
    ]
    dataset_cols = [
        F.max(when(col("dataset") == name, col("value"))).alias(name.lower())
        for name in curves.DATASETS
    ]
    return (
        stack(metrics, [*by, "dataset"], records)
        .groupBy(*by, "metric")
        .agg(*dataset_cols)
    )


def key_metrics(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot the five :data:`KEY_METRICS` from :func:`compute_binary_summary_metrics` output.

    Undefined metrics are set to 0 and flagged with ``is_missing``.
    """
    records = [
        {
            "metric": name,
            "metric_value": coalesce(column, lit(0.0)),
            "is_missing": isnull(column),
        }
        for name, column in KEY_METRICS.items()
    ]
    return stack(metrics, by, records)


def prediction_histogram(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count binary predictions per class. Labels are not required."""
    prediction = col("prediction")
    count_exprs = [count_if(prediction == k).alias(f"n_{k}") for k in (0, 1)]
    class_counts = (
        scores.filter(is_valid_class(prediction))
        .groupBy(*by)
        .agg(count("*").alias("n"), *count_exprs)
    )
    records = [
        {"prediction": k, "n_rows": col(f"n_{k}"), "share": col(f"n_{k}") / col("n")}
        for k in (0, 1)
    ]
    return stack(class_counts, by, records)
