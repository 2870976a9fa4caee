"""Streaming jobs for score logs.

Each job processes new rows in ``arrivals``, stores its output table and checkpoint under ``root``, and
returns the table. Counts are added to the stored totals, so late-arriving rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    try_divide,
    unix_seconds,
)

from textduet.functions.labels import CLASS_NAMES, is_valid_class
from textduet.operators import metrics
from textduet.sources.merged_table import MergedTable
from textduet.streaming.arrivals import run_foreach_batch, deduplicate_stream

_RUNNING_METRICS_SCHEMA = (
    "model_name string, dataset string, tp bigint, tn bigint, fp bigint, fn bigint, "
    "accuracy double, precision double, recall double, f1 double"
)
_DAILY_PREDICTIONS_SCHEMA = (
    "model_name string, score_day date, n_entailment bigint, n_contradiction bigint, n_neutral bigint, "
    "n_failed bigint, n_labelled bigint, n_correct bigint, accuracy double"
)
_SECONDS_PER_DAY = 86_400


def update_running_metrics(arrivals: DataFrame, root: str) -> DataFrame:
    """Update confusion matrix counts and metrics per binary model and dataset, deduplicating redelivered rows."""
    group_columns = ["model_name", "dataset"]

    def aggregate_metrics(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy(*group_columns).agg(
            *[F.sum(name).alias(name) for name in metrics.OUTCOMES]
        )
        return metrics.with_outcome_metrics(totals)

    table = MergedTable(
        arrivals.sparkSession,
        f"{root}/table",
        _RUNNING_METRICS_SCHEMA,
        aggregate_metrics,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(metrics.count_outcomes(batch_df, group_columns), batch_id)

    deduplicated_scores = deduplicate_stream(
        metrics.filter_valid_predictions(arrivals).select(
            "score_id", *group_columns, "label", "prediction"
        )
    )
    run_foreach_batch(deduplicated_scores, merge_batch, f"{root}/progress")
    return table.read()


def update_daily_predictions(arrivals: DataFrame, root: str) -> DataFrame:
    """Update predicted class counts and accuracy per three-class model and UTC day."""
    label = col("label")
    prediction = col("prediction")
    n_classes = len(CLASS_NAMES)
    is_labelled = is_valid_class(label, n_classes) & is_valid_class(
        prediction, n_classes
    )
    count_exprs = {
        **{
            f"n_{name}": count_if(prediction == class_index)
            for class_index, name in enumerate(CLASS_NAMES)
        },
        "n_failed": count("*") - count_if(is_valid_class(prediction, n_classes)),
        "n_labelled": count_if(is_labelled),
        "n_correct": count_if(is_labelled & (label == prediction)),
    }
    # Derive the UTC day from epoch seconds, since casting to date would use the session time zone.
    utc_day = date_from_unix_date(
        floor(unix_seconds("scored_at") / _SECONDS_PER_DAY).cast("int")
    )

    def aggregate_daily_metrics(daily_counts: DataFrame) -> DataFrame:
        totals = daily_counts.groupBy("model_name", "score_day").agg(
            *[F.sum(name).alias(name) for name in count_exprs]
        )
        return totals.withColumn("accuracy", try_divide("n_correct", "n_labelled"))

    table = MergedTable(
        arrivals.sparkSession,
        f"{root}/table",
        _DAILY_PREDICTIONS_SCHEMA,
        aggregate_daily_metrics,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_groups = batch_df.groupBy("model_name", "score_day")
        table.merge(
            daily_groups.agg(*[expr.alias(name) for name, expr in count_exprs.items()]),
            batch_id,
        )

    run_foreach_batch(
        arrivals.select("model_name", utc_day.alias("score_day"), label, prediction),
        merge_batch,
        f"{root}/progress",
    )
    return table.read().drop("n_correct")
