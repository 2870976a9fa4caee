"""Jobs that process the model score log, which may contain duplicate, rescored or late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from textduet.functions.labels import CLASS_NAMES, class_name, class_probability
from textduet.sources.csv_files import export_csv
from textduet.sources.merged_table import MergedTable

ROWS_PER_FILE = 10_000
LATEST_SCORES_SCHEMA = (
    "model_name string, dataset string, pair_ref bigint, score_id bigint, prediction double, "
    "probability array<double>, scored_at timestamp"
)

_EXPORT_COLUMNS = ("score_id", "model_name", "pair_ref", "prediction")
_PAIR_KEY_COLUMNS = ("model_name", "dataset", "pair_ref")


def export_class_scores(log: DataFrame, output: str) -> DataFrame:
    """Export deduplicated three-class predictions with per-class probabilities and the predicted class name."""
    probability_columns = [
        class_probability(col("probability"), k).alias(f"p_{name}")
        for k, name in enumerate(CLASS_NAMES)
    ]
    predictions = log.select(*_EXPORT_COLUMNS, *probability_columns).distinct()
    return export_csv(
        predictions.withColumn("predicted_label", class_name(col("prediction"))), output
    )


def export_binary_scores(
    log: DataFrame, output: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Export deduplicated binary predictions with the positive-class probability, capping the rows per file."""
    predictions = log.select(
        *_EXPORT_COLUMNS, class_probability(col("probability"), 1).alias("p_positive")
    ).distinct()
    return export_csv(predictions, output, rows_per_file)


def latest_scores(log: DataFrame) -> DataFrame:
    """Return the latest row by ``scored_at`` per model, dataset and pair, breaking ties by highest ``score_id``.

    Uses an aggregation rather than a ranking window, so a frequently rescored pair is reduced to
    one row per partition before the shuffle. The operation is idempotent.
    """
    record = struct("score_id", "prediction", "probability", "scored_at")
    latest = max_by(record, struct("scored_at", "score_id")).alias("latest")
    return (
        log.groupBy(*_PAIR_KEY_COLUMNS)
        .agg(latest)
        .select(*_PAIR_KEY_COLUMNS, "latest.*")
    )


def open_latest_scores_table(spark: SparkSession, root: str) -> MergedTable:
    """Open the table of latest predictions. Merging log batches is idempotent and order-independent."""
    return MergedTable(spark, root, LATEST_SCORES_SCHEMA, latest_scores)
