"""Queries that export logged predictions and upsert the latest scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textduet.cluster import make_scratch_path
from textduet.operators.sampling import fold_of
from textduet.plans import score_log
from textduet.sources.tables import read_table

MERGE_BATCHES = 2


def export_class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three-class predictions as CSV with class names and probabilities, and read them back."""
    scores = read_table(spark, data_dir, "class_scores")
    return score_log.export_class_scores(
        scores, make_scratch_path(spark, "class-predictions")
    )


EXPORT_CLASS_PREDICTIONS_SQL = """
SELECT DISTINCT score_id, model_name, pair_ref, prediction,
    if(isnan(probability[1]), NULL, probability[1]) AS p_entailment,
    if(isnan(probability[2]), NULL, probability[2]) AS p_contradiction,
    if(isnan(probability[3]), NULL, probability[3]) AS p_neutral,
    CASE prediction WHEN 0 THEN 'entailment' WHEN 1 THEN 'contradiction' WHEN 2 THEN 'neutral' END AS predicted_label
FROM class_scores"""


def export_binary_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary predictions as CSV files of at most 10,000 rows, and read them back."""
    scores = read_table(spark, data_dir, "binary_scores")
    return score_log.export_binary_scores(
        scores, make_scratch_path(spark, "binary-predictions")
    )


EXPORT_BINARY_PREDICTIONS_SQL = """
SELECT DISTINCT score_id, model_name, pair_ref, prediction,
    if(isnan(probability[2]), NULL, probability[2]) AS p_positive
FROM binary_scores"""


def upsert_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full binary score log, in batches, into a table of latest predictions."""
    scores = read_table(spark, data_dir, "binary_scores")
    table = score_log.open_latest_scores_table(
        spark, make_scratch_path(spark, "latest-scores")
    )
    for batch_id in range(MERGE_BATCHES):
        table.merge(scores.filter(fold_of(col("score_id"), MERGE_BATCHES) == batch_id))
    return table.read()


UPSERT_LATEST_SCORES_SQL = """
SELECT model_name, dataset, pair_ref, score_id, prediction, probability, scored_at FROM binary_scores
QUALIFY row_number() OVER (PARTITION BY model_name, dataset, pair_ref ORDER BY scored_at DESC, score_id DESC) = 1"""
