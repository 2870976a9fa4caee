"""Queries that run the streaming jobs by replaying a table's files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textduet.cluster import make_scratch_path
from textduet.plans import duplicates
from textduet.queries import sql
from textduet.sources.tables import SCHEMAS, table_path
from textduet.streaming import pairs, scores
from textduet.streaming.arrivals import read_parquet_stream


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the length and overlap features of incoming question pairs to a table, once per pair."""
    stream_df = _read_table_stream(spark, data_dir, "question_train")
    return pairs.append_pair_features(
        stream_df, make_scratch_path(spark, "pair-features")
    )


STREAM_PAIR_FEATURES_SQL = f"""
SELECT DISTINCT id, q1_length, q2_length, length_diff, token_overlap FROM {sql.questions()}"""


def stream_duplicate_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the duplicate detection model, then score incoming test pairs exactly once."""
    scratch_dir = make_scratch_path(spark, "duplicate-scoring")
    duplicates.train_model(
        spark, table_path(data_dir, "question_train"), f"{scratch_dir}/model"
    )
    return pairs.append_duplicate_predictions(
        _read_table_stream(spark, data_dir, "question_test"),
        f"{scratch_dir}/model",
        scratch_dir,
    )


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running confusion matrix counts and metrics per two-class model, ignoring redelivered rows."""
    stream_df = _read_table_stream(spark, data_dir, "binary_scores")
    return scores.update_running_metrics(
        stream_df, make_scratch_path(spark, "running-metrics")
    )


STREAM_RUNNING_METRICS_SQL = f"""
SELECT * EXCLUDE (n_rows) FROM {sql.outcome_metrics("(SELECT DISTINCT ON (score_id) * FROM binary_scores)")}"""


def stream_daily_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily prediction counts by class and accuracy per three-class model, including late-arriving rows."""
    stream_df = _read_table_stream(spark, data_dir, "class_scores")
    return scores.update_daily_predictions(
        stream_df, make_scratch_path(spark, "daily-predictions")
    )


STREAM_DAILY_PREDICTIONS_SQL = """
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_day,
    count(*) FILTER (prediction = 0) AS n_entailment, count(*) FILTER (prediction = 1) AS n_contradiction,
    count(*) FILTER (prediction = 2) AS n_neutral,
    count(*) - n_entailment - n_contradiction - n_neutral AS n_failed,
    count(*) FILTER (is_labelled) AS n_labelled, avg((label = prediction)::INT) FILTER (is_labelled) AS accuracy
FROM (SELECT *, label IN (0, 1, 2) AND prediction IN (0, 1, 2) AS is_labelled FROM class_scores)
GROUP BY model_name, score_day"""


def stream_document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update word counts and IDF from incoming three-class pairs, without rereading earlier data."""
    stream_df = _read_table_stream(spark, data_dir, "inference_train")
    return pairs.update_document_frequencies(
        stream_df, make_scratch_path(spark, "document-frequencies")
    )


STREAM_DOCUMENT_FREQUENCIES_SQL = f"""
SELECT side, term, n_occurrences, n_rows, ln(((SELECT count(*) FROM inference_train) + 1) / (n_rows + 1)) AS idf
FROM {sql.vocabulary(sql.by_side(sql.inference(), "words"), "side", "words", None)}"""
