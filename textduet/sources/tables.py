"""The standard tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textduet.cluster import repartition_small_scan

_SENTENCE_PAIR_SCHEMA = "pair_index bigint, sentence1 string, sentence2 string"
_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"
_SCORE_LOG_SCHEMA = (
    "score_id bigint, model_name string, dataset string, pair_ref bigint, label double, "
    "prediction double, probability array<double>, scored_at timestamp"
)

SCHEMAS = {
    "question_train": (
        "id bigint, qid1 bigint, qid2 bigint, question1 string, question2 string, is_duplicate string"
    ),
    "question_test": "id bigint, question1 string, question2 string",
    "inference_train": f"{_SENTENCE_PAIR_SCHEMA}, gold_label string",
    "inference_test": _SENTENCE_PAIR_SCHEMA,
    "entail_train": f"{_SENTENCE_PAIR_SCHEMA}, label int",
    "entail_test": f"{_SENTENCE_PAIR_SCHEMA}, label int",
    "tsv_lines": _LINES_SCHEMA,
    "quoted_lines": _LINES_SCHEMA,
    "binary_scores": _SCORE_LOG_SCHEMA,
    "class_scores": _SCORE_LOG_SCHEMA,
    "lemma_lexicon": "token string, lemma string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table. The declared schema avoids schema inference from the file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_pairs(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of text pairs, repartitioning small scans so expensive per-row work uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, name))
