"""Queries that parse, validate and load source files, and profile and sample the pair tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from textduet.cluster import make_scratch_path
from textduet.functions.labels import (
    CLASS_NAMES,
    duplicate_label,
    inference_label,
    is_valid_class,
    is_unknown_label,
)
from textduet.operators.labelling import profile_pairs, compute_label_distribution
from textduet.plans import duplicates, inference
from textduet.queries import sql
from textduet.sources import delimited
from textduet.sources.loader import InferenceFileLoader
from textduet.sources.tables import read_table

_QUESTION_COLUMNS = ("id", "qid1", "qid2", "question1", "question2", "is_duplicate")
_SENTENCE_COLUMNS = ("index", "sentence1", "sentence2", "gold_label", "label")

# The id column and the two text columns of each pair table.
_PAIR_TABLES = {
    "question_train": ("id", "question1", "question2"),
    "question_test": ("id", "question1", "question2"),
    "inference_train": ("pair_index", "sentence1", "sentence2"),
    "inference_test": ("pair_index", "sentence1", "sentence2"),
    "entail_train": ("pair_index", "sentence1", "sentence2"),
    "entail_test": ("pair_index", "sentence1", "sentence2"),
}

_LINES = """(
    SELECT *, string_split(line_text, chr(9)) AS fields, string_split(header_text, chr(9)) AS header,
        follows_header AND trim(line_text, ' ' || chr(9)) <> '' AS is_data
    FROM (
        SELECT *, first(line_text) OVER file AS header_text, line_no > first(line_no) OVER file AS follows_header
        FROM tsv_lines WINDOW file AS (PARTITION BY file_name ORDER BY line_no)))"""


def _field_sql(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _read_layout_lines(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    return read_table(spark, data_dir, "tsv_lines").filter(
        col("file_name").startswith(layout)
    )


def read_question_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source question files into string columns using each file's header."""
    return delimited.read_columns(
        _read_layout_lines(spark, data_dir, "question_"), _QUESTION_COLUMNS
    )


READ_QUESTION_FILES_SQL = f"""
SELECT file_name, line_no, {", ".join(f"{_field_sql(name)} AS {name}" for name in _QUESTION_COLUMNS)}
FROM {_LINES} WHERE is_data AND starts_with(file_name, 'question_')"""


def read_quoted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all source files with quoting enabled, so quotes are stripped and quoted fields may contain tabs.

    Every known column is returned as a string, or null if it is missing from a file's layout.
    """
    lines = read_table(spark, data_dir, "tsv_lines")
    return delimited.read_columns(
        lines, [*_QUESTION_COLUMNS, *_SENTENCE_COLUMNS], quoted=True
    )


def infer_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source file from all of its values."""
    return delimited.infer_types(read_table(spark, data_dir, "tsv_lines"))


INFER_FILE_TYPES_SQL = f"""
SELECT file_name, column_no::INT AS column_no, column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(cell AS INT)) FILTER (is_whole) THEN 'int'
        WHEN count(try_cast(cell AS BIGINT)) FILTER (is_whole) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(cell, '{sql.DECIMAL_PATTERN}')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(cell) AS n_values, count(*) FILTER (is_data) - count(cell) AS n_nulls
FROM (
    SELECT *, header[column_no] AS column_name, CASE WHEN is_data THEN nullif(fields[column_no], '') END AS cell,
        regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole
    FROM (SELECT *, unnest(generate_series(1, len(header))) AS column_no FROM {_LINES}))
GROUP BY file_name, column_no, column_name"""


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source file for missing required columns and malformed lines."""
    return delimited.validate(read_table(spark, data_dir, "tsv_lines"))


VALIDATE_FILES_SQL = f"""
SELECT file_name,
    list_sort(list_filter(needed, lambda name: NOT list_contains(header, name))) AS missing_columns,
    count(*) FILTER (follows_header) AS n_lines,
    count(*) FILTER (follows_header AND NOT is_data) AS n_blank,
    count(*) FILTER (is_data AND line_text = header_text) AS n_header_copies,
    count(*) FILTER (is_data AND len(fields) < len(header)) AS n_short,
    count(*) FILTER (is_data AND len(fields) > len(header)) AS n_long,
    count(*) FILTER (is_data AND len(fields) = len(header) AND line_text <> header_text) AS n_sound
FROM (
    SELECT *, list_append(
        CASE WHEN starts_with(file_name, 'question_') THEN ['question1', 'question2']
            ELSE ['sentence1', 'sentence2'] END,
        CASE split_part(file_name, '/', 1)
            WHEN 'question_train' THEN 'is_duplicate' WHEN 'question_test' THEN 'id'
            WHEN 'inference_train' THEN 'gold_label' WHEN 'inference_test' THEN 'index'
            WHEN 'entail_train' THEN 'label' END) AS needed
    FROM {_LINES})
GROUP BY file_name, header, needed"""


def load_inference_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three-class training files into a new table and return each line's load status."""
    loader = InferenceFileLoader(spark, make_scratch_path(spark, "inference-load"))
    loader.load(_read_layout_lines(spark, data_dir, "inference_train/"))
    return loader.outcomes()


LOAD_INFERENCE_FILES_SQL = f"""
SELECT file_name, line_no,
    CASE
        WHEN NOT list_has_all(header, ['index', 'sentence1', 'sentence2', 'gold_label']) THEN 'bad_header'
        WHEN len(fields) <> len(header) THEN 'bad_shape'
        WHEN regexp_full_match(number, '[+-]?[0-9]+') AND try_cast(number AS BIGINT) IS NOT NULL THEN 'loaded'
        ELSE 'bad_index' END AS status,
    CASE status WHEN 'loaded' THEN try_cast(number AS BIGINT) END AS pair_index,
    CASE status WHEN 'loaded' THEN {_field_sql("sentence1")} END AS sentence1,
    CASE status WHEN 'loaded' THEN {_field_sql("sentence2")} END AS sentence2,
    CASE status WHEN 'loaded' THEN {_field_sql("gold_label")} END AS gold_label
FROM (SELECT *, {_field_sql("index")} AS number FROM {_LINES})
WHERE is_data AND starts_with(file_name, 'inference_train/')"""


def input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct ids and missing texts in each of the six pair tables."""
    counts = [
        profile_pairs(read_table(spark, data_dir, name), *columns).select(
            lit(name).alias("table_name"), "*"
        )
        for name, columns in _PAIR_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, counts)


INPUT_COUNTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) AS n_rows, count(DISTINCT {id_column}) AS n_ids,
    count(*) FILTER (coalesce({text1_column}, '') = '') AS n_missing1,
    count(*) FILTER (coalesce({text2_column}, '') = '') AS n_missing2,
    count(*) FILTER (concat({text1_column}, {text2_column}) = '') AS n_missing_both
FROM {name}""" for name, (id_column, text1_column, text2_column) in _PAIR_TABLES.items()
)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training table's class distribution, counting defaulted labels and mapping invalid ones to -1."""
    is_duplicate = col("is_duplicate")
    gold_label = col("gold_label")
    encodings = [
        ("question_train", duplicate_label(is_duplicate), 2, is_duplicate.isNull()),
        (
            "inference_train",
            inference_label(gold_label),
            3,
            is_unknown_label(gold_label),
        ),
        ("entail_train", col("label"), 2, lit(False)),
    ]
    labels = [
        read_table(spark, data_dir, name).select(
            lit(name).alias("table_name"),
            when(is_valid_class(label, n_classes), label)
            .otherwise(-1)
            .cast("int")
            .alias("label"),
            is_defaulted.alias("is_defaulted"),
        )
        for name, label, n_classes, is_defaulted in encodings
    ]
    return compute_label_distribution(
        reduce(DataFrame.unionByName, labels), "table_name"
    )


LABEL_BALANCE_SQL = f"""
SELECT table_name, label::INT AS label, count(*) AS n_rows, count(*) FILTER (is_defaulted) AS n_defaulted,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM (
    SELECT 'question_train' AS table_name, is_duplicate IS NULL AS is_defaulted,
        CASE {sql.DUPLICATE_LABEL} WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE -1 END AS label
    FROM question_train
    UNION ALL
    SELECT 'inference_train', coalesce(gold_label, '') NOT IN {CLASS_NAMES}, {sql.INFERENCE_LABEL}
    FROM inference_train
    UNION ALL
    SELECT 'entail_train', false, CASE WHEN label IN (0, 1) THEN label ELSE -1 END FROM entail_train)
GROUP BY table_name, label"""


def sample_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-to-end jobs' training samples: 25% of three-class pairs and 30% of question pairs."""
    inference_sample = inference.training_sample(
        read_table(spark, data_dir, "inference_train")
    ).select(
        lit("inference_train"), "pair_index", "sentence1", "sentence2", "gold_label"
    )
    question_sample = duplicates.training_sample(
        read_table(spark, data_dir, "question_train")
    ).select(lit("question_train"), "id", "question1", "question2", "is_duplicate")
    return inference_sample.union(question_sample.distinct()).toDF(
        "table_name", "pair_id", "text1", "text2", "raw_label"
    )
