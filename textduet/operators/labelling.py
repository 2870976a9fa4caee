"""Label encoding for the three tasks, and data quality checks on inputs before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from textduet.cluster import checkpoint, repartition_small_scan
from textduet.functions.labels import duplicate_label, inference_label, is_valid_class
from textduet.functions.text import is_missing


def encode_inference_labels(pairs: DataFrame) -> DataFrame:
    """Encode ``gold_label`` as ``label``. Every row is assigned a label."""
    return pairs.withColumn("label", inference_label(col("gold_label")))


def encode_question_labels(pairs: DataFrame) -> DataFrame:
    """Encode ``is_duplicate`` as ``label`` and keep the rows where it is 0 or 1."""
    return pairs.withColumn("label", duplicate_label(col("is_duplicate"))).filter(
        is_valid_class(col("label"))
    )


def encode_entail_labels(pairs: DataFrame) -> DataFrame:
    """Cast ``label`` to double and keep the rows where it is 0 or 1."""
    return pairs.withColumn("label", col("label").try_cast("double")).filter(
        is_valid_class(col("label"))
    )


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Drop duplicate rows, checkpoint, and repartition if needed so expensive per-row work uses all cores."""
    return repartition_small_scan(checkpoint(pairs.distinct()))


def compute_label_distribution(df: DataFrame, by: str) -> DataFrame:
    """Return the row count, ``share`` of the group and ``is_defaulted`` count per group and ``label``."""
    counts = df.groupBy(by, "label").agg(
        count("*").alias("n_rows"), count_if("is_defaulted").alias("n_defaulted")
    )
    return counts.withColumn(
        "share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy(by))
    )


def profile_pairs(
    pairs: DataFrame, key: str, text1_col: str, text2_col: str
) -> DataFrame:
    """Count rows, distinct ids and missing texts in one pass. Returns zeros for empty input."""
    is_missing1 = is_missing(col(text1_col))
    is_missing2 = is_missing(col(text2_col))
    return pairs.agg(
        count("*").alias("n_rows"),
        count_distinct(key).alias("n_ids"),
        count_if(is_missing1).alias("n_missing1"),
        count_if(is_missing2).alias("n_missing2"),
        count_if(is_missing1 & is_missing2).alias("n_missing_both"),
    )
