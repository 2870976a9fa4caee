"""Schemas and reader for the standard corpus tables: ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textduet.cluster import repartition_small_scan
from textduet.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, repartitioning small scans so per-row work uses all cores."""
    return repartition_small_scan(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )
