"""Shared helpers for corpus operators: text encoding, size-limited batches and per-document joins."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    isnull,
    lit,
    struct,
    xxhash64,
)

from textduet.operators.joins import join_lookup


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def assign_fold(n_folds: int) -> Column:
    """Assign documents to folds by the CRC-32 of ``doc_id``, so other systems can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_folds


def split_batch_by_bytes(
    batch: pa.RecordBatch, max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries, so that each slice exceeds ``max_bytes`` of text by at most one row."""
    sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
    for start, stop in find_runs((np.cumsum(sizes) - sizes) // max_bytes):
        yield batch.slice(start, stop - start)


def find_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the ``(start, stop)`` indices of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(pairwise([0, *boundaries.tolist(), len(values)])) if len(values) else []


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join one result row per ``doc_id`` to the documents, nesting their original columns in the ``doc`` struct."""
    return join_lookup(
        docs.select(struct("*").alias("doc"), "doc_id"), results, ["doc_id"], how
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate like ``distinct``, but shuffle full rows only when their hash occurs more than once."""
    hashed_df = df.withColumn("_hash", xxhash64(*df.columns))
    duplicate_hashes = (
        hashed_df.groupBy("_hash")
        .agg((count("*") > 1).alias("_shared"))
        .filter("_shared")
    )
    flagged_df = join_lookup(hashed_df, duplicate_hashes, ["_hash"], "left")
    unique_df = flagged_df.filter(isnull("_shared")).select(*df.columns)
    return unique_df.union(flagged_df.filter("_shared").select(*df.columns).distinct())
