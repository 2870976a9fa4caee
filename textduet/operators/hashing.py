"""Fixed-width term counts using feature hashing. Hash buckets (slots) match MLlib's ``HashingTF``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    inline,
    min_by,
    struct,
    when,
)

from textduet.functions.numeric import idf
from textduet.functions.vectors import stored_positions, stored_values
from textduet.operators.joins import join_lookup


def hash_terms(
    df: DataFrame,
    input_col: str,
    n_buckets: int,
    indices_col: str = "slots",
    counts_col: str = "counts",
) -> DataFrame:
    """Hash the terms in ``input_col`` and add their ascending bucket indices and per-bucket counts."""
    vector = col("_hashed")
    return (
        HashingTF(inputCol=input_col, outputCol="_hashed", numFeatures=n_buckets)
        .transform(df)
        .withColumns(
            {
                indices_col: stored_positions(vector),
                counts_col: stored_values(vector).cast("array<int>"),
            }
        )
        .drop("_hashed")
    )


def compute_hashed_tfidf(
    documents: DataFrame,
    by: Sequence[str],
    n_buckets: int,
    n_documents: int,
    min_doc_freq: int,
) -> DataFrame:
    """Return one row per document and non-empty ``slot``, with its count ``tf`` and TF-IDF ``weight``.

    A bucket used by fewer than ``min_doc_freq`` of the group's ``n_documents`` gets a weight of 0.
    """
    keep_cols = [name for name in documents.columns if name != "terms"]
    entries = hash_terms(documents, "terms", n_buckets, "slot", "tf").select(
        *keep_cols, inline(arrays_zip("slot", "tf"))
    )
    doc_freq = count("*")
    idf_lookup = entries.groupBy(*by, "slot").agg(
        when(doc_freq >= min_doc_freq, idf(n_documents, doc_freq))
        .otherwise(0.0)
        .alias("idf")
    )
    weight = col("tf") * col("idf")
    return join_lookup(entries, idf_lookup, [*by, "slot"]).select(
        *keep_cols, "slot", "tf", weight.alias("weight")
    )


def profile_hash_buckets(
    documents: DataFrame, by: Sequence[str], n_buckets: int
) -> DataFrame:
    """Profile hash collisions: the distinct word count and most frequent word of each non-empty bucket.

    Words are counted first, so each distinct word is hashed once.
    """
    word_counts = (
        documents.select(*by, explode("terms").alias("word"))
        .groupBy(*by, "word")
        .count()
    )
    hashed = hash_terms(
        word_counts.withColumn("terms", array("word")), "terms", n_buckets
    )
    return hashed.groupBy(*by, col("slots")[0].alias("slot")).agg(
        count("*").alias("n_words"),
        F.sum("count").alias("n_occurrences"),
        min_by("word", struct(-col("count"), "word")).alias("top_word"),
        (F.max("count") / F.sum("count")).alias("top_share"),
    )
