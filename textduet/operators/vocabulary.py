"""Term statistics, vocabularies and TF-IDF.

``documents`` has an array column ``terms``. ``by`` names the grouping columns, such as ``side``.
Each group has an independent vocabulary, so several can be fitted in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    inline,
    least,
    lit,
    map_from_entries,
    map_zip_with,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sqrt,
    try_divide,
    when,
)

from textduet.cluster import checkpoint
from textduet.functions.arrays import term_counts
from textduet.functions.numeric import idf, safe_divide
from textduet.functions.vectors import stored_positions, stored_values
from textduet.operators.joins import join_lookup
from textduet.operators.ordering import with_running_totals

MIN_DOC_FREQ = 2
MAX_VOCAB_SIZE = 2**18

# Up to this rank, Spark pushes the window limit down to each partition before the shuffle.
_RANK_PUSHDOWN_LIMIT = 1000
_N_SKETCHES = 64


def compute_term_statistics(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each ``term``'s total count (``n_occurrences``) and document frequency (``n_rows``).

    Each row's terms are concatenated with its distinct terms. That makes both statistics plain counts,
    so even the most frequent term is partially aggregated before the single shuffle.
    """
    exploded_terms = posexplode(concat("terms", array_distinct("terms"))).alias(
        "at", "term"
    )
    is_occurrence = col("at") < col("n_terms")
    return (
        documents.withColumn("n_terms", size("terms"))
        .select(*by, "n_terms", exploded_terms)
        .groupBy(*by, "term")
        .agg(
            count_if(is_occurrence).alias("n_occurrences"),
            count_if(~is_occurrence).alias("n_rows"),
        )
    )


def select_top_terms(
    statistics: DataFrame, by: Sequence[str], max_terms: int
) -> DataFrame:
    """Keep the ``max_terms`` most frequent terms, breaking ties by term, and add a 0-based ``term_index``."""
    order_by = [desc("n_occurrences"), asc("term")]
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    if max_terms <= _RANK_PUSHDOWN_LIMIT:
        ranked = statistics.withColumn("place", rank).filter(col("place") <= max_terms)
    else:
        statistics = checkpoint(statistics)
        if statistics.count() <= max_terms:
            ranked = statistics.withColumn("place", rank)
        else:
            ranked = with_running_totals(statistics, by, order_by, []).filter(
                col("place") <= max_terms
            )
    return ranked.select(
        *statistics.columns, (col("place") - 1).cast("int").alias("term_index")
    )


def fit_vocabulary(
    documents: DataFrame, by: Sequence[str], max_terms: int = MAX_VOCAB_SIZE
) -> DataFrame:
    """Fit a vocabulary of the most frequent terms that appear in at least two documents.

    This matches ``CountVectorizer``, except that ties at the cut-off are broken by code-point
    order instead of depending on the partitioning.
    """
    return select_top_terms(
        compute_term_statistics(documents, by).filter(col("n_rows") >= MIN_DOC_FREQ),
        by,
        max_terms,
    )


def with_idf(statistics: DataFrame, n_documents: Column | int) -> DataFrame:
    """Add each term's inverse document frequency as ``idf``."""
    return statistics.withColumn("idf", idf(n_documents, col("n_rows")))


def count_known_terms(
    df: DataFrame,
    input_col: str,
    vocabulary: Sequence[str],
    indices_col: str,
    counts_col: str,
) -> DataFrame:
    """Vectorize ``input_col`` with a small vocabulary, adding ascending term indices and their counts."""
    if not vocabulary:
        empty_array = array().cast("array<int>")
        return df.withColumns({indices_col: empty_array, counts_col: empty_array})
    vector = col("_counts")
    return (
        CountVectorizerModel.from_vocabulary(list(vocabulary), input_col, "_counts")
        .transform(df)
        .withColumns(
            {
                indices_col: stored_positions(vector),
                counts_col: stored_values(vector).cast("array<int>"),
            }
        )
        .drop("_counts")
    )


def compute_tfidf_weights(
    documents: DataFrame, vocabulary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return one row per document and in-vocabulary ``term``, with its count ``tf`` and TF-IDF ``weight``."""
    keep_cols = [name for name in documents.columns if name != "terms"]
    term_freqs = documents.select(*keep_cols, inline(term_counts(col("terms"))))
    known_terms = join_lookup(
        term_freqs, vocabulary.select(*by, "term", "idf"), [*by, "term"]
    )
    return known_terms.select(
        *keep_cols, "term", "tf", (col("tf") * col("idf")).alias("weight")
    )


def compute_tfidf_cosine(
    pairs: DataFrame, key: str, left: Column, right: Column, vocabulary: DataFrame
) -> DataFrame:
    """Compute the ``cosine`` similarity of each pair's TF-IDF vectors. ``key`` must be unique per pair.

    The term counts of both sides are aligned within the row, so only the IDF weights need a join.
    The vocabulary may be of any size.
    """
    aligned_counts = map_zip_with(
        map_from_entries(term_counts(left)),
        map_from_entries(term_counts(right)),
        lambda _, left_tf, right_tf: array(left_tf, right_tf),
    )
    terms = pairs.select(key, explode_outer(aligned_counts).alias("term", "tf"))
    a, b = (col("tf")[side] * col("idf") for side in (0, 1))
    cosine = least(
        safe_divide(F.sum(a * b), sqrt(F.sum(a * a) * F.sum(b * b))), lit(1.0)
    )
    weighted = join_lookup(terms, vocabulary.select("term", "idf"), ["term"], "left")
    return weighted.groupBy(key).agg(cosine.alias("cosine"))


def compute_vocabulary_coverage(
    documents: DataFrame, key: str, vocabulary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute token coverage, counting out-of-vocabulary tokens and terms, and documents with no known term."""
    entries = documents.select(key, *by, posexplode_outer(term_counts(col("terms"))))
    terms = entries.select(
        key, *by, (coalesce("pos", lit(0)) == 0).alias("opens_row"), "col.*"
    )
    known_terms = vocabulary.select(*by, "term", lit(True).alias("is_known"))
    is_unknown = col("is_known").isNull()
    return (
        join_lookup(terms, known_terms, [*by, "term"], "left")
        .groupBy(*by)
        .agg(
            coalesce(F.sum("tf"), lit(0)).alias("n_tokens"),
            coalesce(F.sum(when(is_unknown, col("tf"))), lit(0)).alias("n_unknown"),
            count_distinct(when(is_unknown, col("term"))).alias("n_unknown_terms"),
            (count_if("opens_row") - count_distinct(when(~is_unknown, col(key)))).alias(
                "n_rows_uncovered"
            ),
        )
        .withColumn("coverage", 1 - try_divide("n_unknown", "n_tokens"))
    )


def estimate_vocabulary_size(documents: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count total ``n_occurrences`` and estimate the distinct term count, shuffling only small sketches.

    Terms are hash-partitioned across HyperLogLog sketches whose estimates are summed. That parallelizes
    the merge and averages the error down to about 1%. The estimate depends only on the set of terms.
    """
    return (
        documents.select(*by, explode("terms").alias("term"))
        .groupBy(*by, pmod(F.hash("term"), lit(_N_SKETCHES)))
        .agg(
            count("*").alias("n_occurrences"),
            approx_count_distinct("term").alias("distinct_estimate"),
        )
        .groupBy(*by)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_occurrences", "distinct_estimate")
            ]
        )
    )
