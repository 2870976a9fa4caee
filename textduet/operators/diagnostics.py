"""Training data diagnostics: feature drift and label leakage through individual words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    try_divide,
)

from textduet.functions.numeric import safe_divide
from textduet.functions.vectors import stored_entries
from textduet.operators.vocabulary import MIN_DOC_FREQ


def compute_feature_drift(
    vectors: DataFrame, n_features: int, n_train: int, n_test: int
) -> DataFrame:
    """Compare the distribution of each element of ``features`` between ``dataset`` 'train' and 'test'.

    Returns both means and ``max_gap``, the Kolmogorov-Smirnov distance; null where a dataset is empty.
    Values must be counts, which have low cardinality. Comparing the fraction of rows at or above
    each distinct value avoids processing the zero entries.
    """
    sizes = {"train": n_train, "test": n_test}
    value = col("value")
    descending_window = Window.partitionBy("feature_index").orderBy(desc("value"))
    train_fraction, test_fraction = (
        try_divide(F.sum(name).over(descending_window), lit(size))
        for name, size in sizes.items()
    )
    zero_entries = vectors.sparkSession.range(n_features).select(
        col("id").cast("int").alias("feature_index"), lit(0.0).alias("value")
    )
    return (
        vectors.select(
            "dataset",
            inline(stored_entries(col("features"))).alias("feature_index", "value"),
        )
        .filter(value > 0)
        .unionByName(zero_entries, allowMissingColumns=True)
        .groupBy("feature_index", value)
        .agg(*[count_if(col("dataset") == name).alias(name) for name in sizes])
        .withColumn("gap", F.abs(train_fraction - test_fraction))
        .groupBy("feature_index")
        .agg(
            *[
                try_divide(F.sum(value * col(name)), lit(size)).alias(f"{name}_mean")
                for name, size in sizes.items()
            ],
            F.max("gap").alias("max_gap"),
        )
    )


def compute_word_label_association(
    documents: DataFrame, by: Sequence[str], label_totals: Sequence[int]
) -> DataFrame:
    """Compute the chi-square statistic against ``label`` for each ``word`` found in at least two rows.

    ``label_totals`` holds the row counts, indexed by label. ``counts`` is the word's document frequency per
    label, and ``cue_label`` is the label with the highest relative frequency (the lowest label on ties).
    """
    doc_freq_by_label = array(
        *[count_if(col("label") == label) for label in range(len(label_totals))]
    )
    counts = [col("counts")[label] for label in range(len(label_totals))]
    doc_freq = sum(counts)
    n_rows = max(sum(label_totals), 1)
    chi_square = sum(
        safe_divide(
            (observed - marginal * (total / n_rows)) ** 2, marginal * (total / n_rows)
        )
        for count, total in zip(counts, label_totals)
        for observed, marginal in (
            (count, doc_freq),
            (total - count, n_rows - doc_freq),
        )
    )
    rates = array(
        *[try_divide(count, lit(total)) for count, total in zip(counts, label_totals)]
    )
    return (
        documents.select(*by, "label", explode(array_distinct("terms")).alias("word"))
        .groupBy(*by, "word")
        .agg(doc_freq_by_label.alias("counts"))
        .filter(doc_freq >= MIN_DOC_FREQ)
        .withColumns(
            {
                "chi_square": chi_square,
                "cue_label": (array_position(rates, array_max(rates)) - 1).cast("int"),
            }
        )
    )
