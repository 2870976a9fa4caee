"""Streaming jobs for text pairs.

Each job processes new rows in ``arrivals``, stores its output table and checkpoint under ``root``, and
returns the table. Rerun it with the same ``root`` to resume, including after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from textduet.cluster import repartition_small_scan
from textduet.models.classifiers import predict
from textduet.models.store import load_model
from textduet.operators.pairs import (
    QUESTION_SCALARS,
    unpivot_sides,
    prepare_inference,
    prepare_questions,
)
from textduet.operators.vocabulary import (
    MIN_DOC_FREQ,
    compute_term_statistics,
    with_idf,
)
from textduet.sources.merged_table import MergedTable
from textduet.streaming.arrivals import (
    run_available_now,
    run_foreach_batch,
    deduplicate_stream,
)

_FEATURES_SCHEMA = (
    "id bigint, q1_length int, q2_length int, length_diff int, token_overlap int"
)
_TERM_COUNTS_SCHEMA = "side int, term string, n_occurrences bigint, n_rows bigint"


def append_pair_features(arrivals: DataFrame, root: str) -> DataFrame:
    """Append the length and overlap features of question pairs, deduplicating redelivered pairs."""
    features = deduplicate_stream(
        prepare_questions(arrivals).select("id", *QUESTION_SCALARS)
    )
    table = MergedTable(
        arrivals.sparkSession, f"{root}/table", _FEATURES_SCHEMA, combine=lambda df: df
    )
    run_foreach_batch(features, table.merge, f"{root}/progress")
    return table.read()


def append_duplicate_predictions(
    arrivals: DataFrame, model_dir: str, root: str
) -> DataFrame:
    """Score question pairs with the model saved in ``model_dir`` and append the predictions."""
    spark = arrivals.sparkSession
    output_path = f"{root}/table"
    predictions = predict(load_model(spark, model_dir), arrivals, ["id"])
    run_available_now(
        predictions.writeStream.format("parquet").option("path", output_path),
        spark,
        f"{root}/progress",
    )
    return spark.read.schema(predictions.schema).parquet(output_path)


def update_document_frequencies(arrivals: DataFrame, root: str) -> DataFrame:
    """Update the per-side term counts of three-class pairs and return them with their ``idf``.

    Terms below ``MIN_DOC_FREQ`` are stored but not returned, since they may reach it in a later batch.
    The IDF depends on the total pair count, so it is computed at read time.
    """

    def sum_term_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("side", "term").agg(
            *[F.sum(name).alias(name) for name in ("n_occurrences", "n_rows")]
        )

    table = MergedTable(
        arrivals.sparkSession, f"{root}/table", _TERM_COUNTS_SCHEMA, sum_term_counts
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        term_stats = compute_term_statistics(
            unpivot_sides(
                prepare_inference(repartition_small_scan(batch_df)), terms="words"
            ),
            ["side"],
        )
        # Store the pair count in a row with a null term so it is committed atomically with the term counts.
        pair_count_df = batch_df.agg(count("*").alias("n_rows"))
        table.merge(
            term_stats.unionByName(pair_count_df, allowMissingColumns=True), batch_id
        )

    run_foreach_batch(
        arrivals.select("sentence1", "sentence2"), merge_batch, f"{root}/progress"
    )
    counts = table.read()
    is_term = col("term").isNotNull()
    total_pairs = counts.filter(~is_term).agg(F.sum("n_rows")).scalar()
    return with_idf(
        counts.filter(is_term & (col("n_rows") >= MIN_DOC_FREQ)), total_pairs
    )
