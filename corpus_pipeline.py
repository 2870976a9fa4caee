"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard tables, and
processes the full output of the previous stage. All stages except the last preserve their input columns.
Null and empty texts are processed like any other text, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from textduet.cluster import ScratchSpace, repartition_small_scan, stage_as_parquet
from textduet.llm import mixing, queries, repeats, simhash, toxicity
from textduet.llm.tables import read_corpus_table
from textduet.session import get_session

# About 35 words, so a repeated 50-word passage is detected even if all its words are short.
MIN_REPEAT_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on all labelled documents and drop the documents it predicts to be toxic."""
    return toxicity.drop_toxic(
        repartition_small_scan(docs),
        toxicity.fit_toxicity(queries.read_labelled_documents(spark, sf_dir)),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest document id per group."""
    return simhash.drop_near_duplicates(repartition_small_scan(docs))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages, drop documents emptied by the removal, and recompute ``n_chars``."""
    return repeats.drop_repeated_passages(
        repartition_small_scan(docs), MIN_REPEAT_BYTES
    ).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target weights of sources and predicted domains."""
    return mixing.resample(
        docs, queries.sample_balanced_mix(repartition_small_scan(docs), sf_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each piece with its sequence position and token ``ids``."""
    return (
        queries.pack_with_default_tokenizer(repartition_small_scan(docs))
        .placed_pieces()
        .select(
            "doc_id",
            "start",
            "length",
            crc32("ids").alias("ids_crc32"),
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet to shared storage and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for name, stage in filter_stages:
            previous_docs, docs = docs, scratch.table(stage(spark, docs, sf_dir), name)
            scratch.release(previous_docs)
        return stage_as_parquet(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="folder of the documents and labels tables",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="new folder for the placed pieces",
    )
    args = parser.parse_args()
    run_pipeline(get_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
