"""Corpus operators exposed as named ``(spark, data_dir)`` queries, with their production settings."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sqrt,
    when,
)

from textduet.cluster import make_scratch_path
from textduet.llm import (
    katz,
    language,
    mixing,
    neighbours,
    packing,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from textduet.llm.documents import assign_fold, text_bytes
from textduet.llm.tables import read_corpus_table
from textduet.operators.joins import join_lookup

N_SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"
MIX_TOKEN_FRACTION = 0.5
MAX_GROUP_FRACTION = 0.9
LOW_QUALITY = "low quality"
LOW_QUALITY_FACTOR = 0.25


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with Katz trigram and add-one unigram models, trained on six of seven folds."""
    held_out = assign_fold(7) == 2
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = katz.fit_and_score(docs, ~held_out, make_scratch_path(spark, "katz"))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and checksum."""
    return compute_piece_checksums(
        pack_with_default_tokenizer(read_corpus_table(spark, data_dir, "documents"))
    )


def pack_with_default_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> packing.PackingResult:
    """Pack documents with the default tokenizer. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return packing.pack_documents(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def compute_piece_checksums(packed: packing.PackingResult) -> DataFrame:
    """Return each piece's position and the CRC-32 of its token ids, which avoids shuffling the ids themselves."""
    checksums = packed.pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return checksums.join(packed.layout, "piece_id").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 400-byte substring and return each document's removal stats and cleaned text.

    The counts and the digest are byte-exact, whereas the cleaned ``text`` contains only complete characters.
    """
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc.doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        repeats.deduplicated_text().alias("text"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of copies in the balanced mix."""
    return sample_balanced_mix(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    )


def sample_balanced_mix(docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample half of the tokens without replacement, with square-root weighting of sources and domains.

    Domains are learned from the labelled documents: one per language for high-quality text, plus a
    low-quality domain whose weight is scaled by 0.25. Each group's target is capped at 90% of its tokens.
    """
    domain = when(col("quality") == 1, col("lang")).when(
        col("quality") == 0, LOW_QUALITY
    )
    labelled = read_labelled_documents(docs.sparkSession, data_dir).withColumn(
        "domain", domain
    )
    memberships = mixing.predict_memberships(
        docs, mixing.fit_domain_classifier(labelled)
    )
    available = memberships.available()
    target = mixing.TokenMix(
        _compute_balanced_targets(available.domains, {LOW_QUALITY: LOW_QUALITY_FACTOR}),
        _compute_source_targets(available),
    )
    rates = mixing.fit_sampling_rates(memberships, target, max_rate=1.0)
    return rates.withColumn("domains", lit(memberships.domains))


def _compute_balanced_targets(
    token_counts: Mapping[str, float], weight_factors: Mapping[str, float]
) -> dict[str, float]:
    weights = {
        name: weight_factors.get(name, 1.0) * count**0.5
        for name, count in token_counts.items()
    }
    limits = {name: MAX_GROUP_FRACTION * count for name, count in token_counts.items()}
    return mixing.allocate_budget(
        MIX_TOKEN_FRACTION * sum(token_counts.values()), weights, limits
    )


def _compute_source_targets(available: mixing.TokenMix) -> DataFrame:
    tokens = col("tokens")
    budget = MIX_TOKEN_FRACTION * sum(available.domains.values())
    shares = mixing.allocate_budget_df(
        budget, available.sources, sqrt(tokens), MAX_GROUP_FRACTION * tokens
    )
    return shares.select("source", col("share").alias("tokens"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 40 shards of nearly equal byte size; ``slot`` is the position within the shard."""
    docs = read_corpus_table(spark, data_dir, "documents")
    slot_map = sharding.SlotMapStore(
        spark, make_scratch_path(spark, "slot-map")
    ).rebalance(docs, N_SHARDS)
    return sharding.assign_shards(
        docs.withColumn("text_crc32", crc32(text_bytes())), slot_map
    ).select(
        "doc.doc_id",
        "size",
        "doc.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four of five folds; low margins are marked ``rejected``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    return language.identify_languages(
        docs, language.fit_dictionaries(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        (col("lang") == language.UNDETERMINED).alias("rejected"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours, by inner product, of each one whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0)
    ).neighbours


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labelled documents in four of five folds."""
    held_out = assign_fold(5) == 0
    model = toxicity.fit_toxicity(
        read_labelled_documents(spark, data_dir).filter(~held_out)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(col("text")).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def read_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled documents, joined with their ``quality`` and ``toxic`` labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return join_lookup(docs, labels, ["doc_id"])
