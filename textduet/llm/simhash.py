"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

A fingerprint is split into segments, each the key of its own hash table. Two fingerprints within the
maximum distance are very close in at least one segment, so it is enough to enumerate a small Hamming
ball around each segment, look up the candidates, and verify the full distance (Norouzi, Punjani
and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).

Only distinct fingerprints are searched, so exact duplicates add no search cost. Hot buckets fall back
to Hamming balls around full fingerprints, which finds the same groups with linear work.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    shiftrightunsigned,
    to_json,
    when,
    xxhash64,
)

from textduet.cluster import ScratchSpace, stage_as_parquet
from textduet.llm.documents import text_bytes, join_document_results, split_words
from textduet.operators.components import find_connected_components
from textduet.operators.joins import join_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
N_SEGMENTS = 2
HOT_BUCKET_THRESHOLD = 64
HASH_SEED = 42

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Repeated shingles count each time. A text shorter than a shingle forms one shingle; one with no words gives 0.
    """
    words = split_words(text)
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while chunk := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and matches are grouped
    transitively. Texts without words share the fingerprint 0. Duplicate rows are preserved. Rows with a
    null id are matched like any other; ``component_id`` is null only if every id in the component is null.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = stage_as_parquet(
        docs.select("doc_id", compute_fingerprints(text_bytes()).alias("fingerprint")),
        "fingerprints",
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = N_SEGMENTS,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    ``n_segments`` and ``hot_bucket_threshold`` only affect performance.
    """
    if n_segments not in (2, 4, 8):
        raise ValueError("n_segments must be 2, 4 or 8")
    with ScratchSpace(fingerprints.sparkSession) as scratch:
        distinct = scratch.table(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
            "distinct",
        )
        edges = _find_edges(
            distinct.select("fingerprint"),
            max_distance,
            n_segments,
            hot_bucket_threshold,
            scratch,
        )
        groups = find_connected_components(
            distinct.select(col("fingerprint").alias("node")), edges
        )
        members = scratch.table(
            distinct.join(
                groups.withColumnRenamed("node", "fingerprint"), "fingerprint"
            ),
            "groups",
        )
        min_doc_ids = (
            members.filter("group_size > 1")
            .groupBy("group_id")
            .agg(F.min("first_id").alias("group_first"))
        )
        components = join_lookup(members, min_doc_ids, ["group_id"], "left").select(
            "fingerprint", coalesce("group_first", "first_id").alias("component_id")
        )
        return join_lookup(fingerprints, components, ["fingerprint"]).select(
            "doc_id", "fingerprint", "component_id"
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Documents are identified by id: rows sharing a kept id are deduplicated, and rows with a null id are dropped.
    """
    canonical_ids = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_rows"),
            bool_or(col("doc_id") == col("component_id")).alias("is_first"),
        )
    )
    canonical_ids = stage_as_parquet(canonical_ids.filter("is_first"), "kept")
    deduplicated = join_document_results(
        docs, canonical_ids.filter("n_rows = 1")
    ).select("doc")
    if not (duplicate_ids := canonical_ids.filter("n_rows > 1")).isEmpty():
        canonical_row = min_by("doc", xxhash64(to_json("doc"))).alias("doc")
        deduplicated = deduplicated.unionByName(
            join_document_results(docs, duplicate_ids)
            .groupBy("doc_id")
            .agg(canonical_row)
            .select("doc")
        )
    return deduplicated.select("doc.*")


def _hamming_ball_masks(n_bits: int, radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` of the lowest ``n_bits`` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(n_bits), size)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _explode_probe_keys(
    fingerprints: DataFrame, centre: Column, masks: np.ndarray
) -> DataFrame:
    """Explode each fingerprint into one row per mask, with ``key`` set to ``centre`` XOR the mask."""
    exploded = fingerprints.select("fingerprint", explode(lit(masks)).alias("mask"))
    return exploded.select(
        "fingerprint",
        centre.bitwiseXOR(col("mask")).alias("key"),
        centre.alias("centre"),
    )


def _find_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int,
    hot_bucket_threshold: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return enough near-duplicate edges ``(a, b)`` to connect every pair of fingerprints within ``max_distance``."""
    width = _FINGERPRINT_BITS // n_segments
    index = probes = None
    for segment in range(min(n_segments, max_distance + 1)):
        bits = shiftrightunsigned("fingerprint", segment * width).bitwiseAND(
            2**width - 1
        )
        key = bits + (segment << width)
        # If every segment differed by more than its radius, the total would exceed max_distance.
        radius = (max_distance - segment) // n_segments
        entries = fingerprints.select(
            col("fingerprint").alias("match"), key.alias("key")
        )
        segment_probes = _explode_probe_keys(
            fingerprints, key, _hamming_ball_masks(width, radius)
        )
        index, probes = (
            (entries, segment_probes)
            if index is None
            else (index.union(entries), probes.union(segment_probes))
        )
    # Hamming distance is symmetric, so only probe from the side with the larger key.
    probes = probes.filter("key <= centre").drop("centre")

    # A hot bucket collapses to one row with an empty list, which routes its probes to the midpoint search.
    hot_buckets = (
        index.groupBy("key")
        .agg(count("*").alias("size"))
        .filter(col("size") > hot_bucket_threshold)
    )
    buckets = (
        join_lookup(index, hot_buckets, ["key"], "left")
        .groupBy("key")
        .agg(collect_list(when(col("size").isNull(), col("match"))).alias("bucket"))
    )
    neighbours = F.filter(
        "bucket",
        lambda candidate: bit_count(candidate.bitwiseXOR(col("fingerprint"))).between(
            1, max_distance
        ),
    )
    matches = scratch.table(
        join_lookup(probes, buckets, ["key"])
        .select(
            "fingerprint",
            neighbours.alias("near"),
            (F.size("bucket") == 0).alias("met_crowd"),
        )
        .filter(col("met_crowd") | (F.size("near") > 0)),
        "matches",
    )
    verified_edges = matches.select(
        col("fingerprint").alias("a"), explode("near").alias("b")
    )
    return verified_edges.union(
        _find_edges_by_midpoints(
            matches.filter("met_crowd").select("fingerprint").distinct(), max_distance
        )
    )


def _find_edges_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints whose Hamming balls of half ``max_distance`` overlap, without enumerating all pairs.

    All fingerprints whose inner ball contains a given point are within ``max_distance`` of each other,
    so the smallest serves as their representative.
    """
    fingerprint = col("fingerprint")
    inner_radius = max_distance // 2
    representatives = (
        _explode_probe_keys(
            fingerprints,
            fingerprint,
            _hamming_ball_masks(_FINGERPRINT_BITS, inner_radius),
        )
        .groupBy("key")
        .agg(F.min(fingerprint).alias("b"))
    )
    probes = _explode_probe_keys(
        fingerprints,
        fingerprint,
        _hamming_ball_masks(_FINGERPRINT_BITS, max_distance - inner_radius),
    )
    return (
        probes.join(representatives, "key")
        .filter(fingerprint != col("b"))
        .select(fingerprint.alias("a"), "b")
    )
