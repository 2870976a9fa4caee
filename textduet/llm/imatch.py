"""I-Match document fingerprints.

The lexicon contains the terms whose inverse document frequency is within a range, which excludes common
words, typos and IDs. A signature is a hash of a document's sorted distinct lexicon terms (Chowdhury et
al., "Collection statistics for fast duplicate document detection", 2002). Changing one term changes the
signature, so a fingerprint adds signatures over random subsets of the lexicon (Kolcz, Chowdhury and
Alspector, "Improved robustness of signature-based near-replica detection via lexicon randomization",
2004). The subsets decrease in size: large ones match only near-duplicates, while small ones also
tolerate heavy edits. The fraction of matching signatures measures the similarity of two documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from textduet.cluster import ScratchSpace, get_shuffle_partitions, stage_as_parquet
from textduet.functions.numeric import SEED
from textduet.llm.documents import deduplicate_rows, find_runs, text_bytes, split_words
from textduet.llm.ngrams import merge_ngram_counts, hash_words, scatter_to_shards
from textduet.llm.parcels import Parcel, shuffle_and_apply, map_rows
from textduet.operators.joins import join_lookup

MIN_IDF = math.log(5)
MAX_IDF = math.log(20_000)
MIN_DOCUMENTS = 2
N_SUBSETS = 32
SHRINK_FACTOR = 0.8
MAX_BROADCAST_TERMS = 8_000_000

_SIGNATURE_DIGITS = 16
_BLANK_SIGNATURE = "0" * _SIGNATURE_DIGITS
_TERM_BATCH_SIZE = 4_000_000


@dataclass(frozen=True)
class Lexicon:
    """The ``n_terms`` terms within the IDF range, stored as 63-bit hashes in the ``term`` column."""

    terms: DataFrame
    n_terms: int


def fit_lexicon(
    docs: DataFrame,
    min_idf: float = MIN_IDF,
    max_idf: float = MAX_IDF,
    min_doc_freq: int = MIN_DOCUMENTS,
) -> Lexicon:
    """Build a lexicon from the deduplicated texts, keeping terms whose IDF, ``ln(N / df)``, is within range.

    Texts are split on ASCII whitespace with ASCII letters lowercased. Regardless of corpus size, a term must
    occur in ``min_doc_freq`` texts, and the lexicon size is at most exp(max_idf) times the mean terms per text.
    """
    distinct_df = deduplicate_rows(docs.select(text_bytes().alias("text")))
    n_docs = distinct_df.count()
    n_shards = 4 * get_shuffle_partitions(docs.sparkSession)

    def flush_counts(buffer: list[np.ndarray]) -> Iterator[Parcel]:
        terms, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return scatter_to_shards([terms], [counts], n_shards, 0, 0)

    def count_terms(texts: Iterator[tuple[bytes]]) -> Iterator[Parcel]:
        buffer, size = [], 0
        for (text,) in texts:
            buffer.append(_get_sorted_term_hashes(text))
            if (size := size + len(buffer[-1]) + 16) >= _TERM_BATCH_SIZE:
                yield from flush_counts(buffer)
                buffer, size = [], 0
        if buffer:
            yield from flush_counts(buffer)

    def filter_by_idf(_: int, partial_counts: Iterator[Parcel]) -> Iterator[tuple]:
        (terms,), (counts,) = merge_ngram_counts(partial_counts, 1)
        idf = np.log(n_docs / counts)
        yield (terms[(min_idf <= idf) & (idf <= max_idf) & (counts >= min_doc_freq)],)

    filtered_df = shuffle_and_apply(
        map_rows(distinct_df, count_terms), filter_by_idf, "terms array<long>"
    )
    with ScratchSpace(docs.sparkSession):
        terms = stage_as_parquet(
            filtered_df.select(explode("terms").alias("term")), "lexicon"
        )
    return Lexicon(terms, terms.count())


def fingerprint_documents(
    docs: DataFrame,
    lexicon: Lexicon,
    text_column: str = "text",
    output_column: str = "fingerprint",
    n_subsets: int = N_SUBSETS,
    shrink_factor: float = SHRINK_FACTOR,
    seed: int = SEED,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add or replace ``output_column`` with the fingerprint of each full text, as signatures joined by '-'.

    Subset k includes each lexicon term with probability ``shrink_factor ** k``. Its signature is all zeros
    if the text contains none of its terms. A text with no lexicon terms falls back to all of its own terms
    for every subset. Null or empty text has only its first signature set. A lexicon larger than
    ``max_broadcast_terms`` is joined instead of broadcast, with the same result.
    """
    multipliers = (
        2 * np.random.default_rng(seed).integers(0, 2**63, (n_subsets, 1), np.uint64)
        + 1
    )
    thresholds = np.array(
        [[int(2**64 * shrink_factor**subset) - 1] for subset in range(n_subsets)],
        np.uint64,
    )

    def compute_fingerprint(terms: np.ndarray, in_lexicon: np.ndarray) -> str:
        if not len(terms):
            return "-".join(
                [xxhash.xxh3_64_hexdigest(b"")] + [_BLANK_SIGNATURE] * (n_subsets - 1)
            )
        terms = (terms[in_lexicon] if in_lexicon.any() else terms).view(np.uint64)
        subset_indices, term_indices = np.nonzero(terms * multipliers <= thresholds)
        signatures = [_BLANK_SIGNATURE] * n_subsets
        term_bytes = terms[term_indices].tobytes()
        for start, stop in find_runs(subset_indices):
            signatures[subset_indices[start]] = xxhash.xxh3_64_hexdigest(
                term_bytes[8 * start : 8 * stop]
            )
        return "-".join(signatures)

    if lexicon.n_terms > max_broadcast_terms:
        return _fingerprint_by_join(
            docs, lexicon, text_column, output_column, compute_fingerprint
        )
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(
        np.sort(lexicon.terms.toArrow()["term"].to_numpy())
    )

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        padded = np.append(lexicon_bc.value, -1)
        doc_terms = (_get_sorted_term_hashes(text.as_py()) for text in texts)
        return pa.array(
            [
                compute_fingerprint(
                    terms, padded[lexicon_bc.value.searchsorted(terms)] == terms
                )
                for terms in doc_terms
            ],
            pa.string(),
        )

    return docs.withColumn(output_column, fingerprint_udf(text_bytes(text_column)))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those that are blank in both fingerprints."""
    matches = zip_with(
        split(left, "-"),
        split(right, "-"),
        lambda a, b: when((a != _BLANK_SIGNATURE) | (b != _BLANK_SIGNATURE), a == b),
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        array_compact(matches)
    )


def pack_fingerprint(fingerprint: Column) -> Column:
    """Encode a fingerprint as binary, at less than half the size, for storage or shuffling."""
    return unhex(replace(fingerprint, lit("-")))


def unpack_fingerprint(packed: Column) -> Column:
    """Decode the output of :func:`pack_fingerprint` back into a fingerprint string."""
    return array_join(
        regexp_extract_all(lower(F.hex(packed)), lit(f".{{{_SIGNATURE_DIGITS}}}"), 0),
        "-",
    )


def _get_sorted_term_hashes(text: bytes) -> np.ndarray:
    return np.sort(hash_words(set(split_words(text))))


def _fingerprint_by_join(
    docs: DataFrame,
    lexicon: Lexicon,
    text_column: str,
    output_column: str,
    compute_fingerprint: Callable[[np.ndarray, np.ndarray], str],
) -> DataFrame:
    @arrow_udf("array<long>")
    def term_hashes_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_get_sorted_term_hashes(text.as_py()) for text in texts],
            pa.list_(pa.int64()),
        )

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array, matched_terms: pa.Array) -> pa.Array:
        doc_terms = (_get_sorted_term_hashes(text.as_py()) for text in texts)
        doc_hits = (np.array(terms.as_py() or [], np.int64) for terms in matched_terms)
        return pa.array(
            [
                compute_fingerprint(terms, np.isin(terms, hits))
                for terms, hits in zip(doc_terms, doc_hits)
            ],
            pa.string(),
        )

    staged_df = stage_as_parquet(
        docs.select(
            struct("*").alias("doc"), monotonically_increasing_id().alias("row")
        ),
        "texts",
    )
    text = text_bytes(f"doc.{text_column}")
    terms = staged_df.select("row", explode(term_hashes_udf(text)).alias("term"))
    matched_df = (
        join_lookup(terms, lexicon.terms, ["term"])
        .groupBy("row")
        .agg(collect_list("term").alias("found"))
    )
    fingerprinted_doc = col("doc").withField(
        output_column, fingerprint_udf(text, "found")
    )
    return (
        staged_df.join(matched_df, "row", "left")
        .select(fingerprinted_doc.alias("doc"))
        .select("doc.*")
    )
