"""Represent corpora as blocks of word ids, and n-grams as sorted columns of those ids.

A block stores a few megabytes of complete texts in one row. Only its distinct words are looked up in the
vocabulary, by their 63-bit hashes, so a frequent word costs one entry per block. Ids are frequency
ranks, so common words get small ids and a word's count can be derived from its id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    count,
    desc,
    ifnull,
    inline,
    lit,
    monotonically_increasing_id,
)

from textduet.cluster import ScratchSpace
from textduet.llm.documents import split_batch_by_bytes, find_runs, text_or_empty
from textduet.llm.parcels import (
    PARCEL_SCHEMA,
    Parcel,
    to_parcels,
    shuffle_and_apply,
    flat_map,
    pack_columns,
    unpack_columns,
)
from textduet.llm.ranking import with_row_index

# BOUNDARY is the end-of-text token, and also pads the context before a text's first word.
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2
BLOCK_BYTES = 6 * 2**20

_STORED, _SENT = 0, 1
# The 64-bit golden ratio constant used in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Equal-length columns. The first holds each n-gram's last word, so the leading columns form its suffixes.
NGrams = Sequence[np.ndarray]


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded training counts by word id. N tokens yield fewer than sqrt(2N) distinct counts."""

    first_ids: np.ndarray
    counts: np.ndarray
    n_ids: np.ndarray

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Look up the counts of ``ids``."""
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return int(self.counts @ self.n_ids)

    @property
    def n_distinct(self) -> int:
        """The number of distinct training tokens, including the end-of-text token."""
        return int(self.n_ids[self.counts > 0].sum())

    @property
    def id_bits(self) -> int:
        """A bit width large enough for any word id."""
        return int(self.n_ids.sum()).bit_length()


def hash_words(words: Iterable[bytes | str]) -> np.ndarray:
    """Return a non-negative 63-bit hash for each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<i8") & (
        2**63 - 1
    )


def build_word_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Tokenize texts into dictionary-encoded blocks, each with its distinct ``words`` and their training counts."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in split_batch_by_bytes(batch, block_bytes)
        ):
            word_lists = pc.ascii_split_whitespace(pc.ascii_lower(chunk["text"]))
            is_word = pc.not_equal(word_lists.values, "")
            encoded = word_lists.values.filter(is_word).dictionary_encode()
            lengths = np.bincount(
                pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
                minlength=len(chunk),
            )
            (words,), inverse = deduplicate_ngrams(
                [hash_words(encoded.dictionary.to_numpy(zero_copy_only=False))]
            )
            train_mask = chunk["trains"].to_numpy(zero_copy_only=False)
            tokens = inverse[encoded.indices.to_numpy()]
            counts = np.bincount(
                tokens[np.repeat(train_mask, lengths)], minlength=len(words)
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["doc_id"]
                    ),
                    "n_training": [int(train_mask.sum())],
                    "words": [pack_sorted([words, counts])],
                    "payload": [pack_columns([train_mask, lengths, tokens])],
                }
            )

    train_flag = ifnull(is_training, lit(False)).alias("trains")
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), train_flag
    )
    blocks = texts.mapInArrow(
        tokenize, "doc_ids array<long>, n_training long, words binary, payload binary"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def build_vocabulary(
    blocks: DataFrame, n_shards: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per training ``word``, with its ``count``, ``shard`` and ``word_id``."""

    def scatter_counts(block_id: int, packed_words: bytes) -> Iterator[Parcel]:
        words, counts = unpack_sorted(packed_words)
        return scatter_to_shards(
            [words[counts > 0]], [counts[counts > 0]], n_shards, _SENT, block_id
        )

    def merge_counts(shard: int, parcels: Iterator[Parcel]) -> Iterator[tuple]:
        (words,), (counts,) = merge_ngram_counts(parcels, 1)
        yield shard, words, counts

    shard_counts = shuffle_and_apply(
        flat_map(blocks.select("block", "words"), scatter_counts),
        merge_counts,
        "shard long, word array<long>, count array<long>",
    )
    word_counts = scratch.table(
        shard_counts.select("shard", inline(arrays_zip("word", "count"))), "word-counts"
    )
    ranked = with_row_index(
        word_counts, [desc("count"), "word"], word_counts.columns, scratch
    )
    return ranked.select(
        *word_counts.columns, (col("place") + FIRST_WORD).alias("word_id")
    )


def summarize_word_counts(vocabulary: DataFrame, n_texts: int) -> WordCounts:
    """Aggregate a vocabulary built from ``n_texts`` texts to one row per distinct count."""
    runs = vocabulary.groupBy("count").agg(
        F.min("word_id").alias("first_id"), count("*").alias("n_ids")
    )
    rows = [
        (BOUNDARY, n_texts, 1),
        (UNKNOWN, 0, 1),
        *sorted(runs.select("first_id", "count", "n_ids").collect()),
    ]
    return WordCounts(*np.array(rows, np.int64).T.copy())


def encode_blocks(blocks: DataFrame, vocabulary: DataFrame, n_shards: int) -> DataFrame:
    """Encode blocks as rows of ``block``, ``doc_ids`` and a ``payload`` of vocabulary ids."""

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("word")
        payload = pack_sorted([table["word"].to_numpy(), table["word_id"].to_numpy()])
        return pa.table(
            [table["shard"][:1], pa.array([_STORED], pa.int32()), [0], [payload]],
            Parcel._fields,
        )

    def request_ids(block_id: int, packed_words: bytes) -> Iterator[Parcel]:
        return scatter_to_shards(
            unpack_sorted(packed_words)[:1], [], n_shards, _SENT, block_id
        )

    def look_up_ids(shard: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
        vocab_words = word_ids = np.zeros(0, np.int64)
        for parcel in parcels:
            if parcel.kind == _STORED:
                vocab_words, word_ids = unpack_sorted(parcel.payload)
                continue
            (requested_words,) = unpack_sorted(parcel.payload)
            response = np.full(len(requested_words), UNKNOWN)
            indices = vocab_words.searchsorted(requested_words)
            matched = np.flatnonzero(
                vocab_words.searchsorted(requested_words, "right") > indices
            )
            response[matched] = word_ids[indices[matched]]
            yield Parcel(parcel.sender, _SENT, shard, pack_columns([response]))

    def remap_tokens(block_id: int, parcels: Iterator[Parcel]) -> Iterator[tuple]:
        hash_deltas, _, train_mask, lengths, tokens = unpack_columns(
            next(parcels).payload
        )
        word_ids = np.empty_like(hash_deltas)
        for (_, indices), response in zip(
            partition_by_shard([np.cumsum(hash_deltas)], n_shards), parcels, strict=True
        ):
            (word_ids[indices],) = unpack_columns(response.payload)
        yield block_id, pack_columns([train_mask, lengths, word_ids[tokens]])

    shards = (
        vocabulary.select("shard", "word", "word_id")
        .groupBy("shard")
        .applyInArrow(pack_shard, PARCEL_SCHEMA)
    )
    responses = shuffle_and_apply(
        shards.unionByName(flat_map(blocks.select("block", "words"), request_ids)),
        look_up_ids,
    )
    block_parcels = to_parcels(blocks, "block", _STORED, concat("words", "payload"))
    encoded = shuffle_and_apply(
        block_parcels.unionByName(responses), remap_tokens, "block long, payload binary"
    )
    return encoded.join(blocks.select("block", "doc_ids"), "block")


def build_token_ngrams(lengths: np.ndarray, words: np.ndarray, order: int) -> NGrams:
    """Return the n-gram ending at each token, including end-of-text tokens. ``lengths`` counts words per text."""
    tokens = np.insert(words, np.cumsum(lengths), BOUNDARY)
    columns = [tokens]
    for _ in range(order - 1):
        prev_tokens = np.roll(columns[-1], 1)
        prev_tokens[np.cumsum(lengths + 1) - lengths - 1] = BOUNDARY
        columns.append(prev_tokens)
    return columns


def deduplicate_ngrams(ngrams: NGrams) -> tuple[NGrams, np.ndarray]:
    """Return the distinct n-grams in ascending order, and each input row's index into them."""
    order = _radix_argsort(ngrams)
    distinct, sorted_inverse = get_distinct_suffixes(
        [column.take(order) for column in ngrams], len(ngrams)
    )
    inverse = np.empty_like(order)
    inverse[order] = sorted_inverse
    return distinct, inverse


def get_distinct_suffixes(ngrams: NGrams, size: int) -> tuple[NGrams, np.ndarray]:
    """Like :func:`deduplicate_ngrams`, but for the last ``size`` words of already sorted n-grams."""
    is_new = np.zeros(len(ngrams[0]), bool)
    is_new[:1] = True
    for column in ngrams[:size]:
        is_new[1:] |= column[1:] != column[:-1]
    first_indices = np.flatnonzero(is_new)
    increments = is_new.astype(np.int64)
    increments[:1] = 0
    return [column.take(first_indices) for column in ngrams[:size]], np.cumsum(
        increments, out=increments
    )


class NGramIndex:
    """A trie index over sorted, distinct n-grams, with one level per word."""

    def __init__(self, ngrams: NGrams, id_bits: int) -> None:
        self._id_bits, self._levels = id_bits, []
        node = np.zeros(len(ngrams[0]), np.int64)
        for column in ngrams:
            (edges,), node = get_distinct_suffixes([node << id_bits | column], 1)
            self._levels.append(np.append(edges, np.iinfo(np.int64).max))

    def find(self, ngrams: NGrams) -> np.ndarray:
        """Return each n-gram's row index, or -1. Shorter n-grams index into the distinct suffixes of their length."""
        node = np.zeros(len(ngrams[0]), np.int64)
        for edges, column in zip(self._levels, ngrams):
            lookup_keys = node << self._id_bits | column
            node = np.searchsorted(edges, lookup_keys)
            node[edges[node] != lookup_keys] = -1
        return node


def partition_by_shard(
    ngrams: NGrams, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard's row indices in order. Hashing the last two words co-locates n-grams with their suffixes."""
    hashes = np.zeros(len(ngrams[0]), np.uint64)
    for column in ngrams[:2]:
        hashes = (
            hashes ^ hashes >> np.uint64(29) ^ column.view(np.uint64)
        ) * _HASH_MULTIPLIER
    shards = ((hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shards, kind="stable")
    for start, stop in find_runs(shards[order]):
        yield int(shards[order[start]]), order[start:stop]


def pack_sorted(columns: Sequence[np.ndarray]) -> bytes:
    """Pack columns, delta-encoding the first to save space. The first column must be in ascending order."""
    return pack_columns([np.diff(columns[0], prepend=0), *columns[1:]])


def unpack_sorted(payload: bytes) -> list[np.ndarray]:
    """Decode a payload produced by :func:`pack_sorted`."""
    deltas, *other_columns = unpack_columns(payload)
    return [np.cumsum(deltas), *other_columns]


def scatter_to_shards(
    ngrams: NGrams, values: Sequence[np.ndarray], n_shards: int, kind: int, sender: int
) -> Iterator[Parcel]:
    """Partition sorted n-grams and their associated values into one parcel per non-empty shard."""
    for shard, indices in partition_by_shard(ngrams, n_shards):
        yield Parcel(
            shard,
            kind,
            sender,
            pack_sorted([column[indices] for column in (*ngrams, *values)]),
        )


def merge_ngram_counts(
    parcels: Iterator[Parcel], size: int
) -> tuple[NGrams, list[np.ndarray]]:
    """Merge scattered n-grams of ``size`` words, summing their values."""
    columns = [
        np.concatenate(chunks)
        for chunks in zip(*(unpack_sorted(parcel.payload) for parcel in parcels))
    ]
    ngrams, inverse = deduplicate_ngrams(columns[:size])
    return ngrams, [sum_by_group(inverse, values) for values in columns[size:]]


def sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum values by group id, preserving the dtype."""
    return np.bincount(group_ids, values).astype(values.dtype, copy=False)


def _radix_argsort(columns: NGrams) -> np.ndarray:
    """Return the indices that sort the rows, using a radix sort that packs a digit and a row index into 63 bits.

    NumPy's ``sort`` is several times faster than its ``argsort`` on plain numbers.
    """
    positions = np.arange(len(columns[0]))
    position_bits = len(positions).bit_length()
    digits = [0]
    used_bits = 0
    digit_bits = 63 - position_bits
    for column in reversed(columns):
        column_bits = int(column.max(initial=0)).bit_length()
        while column_bits > (free_bits := digit_bits - used_bits):
            digits[-1] |= (column & (1 << free_bits) - 1) << used_bits
            column = column >> free_bits
            column_bits = column_bits - free_bits
            used_bits = 0
            digits.append(0)
        digits[-1] |= column << used_bits
        used_bits += column_bits

    order = slice(None)
    for digit in digits:
        keys = digit[order] << position_bits | positions
        keys.sort()
        keys &= (1 << position_bits) - 1
        order = keys if digit is digits[0] else order.take(keys)
    return order
