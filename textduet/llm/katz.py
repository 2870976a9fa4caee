"""An n-gram language model with Katz backoff.

Counts up to ``MAX_DISCOUNTED_COUNT`` use Good-Turing discounting. Each context's leftover probability mass
is redistributed to its unseen words, in proportion to their lower-order probability, with a backoff
weight that makes every distribution sum to exactly 1 (Katz, "Estimation of probabilities from
sparse data", 1987). Higher counts are discounted by 0.01, so that no probability is 0.
The leftover unigram mass is assigned to a single out-of-vocabulary token.

No n-gram is pruned. The model is sharded by a hash of each n-gram's last two words. Each block of
texts looks up its distinct n-grams once in the shards and evaluates the recursion token by token
(Brants et al., "Large language models in machine translation", 2007). Frequent n-grams are thus aggregated
before the shuffle, and the weights of frequent contexts are computed from per-shard partial sums.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from textduet.cluster import (
    STAGING_OPTIONS,
    ScratchSpace,
    session_setting,
    stage_as_parquet,
)
from textduet.llm.ngrams import (
    BLOCK_BYTES,
    BOUNDARY,
    NGramIndex,
    NGrams,
    WordCounts,
    merge_ngram_counts,
    partition_by_shard,
    deduplicate_ngrams,
    encode_blocks,
    build_vocabulary,
    pack_sorted,
    scatter_to_shards,
    get_distinct_suffixes,
    sum_by_group,
    build_token_ngrams,
    unpack_sorted,
    build_word_blocks,
    summarize_word_counts,
)
from textduet.llm.parcels import (
    PARCEL_SCHEMA,
    Parcel,
    to_parcels,
    shuffle_and_apply,
    flat_map,
    pack_columns,
    unpack_columns,
    unpack_parcels,
)
from textduet.sources import filesystem

NGRAM_ORDER = 3
MAX_DISCOUNTED_COUNT = 5
FALLBACK_DISCOUNT = 0.5
MIN_DISCOUNT = 0.01
TOKENS_PER_SHARD = 1_500_000
SCORING_PASSES = 3

# For stored parcels and responses, ``kind`` is the n-gram size. Blocks sort before them and requests after.
_BLOCK, _REQUEST = 0, 1000
# The stored rows are megabytes each, far more than Parquet readers expect.
_SMALL_READ_BATCH_CONF = "spark.sql.parquet.columnarReaderBatchSize", "8"
_BYTES_PER_WORD = 6
_SCORES_SCHEMA = "n_tokens array<long>, n_known array<long>, base_score array<double>, score array<double>"


@dataclass(frozen=True)
class _ModelStats:
    """Model statistics sent to every task. ``discounts[k][r]`` is the discount for a k-gram seen r times."""

    order: int
    n_shards: int
    words: WordCounts
    discounts: dict[int, np.ndarray]

    def discounted(self, size: int, counts: np.ndarray) -> np.ndarray:
        return counts - self.discounts[size].take(counts, mode="clip")

    def unigram_probabilities(self, counts: np.ndarray) -> np.ndarray:
        leftover_mass = (
            self.words.counts - self.discounted(1, self.words.counts)
        ) @ self.words.n_ids
        return np.where(
            counts > 0, self.discounted(1, counts), leftover_mass or 1.0
        ) / (self.words.n_tokens or 1)


class KatzModel:
    """A Katz backoff model loaded from the ``model_dir`` written by :func:`fit_katz`.

    Texts are tokenized by splitting on ASCII whitespace, lowercasing A to Z and appending an end-of-text token.
    """

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        metadata = json.loads(filesystem.read_text(spark, f"{model_dir}/model.json"))
        self._vocabulary = spark.read.parquet(f"{model_dir}/vocabulary")
        self._n_word_shards = metadata["n_word_shards"]
        self._shards = spark.read.schema(PARCEL_SCHEMA).parquet(
            f"{model_dir}/counts", f"{model_dir}/contexts"
        )
        discounts = {
            size: np.array(values)
            for size, values in enumerate(metadata["discounts"], start=1)
        }
        word_counts = summarize_word_counts(self._vocabulary, metadata["n_texts"])
        self._statistics = _ModelStats(
            len(discounts), metadata["n_shards"], word_counts, discounts
        )

    def score(
        self,
        docs: DataFrame,
        n_passes: int = SCORING_PASSES,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Score each full text, returning one row per input row. Null or empty texts have only the end-of-text token.

        ``score`` is the model's log10 probability and ``base_score`` that of an add-one unigram baseline.
        ``n_known`` is how many of the ``n_tokens`` occur among the ``train_tokens``. More passes need less
        scratch space but read the model more often.
        """
        with session_setting(docs.sparkSession, *_SMALL_READ_BATCH_CONF), ScratchSpace(
            docs.sparkSession
        ) as scratch:
            blocks = scratch.table(
                build_word_blocks(docs, lit(False), block_bytes), "words"
            )
            encoded_blocks = scratch.table(
                encode_blocks(blocks, self._vocabulary, self._n_word_shards), "word-ids"
            )
            scratch.release(blocks)
            return self._score_blocks(encoded_blocks, n_passes)

    def _score_blocks(self, encoded_blocks: DataFrame, n_passes: int) -> DataFrame:
        stats, pass_results = self._statistics, []
        for pass_index in range(n_passes):
            blocks = encoded_blocks.filter(
                pmod(xxhash64("block"), lit(n_passes)) == pass_index
            )
            requests = flat_map(
                blocks.select("block", "payload"),
                lambda block, payload: _build_lookup_requests(stats, block, payload),
            )
            responses = shuffle_and_apply(
                self._shards.unionByName(requests),
                lambda shard, parcels: _handle_lookup_requests(stats, shard, parcels),
            )
            block_parcels = to_parcels(blocks, "block", _BLOCK, col("payload"))
            block_scores = shuffle_and_apply(
                block_parcels.unionByName(responses),
                lambda block, parcels: _score_block(stats, block, parcels),
                f"block long, {_SCORES_SCHEMA}",
            )
            zipped_scores = arrays_zip(
                col("doc_ids").alias("doc_id"), *block_scores.columns[1:]
            )
            doc_scores = block_scores.join(
                blocks.select("block", "doc_ids"), "block"
            ).select(inline(zipped_scores))
            pass_results.append(stage_as_parquet(doc_scores, "scores"))
        all_scores = reduce(DataFrame.unionByName, pass_results)
        train_tokens = lit(stats.words.n_tokens).cast("long").alias("train_tokens")
        return all_scores.select(
            "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
        )


def fit_katz(
    docs: DataFrame,
    model_dir: str,
    order: int = NGRAM_ORDER,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    block_bytes: int = BLOCK_BYTES,
) -> KatzModel:
    """Fit a model on all rows of ``docs``, including duplicates, and save it to a new ``model_dir``.

    If ``docs`` is empty, every token is out of vocabulary and has probability 1.
    """
    with session_setting(docs.sparkSession, *_SMALL_READ_BATCH_CONF), ScratchSpace(
        docs.sparkSession
    ) as scratch:
        _fit(docs, lit(True), model_dir, order, tokens_per_shard, block_bytes, scratch)
    return KatzModel(docs.sparkSession, model_dir)


def fit_and_score(
    docs: DataFrame, is_training: Column, model_dir: str, order: int = NGRAM_ORDER
) -> DataFrame:
    """Fit on the rows where ``is_training`` is true and score all rows, tokenizing the texts only once."""
    with session_setting(docs.sparkSession, *_SMALL_READ_BATCH_CONF), ScratchSpace(
        docs.sparkSession
    ) as scratch:
        encoded_blocks = _fit(
            docs, is_training, model_dir, order, TOKENS_PER_SHARD, BLOCK_BYTES, scratch
        )
        return KatzModel(docs.sparkSession, model_dir)._score_blocks(
            encoded_blocks, SCORING_PASSES
        )


def compute_good_turing_discounts(count_freqs: Sequence[int]) -> np.ndarray:
    """Return the discount for each count from 0 up, given that ``count_freqs[r]`` n-grams occur r times.

    The last value applies to all higher counts. ``FALLBACK_DISCOUNT`` is used when sparse data leaves
    the estimate undefined or outside (0, r), as in tiny corpora.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    count_freqs = np.array(count_freqs, float)
    with np.errstate(divide="ignore", invalid="ignore"):
        adjusted_counts = (counts + 1) * count_freqs[counts + 1] / count_freqs[counts]
        discounts = (counts - adjusted_counts) / (
            1
            - (MAX_DISCOUNTED_COUNT + 1)
            * count_freqs[MAX_DISCOUNTED_COUNT + 1]
            / count_freqs[1]
        )
    is_valid = (discounts > 0) & (discounts < counts)
    return np.array(
        [0.0, *np.where(is_valid, discounts, FALLBACK_DISCOUNT), MIN_DISCOUNT]
    )


def _fit(
    docs: DataFrame,
    is_training: Column,
    model_dir: str,
    order: int,
    tokens_per_shard: int,
    block_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Fit and save the model, writing ``model.json`` last, and return the encoded blocks."""
    if order < 2:
        raise ValueError("The order must be at least 2.")
    spark = docs.sparkSession

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.options(**STAGING_OPTIONS).parquet(f"{model_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{model_dir}/{name}")

    with ScratchSpace(spark) as tokenization_scratch:
        blocks = tokenization_scratch.table(
            build_word_blocks(docs, is_training, block_bytes), "words"
        )
        n_texts, n_bytes = (
            total or 0
            for total in blocks.agg(F.sum("n_training"), F.sum(length("words"))).first()
        )
        n_word_shards = 1 + n_bytes // (_BYTES_PER_WORD * tokens_per_shard)
        vocabulary = write_and_reload(
            build_vocabulary(blocks, n_word_shards, tokenization_scratch), "vocabulary"
        )
        encoded_blocks = scratch.table(
            encode_blocks(blocks, vocabulary, n_word_shards), "word-ids"
        )
    word_counts = summarize_word_counts(vocabulary, n_texts)
    n_shards = max(1, math.ceil(word_counts.n_tokens / tokens_per_shard))

    def count_block_ngrams(block: int, payload: bytes) -> Iterator[Parcel]:
        train_flags, lengths, word_ids = unpack_columns(payload)
        ngrams, ngram_indices = deduplicate_ngrams(
            build_token_ngrams(
                lengths[train_flags > 0],
                word_ids[np.repeat(train_flags > 0, lengths)],
                order,
            )
        )
        return scatter_to_shards(
            ngrams, [np.bincount(ngram_indices)], n_shards, order, block
        )

    def merge_shard_counts(shard: int, parcels: Iterator[Parcel]) -> Iterator[tuple]:
        ngrams, (counts,) = merge_ngram_counts(parcels, order)
        count_freqs = [
            _counts_of_counts(
                sum_by_group(get_distinct_suffixes(ngrams, size)[1], counts)
            )
            for size in range(2, order + 1)
        ]
        yield *Parcel(
            shard, order, shard, pack_sorted([*ngrams, counts])
        ), np.concatenate(count_freqs)

    partial_counts = flat_map(
        encoded_blocks.select("block", "payload"), count_block_ngrams
    )
    counts = write_and_reload(
        shuffle_and_apply(
            partial_counts, merge_shard_counts, f"{PARCEL_SCHEMA}, n_seen array<long>"
        ),
        "counts",
    )
    count_freqs = np.zeros((order, MAX_DISCOUNTED_COUNT + 2))
    count_freqs[0] = _counts_of_counts(word_counts.counts, word_counts.n_ids)
    for pos, total in (
        counts.select(posexplode("n_seen")).groupBy("pos").sum("col").collect()
    ):
        count_freqs[1:].flat[pos] = total
    discounts = {
        size: compute_good_turing_discounts(row)
        for size, row in enumerate(count_freqs, start=1)
    }

    stats = _ModelStats(order, n_shards, word_counts, discounts)
    partial_sums = flat_map(
        counts.select("sender", "payload"),
        lambda shard, payload: _aggregate_context_counts(stats, shard, payload),
    )
    write_and_reload(
        shuffle_and_apply(
            partial_sums,
            lambda shard, parcels: _compute_backoff_weights(stats, shard, parcels),
        ),
        "contexts",
    )
    metadata = {
        "n_texts": n_texts,
        "n_word_shards": n_word_shards,
        "n_shards": n_shards,
    }
    metadata["discounts"] = [values.tolist() for values in discounts.values()]
    filesystem.create_text(spark, f"{model_dir}/model.json", json.dumps(metadata))
    return encoded_blocks


def _counts_of_counts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    n_bins = MAX_DISCOUNTED_COUNT + 2
    return np.bincount(np.minimum(counts, n_bins), weights, n_bins)[:n_bins]


def _aggregate_context_counts(
    stats: _ModelStats, shard: int, payload: bytes
) -> Iterator[Parcel]:
    """Sum the n-gram counts, discounts and discounted suffix counts for each context."""
    *ngrams, counts = unpack_sorted(payload)
    for size in range(stats.order, 1, -1):
        suffixes, suffix_indices = get_distinct_suffixes(ngrams, size - 1)
        suffix_counts = (
            sum_by_group(suffix_indices, counts)
            if size > 2
            else stats.words.of(suffixes[0])
        )
        contexts, context_indices = deduplicate_ngrams(ngrams[1:])
        terms = (
            counts,
            counts - stats.discounted(size, counts),
            stats.discounted(size - 1, suffix_counts)[suffix_indices],
        )
        yield from scatter_to_shards(
            contexts,
            [sum_by_group(context_indices, term) for term in terms],
            stats.n_shards,
            size - 1,
            shard,
        )
        ngrams, counts = suffixes, suffix_counts


def _compute_backoff_weights(
    stats: _ModelStats, shard: int, parcels: Iterator[Parcel]
) -> Iterator[Parcel]:
    """Compute each context's backoff weight: its leftover mass divided by the lower-order mass of its unseen words."""
    contexts = totals = None
    for size, group in groupby(parcels, attrgetter("kind")):
        prev_contexts, prev_totals = contexts, totals
        contexts, (totals, leftover_mass, lower_order_seen_mass) = merge_ngram_counts(
            group, size
        )
        if size == 1:
            lower_order_total = stats.words.n_tokens
        elif size == 2:
            lower_order_total = stats.words.of(contexts[0])
        else:
            lower_order_total = prev_totals[
                NGramIndex(prev_contexts, stats.words.id_bits).find(contexts)
            ]
        weights = (leftover_mass / totals) / (
            1 - lower_order_seen_mass / lower_order_total
        )
        yield Parcel(shard, size, shard, pack_sorted([*contexts, weights]))


def _extract_block_ngrams(
    stats: _ModelStats, payload: bytes
) -> tuple[np.ndarray, np.ndarray, NGrams, np.ndarray]:
    """Return a block's training flags, text lengths, distinct n-grams and the n-gram index of each token.

    An empty text is prepended. Its only n-gram consists of boundary tokens and is the context of every first word.
    """
    train_flags, lengths, word_ids = unpack_columns(payload)
    return (
        train_flags,
        lengths,
        *deduplicate_ngrams(
            build_token_ngrams(np.append(0, lengths), word_ids, stats.order)
        ),
    )


def _build_lookup_requests(
    stats: _ModelStats, block: int, payload: bytes
) -> Iterator[Parcel]:
    """Build lookup requests for a block's words and n-grams. Training texts never back off, so they need no weights."""
    train_flags, lengths, ngrams, ngram_indices = _extract_block_ngrams(stats, payload)
    needs_weight = np.zeros(len(ngrams[0]), bool)
    needs_weight[
        ngram_indices[np.append(True, np.repeat(train_flags == 0, lengths + 1))]
    ] = True
    words, word_indices = get_distinct_suffixes(ngrams, 1)
    yield from scatter_to_shards(
        words,
        [sum_by_group(word_indices, needs_weight)],
        stats.n_shards,
        _REQUEST + 1,
        block,
    )
    yield from scatter_to_shards(
        ngrams, [needs_weight], stats.n_shards, _REQUEST + stats.order, block
    )


def _handle_lookup_requests(
    stats: _ModelStats, shard: int, parcels: Iterator[Parcel]
) -> Iterator[Parcel]:
    """Look up the backoff weight of each requested word, and the count and weight of each distinct n-gram suffix."""
    empty_column = np.zeros(0, np.int64)
    shard_tables = {
        size: [empty_column] * (size + 1) for size in range(1, stats.order + 1)
    }
    indexes, counts, weights = {}, {}, {}
    for parcel in parcels:
        if parcel.kind < _REQUEST:
            shard_tables[parcel.kind] = unpack_sorted(parcel.payload)
            continue
        while shard_tables:
            # A lookup miss returns row -1, which holds the default count of 0 and weight of 1.
            size, (*ngrams, values) = shard_tables.popitem()
            indexes[size] = NGramIndex(ngrams, stats.words.id_bits)
            if size < stats.order:
                weights[size] = np.append(values, 1.0)
            else:
                counts = {
                    k: np.append(
                        sum_by_group(get_distinct_suffixes(ngrams, k)[1], values), 0
                    )
                    for k in range(2, size + 1)
                }

        (*requested_ngrams, needs_weight), response = unpack_sorted(parcel.payload), []
        for size in range(min(2, len(requested_ngrams)), len(requested_ngrams) + 1):
            suffixes, suffix_indices = get_distinct_suffixes(requested_ngrams, size)
            if size > 1:
                response.append(counts[size][indexes[stats.order].find(suffixes)])
            if size < stats.order:
                lookup_rows = suffix_indices[needs_weight > 0]
                response.append(np.ones(len(suffixes[0])))
                response[-1][lookup_rows] = weights[size][
                    indexes[size].find([column[lookup_rows] for column in suffixes])
                ]
        yield Parcel(
            parcel.sender, len(requested_ngrams), shard, pack_columns(response)
        )


def _score_block(
    stats: _ModelStats, block: int, parcels: Iterator[Parcel]
) -> Iterator[tuple]:
    """Run the backoff recursion for all tokens of a block at once, starting from unigrams."""
    _, lengths, ngrams, ngram_indices = _extract_block_ngrams(
        stats, next(parcels).payload
    )
    response_columns = [
        column
        for _, group in groupby(parcels, attrgetter("kind"))
        for column in unpack_parcels(group)
    ]
    text_offsets = np.cumsum(lengths + 1) - lengths

    def lag(values: np.ndarray, start_value: float) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_offsets] = start_value
        return shifted

    def pop_response_columns(size: int, n_columns: int) -> list[np.ndarray]:
        """Pop the next response columns, which arrive in shard order, and align them with the tokens."""
        suffixes, suffix_indices = get_distinct_suffixes(ngrams, size)
        response_indices = np.empty(len(suffixes[0]), np.int64)
        response_indices[
            np.concatenate(
                [rows for _, rows in partition_by_shard(suffixes, stats.n_shards)]
            )
        ] = np.arange(len(response_indices))
        response_indices = response_indices[suffix_indices][ngram_indices]
        return [response_columns.pop(0)[response_indices] for _ in range(n_columns)]

    counts = unigram_counts = stats.words.of(ngrams[0])[ngram_indices]
    probability = stats.unigram_probabilities(counts)
    weights = pop_response_columns(1, 1)
    for size in range(2, stats.order + 1):
        context_total = np.maximum(lag(counts, stats.words.counts[BOUNDARY]), 1)
        backoff_probability = lag(weights[0], weights[0][0]) * probability
        counts, *weights = pop_response_columns(size, 1 + (size < stats.order))
        probability = np.where(
            counts > 0,
            stats.discounted(size, counts) / context_total,
            backoff_probability,
        )

    add_one_probability = (unigram_counts + 1) / (
        stats.words.n_tokens + stats.words.n_distinct + 1
    )
    token_metrics = (
        np.minimum(unigram_counts, 1),
        np.log10(add_one_probability),
        np.log10(probability),
    )
    yield block, lengths + 1, *(
        np.add.reduceat(values, text_offsets) for values in token_metrics
    )
