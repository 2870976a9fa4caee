"""Skip-gram with negative sampling over co-occurrence counts, for a vocabulary of any size.

Word pairs are hash-partitioned on both words into a grid of blocks, so a frequent word is spread over a
whole row or column. In each epoch a block receives and trains only the vectors of its own words,
and the results are averaged per word. Blocks and word shards exchange vectors as messages containing
packed matrices, so a task holds little more than one block's vectors in memory.

The grid depends only on the data, and every block is sorted and has its own seed. The vectors are
therefore deterministic regardless of input partitioning, core count or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from textduet.cluster import checkpoint, release_memory
from textduet.operators.reshape import stack

WINDOW = 5
N_PASSES = 3
NEGATIVES_PER_PAIR = 5
PAIRS_PER_BLOCK = 1_000_000

_WORD, _CONTEXT = 0, 1
_MIN_SIDE = 2
_LEARNING_RATE = 0.1
_BATCH_PAIRS = 1024
_MIN_BATCHES = 64
_SHARED_NEGATIVES = 16
_ROWS_AT_ONCE = 4096
_PARCELS = "route int, role int, shard int, ids binary, weights binary, vectors binary"


def count_cooccurrences(
    texts: DataFrame, column: str, window: int = WINDOW
) -> DataFrame:
    """Compute weighted co-occurrence counts for each ``word`` and ``context``, both stored as hashes.

    Each co-occurrence is weighted by the probability that it falls in a window of random size from 1 to ``window``.
    """
    ids = col("ids")
    hashed_df = texts.select(
        transform(column, lambda token: xxhash64(token)).alias("ids")
    )
    offsets_df = hashed_df.select(
        ids,
        posexplode(ids).alias("at", "word"),
        explode(sequence(lit(1), lit(window))).alias("gap"),
    )
    word, context = col("word"), col("context")
    unordered_pairs = (
        offsets_df.select(
            word, get(ids, col("at") + col("gap")).alias("context"), "gap"
        )
        .filter(context.isNotNull())
        .groupBy(
            least(word, context).alias("word"), greatest(word, context).alias("context")
        )
        .agg((F.sum(window + 1 - col("gap")) / window).alias("weight"))
    )
    return stack(
        unordered_pairs,
        ["weight"],
        [{"word": word, "context": context}, {"word": context, "context": word}],
    )


def train_vectors(
    pairs: DataFrame, size: int, seed: int, pairs_per_block: int = PAIRS_PER_BLOCK
) -> DataFrame:
    """Train word vectors and return the ``id`` and ``vector`` of each word in ``pairs``."""
    pairs = checkpoint(pairs)
    grid_size = max(_MIN_SIDE, math.ceil(math.sqrt(pairs.count() / pairs_per_block)))
    n_blocks = grid_size * grid_size
    block = pmod("word", lit(grid_size)) * grid_size + pmod("context", lit(grid_size))
    pairs = pairs.withColumn("block", block.cast("int")).repartitionById(
        n_blocks, "block"
    )
    blocks = pairs.withColumn("n_shards", lit(n_blocks)).groupBy("block")

    # Creating this DataFrame from an empty Python list would start a second pool of Python workers.
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(_PARCELS)
    ]
    messages = (
        pairs.sparkSession.range(1, numPartitions=1).filter("id < 0").select(null_cols)
    )
    for epoch in range(N_PASSES):
        messages_by_block = messages.repartitionById(n_blocks, "route").groupBy("route")
        updates = blocks.cogroup(messages_by_block).applyInArrow(
            _trainer(size, seed, epoch), _PARCELS
        )
        messages = updates.groupBy("role", "shard").applyInArrow(
            _build_replies, _PARCELS
        )
    shards = updates.filter(col("role") == _WORD).groupBy("shard")
    return checkpoint(
        shards.applyInArrow(_build_vector_table, "id long, vector array<float>")
    )


def initialize_vectors(ids: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Generate small pseudorandom vectors that depend only on each word's hash and the seed."""
    multipliers = np.random.default_rng(seed).integers(
        0, 2**63, size, np.uint64
    ) * np.uint64(2) + np.uint64(1)
    vectors = np.empty((len(ids), size), np.float32)
    for batch in _iter_batch_slices(len(ids)):
        samples = (
            ids[batch].astype(np.uint64)[:, None] * multipliers >> np.uint64(40)
        ) / 2**24
        vectors[batch] = (samples - 0.5) / math.sqrt(size)
    return vectors


def _iter_batch_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_AT_ONCE) for start in range(0, n_rows, _ROWS_AT_ONCE)
    )


def _unpack_arrays(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each binary value in ``column``."""
    return [np.frombuffer(packed.as_buffer(), dtype) for packed in column]


def _build_message(
    route: int,
    role: int,
    shard: int,
    ids: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
) -> pa.Table:
    header = [pa.array([value], pa.int32()) for value in (route, role, shard)]
    payload = [pa.array([values.tobytes()]) for values in (ids, weights, vectors)]
    return pa.table(
        [*header, *payload], ["route", "role", "shard", "ids", "weights", "vectors"]
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Convert an Arrow array of lists of length ``size`` to a matrix with one row per list."""
    return (
        pa.chunked_array(list_array)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, size)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


class _AdaGradVectors:
    """A block's word or context vectors, trained by AdaGrad with one step size per vector."""

    def __init__(
        self,
        role: int,
        ids: np.ndarray,
        pair_rows: np.ndarray,
        weights: np.ndarray,
        messages: pa.Table,
        size: int,
        seed: int,
    ) -> None:
        self.role = role
        self.ids = ids
        self.of_pair = pair_rows
        self.weights = np.bincount(self.of_pair, weights)
        message_indices = np.flatnonzero(messages["role"].to_numpy() == role)
        shape = len(self.ids), size
        self.values = (
            np.empty(shape, np.float32)
            if len(message_indices)
            else initialize_vectors(self.ids, size, seed + role)
        )
        ids = _unpack_arrays(messages["ids"], np.int64)
        vectors = _unpack_arrays(messages["vectors"], np.float32)
        for i in message_indices:
            self.values[np.searchsorted(self.ids, ids[i])] = vectors[i].reshape(
                -1, size
            )
        self.squares = np.zeros(len(self.ids), np.float32)

    def descend(
        self, rows: np.ndarray, gradients: np.ndarray, learning_rate: float
    ) -> None:
        rows, gradients = _sum_gradients_by_row(rows, gradients)
        self.squares[rows] += (
            np.einsum("ij,ij->i", gradients, gradients) / gradients.shape[1]
        )
        gradients *= (learning_rate / np.sqrt(self.squares[rows] + 0.1))[:, None]
        self.values[rows] = self.values.take(rows, axis=0) - gradients

    def parcels(self, block: int, n_shards: int) -> Iterator[pa.Table]:
        shards = self.ids % n_shards
        for shard in np.unique(shards):
            rows = np.flatnonzero(shards == shard)
            yield _build_message(
                block,
                self.role,
                shard,
                self.ids[rows],
                self.weights[rows],
                self.values[rows],
            )


def _sum_gradients_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the gradients for each distinct row. Most rows occur only once and skip the slow ``reduceat``."""
    keys = np.sort(rows.astype(np.int64) << 32 | np.arange(len(rows)))
    rows, order, is_boundary = (
        keys >> 32,
        keys & 2**32 - 1,
        np.ones(len(rows) + 1, bool),
    )
    is_boundary[1:-1] = rows[1:] != rows[:-1]
    is_first = is_boundary[:-1]
    is_duplicate = ~(is_boundary[:-1] & is_boundary[1:])
    sums = gradients.take(order[is_first], axis=0)
    duplicate_gradients = gradients.take(order[is_duplicate], axis=0)
    sums[is_duplicate[is_first]] = np.add.reduceat(
        duplicate_gradients, np.flatnonzero(is_first[is_duplicate])
    )
    return rows[is_first], sums


def _trainer(
    size: int, seed: int, number: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def train_block(pairs: pa.Table, messages: pa.Table) -> pa.Table:
        block = pairs["block"][0].as_py()
        n_shards = pairs["n_shards"][0].as_py()
        release_memory()
        factorized_words, factorized_contexts, weights = _sort_and_index_pairs(pairs)
        words = _AdaGradVectors(_WORD, *factorized_words, weights, messages, size, seed)
        contexts = _AdaGradVectors(
            _CONTEXT, *factorized_contexts, weights, messages, size, seed
        )
        rng = np.random.default_rng([seed, number, block])
        _train_epoch(
            words, contexts, weights, _LEARNING_RATE * (1 - number / N_PASSES), rng
        )
        return pa.concat_tables(
            [*words.parcels(block, n_shards), *contexts.parcels(block, n_shards)]
        )

    return train_block


def _sort_and_index_pairs(pairs: pa.Table) -> tuple[tuple, tuple, np.ndarray]:
    """Sort pairs by word and context. Return both columns encoded by :func:`_factorize_ids`, plus the weights."""
    (words, word_rows), (contexts, context_rows) = _factorize_ids(
        pairs["word"]
    ), _factorize_ids(pairs["context"])
    order = np.argsort(word_rows * np.int64(len(contexts)) + context_rows)
    word_rows = word_rows[order]
    context_rows = context_rows[order]
    return (
        (words, word_rows),
        (contexts, context_rows),
        pairs["weight"].to_numpy()[order],
    )


def _factorize_ids(ids: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and the index of each input id in that array."""
    unique_ids = pc.unique(ids).sort()
    return unique_ids.to_numpy(), pc.index_in(ids, unique_ids).to_numpy()


def _train_epoch(
    words: _AdaGradVectors,
    contexts: _AdaGradVectors,
    weights: np.ndarray,
    learning_rate: float,
    rng: np.random.Generator,
) -> None:
    """Train on every pair. Frequent pairs are repeated, with their weight split evenly across the repeats."""
    n_repeats = np.ceil(np.sqrt(weights)).astype(np.int64)
    samples = np.repeat(np.arange(len(weights), dtype=np.int32), n_repeats)
    rng.shuffle(samples)
    batches = np.array_split(
        samples, min(len(samples), max(_MIN_BATCHES, len(samples) // _BATCH_PAIRS))
    )
    noise = contexts.weights**0.75
    negatives = rng.choice(
        len(noise), (len(batches), _SHARED_NEGATIVES), p=noise / noise.sum()
    )
    sample_weights = (weights / n_repeats).astype(np.float32)[:, None]
    words.squares[:] = contexts.squares[:] = 0
    for batch, negative_rows in zip(batches, negatives):
        word_rows = words.of_pair.take(batch)
        context_rows = contexts.of_pair.take(batch)
        word = words.values.take(word_rows, axis=0)
        context = contexts.values.take(context_rows, axis=0)
        negative = contexts.values[negative_rows]
        batch_weights = sample_weights.take(batch, axis=0)
        pos_grad = (
            _sigmoid(np.einsum("ij,ij->i", word, context))[:, None] - 1
        ) * batch_weights
        neg_grad = (
            _sigmoid(word @ negative.T)
            * batch_weights
            * (NEGATIVES_PER_PAIR / _SHARED_NEGATIVES)
        )
        words.descend(
            word_rows, pos_grad * context + neg_grad @ negative, learning_rate
        )
        contexts.descend(
            np.append(context_rows, negative_rows),
            np.vstack([pos_grad * word, neg_grad.T @ word]),
            learning_rate,
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _average_vectors(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Compute each vector's weighted average across blocks. Fixed-point rounding makes the sum order-independent."""
    ids = _unpack_arrays(parcels["ids"], np.int64)
    weights = _unpack_arrays(parcels["weights"], np.float64)
    matrices = [
        flat.reshape(len(block_ids), -1)
        for block_ids, flat in zip(ids, _unpack_arrays(parcels["vectors"], np.float32))
    ]
    all_ids = np.concatenate(ids)
    all_weights = np.concatenate(weights)
    order = np.lexsort((all_weights, all_ids))
    unique_ids, starts = np.unique(all_ids[order], return_index=True)
    total_weights = np.add.reduceat(all_weights[order], starts)
    sums = np.zeros((len(unique_ids), matrices[0].shape[1]))
    for block_ids, block_weights, vectors in zip(ids, weights, matrices):
        for batch in _iter_batch_slices(len(block_ids)):
            indices = np.searchsorted(unique_ids, block_ids[batch])
            sums[indices] += np.rint(
                vectors[batch]
                * (block_weights[batch] / total_weights[indices])[:, None]
                * 2**30
            )
    sums /= 2**30
    return unique_ids, sums.astype(np.float32)


def _build_replies(parcels: pa.Table) -> pa.Table:
    """Build a reply for each block containing the cross-block averages of the vectors it sent."""
    unique_ids, means = _average_vectors(parcels)
    headers = zip(*parcels.select(["route", "role", "shard"]).to_pydict().values())
    return pa.concat_tables(
        _build_message(
            *header, ids, np.zeros(0), means[np.searchsorted(unique_ids, ids)]
        )
        for header, ids in zip(headers, _unpack_arrays(parcels["ids"], np.int64))
    )


def _build_vector_table(parcels: pa.Table) -> pa.Table:
    ids, means = _average_vectors(parcels)
    return pa.table({"id": ids, "vector": to_lists(means)})
