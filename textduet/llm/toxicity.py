"""A toxicity classifier on character n-grams, with features scaled by naive Bayes log-count ratios.

Features are binary indicators of hashed n-grams. Each is scaled by the log ratio of its frequency in
toxic texts to its frequency in clean texts, and a logistic regression is trained on the scaled features
(Wang and Manning, "Baselines and bigrams", 2012). The scaling weakens regularization on discriminative
n-grams, so a few insults can determine the prediction even in a long text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count_if, xxhash64

from textduet.cluster import ScratchSpace
from textduet.functions.numeric import hash_to_uniform
from textduet.llm.documents import deduplicate_rows, text_or_empty
from textduet.llm.elastic_net import fit_logistic
from textduet.llm.parcels import (
    Parcel,
    shuffle_and_apply,
    map_rows,
    pack_columns,
    unpack_columns,
)

NGRAM_SIZES = (3, 4, 5, 6)
MAX_FIT_ROWS = 40_000
PENALTY = 3e-4
L1_SHARE = 0.2
THRESHOLD = 0.5

_SLOT_BITS = 21
_N_RANGES = 16
_STARTING_SLOTS = 2048
# Buckets whose gradient is just below the L1 penalty also enter the active set, which saves refits.
_NEARLY = 0.8
# Errors are summed as fixed-point integers, so the totals do not depend on summation order.
_ERROR_UNITS = 2**24
# The 32-bit FNV prime and the 32-bit golden ratio constant.
_ROLL = np.uint32(0x01000193)
_MIX = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose log-odds are ``intercept`` plus the ``weights`` of a text's hash buckets (``slots``)."""

    sizes: Sequence[int]
    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts have no n-grams."""

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            weight_sums = np.array(
                [
                    self.weights[indices].sum()
                    for indices in _extract_feature_indices(
                        texts, self.slots, self.sizes
                    )
                ]
            )
            return pa.array(_sigmoid(self.intercept + weight_sums))

        return probability(text)


def fit_toxicity(
    labelled: DataFrame,
    ngram_sizes: Sequence[int] = NGRAM_SIZES,
    max_fit_rows: int = MAX_FIT_ROWS,
    penalty: float = PENALTY,
    l1_share: float = L1_SHARE,
) -> ToxicityModel:
    """Train on the ``text`` and ``toxic`` columns, skipping rows whose label is null or not 0 or 1.

    Rows are deduplicated by text and label, and the log-count ratios are computed over all of them. The
    regression considers every hash bucket and is fitted on about ``max_fit_rows`` rows, sampled by text
    hash. If either class is missing, every text gets the same score: the smoothed fraction of toxic rows,
    which is 1/3 for empty input.
    """
    rows = labelled.filter(col("toxic").isin(0, 1)).select(
        text_or_empty().alias("text"), col("toxic").cast("int")
    )
    examples = deduplicate_rows(rows)
    counts, n_rows = _aggregate_by_bucket(examples, ngram_sizes)
    if not n_rows.all():
        return _fit_intercept_only(rows, ngram_sizes)
    frequencies = (counts + (n_rows / n_rows.max())[:, None]) / n_rows[:, None]
    log_ratios = np.log(frequencies[1] / frequencies[0])

    sample = examples.filter(
        hash_to_uniform(col("text"), "toxicity fit") < max_fit_rows / int(n_rows.sum())
    )
    with ScratchSpace(rows.sparkSession) as scratch:
        sample = scratch.table(sample, "examples")
        if sample.select("toxic").distinct().count() < 2:
            return _fit_intercept_only(rows, ngram_sizes)
        return _fit_all_buckets(sample, log_ratios, ngram_sizes, penalty, l1_share)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score(col("text")) < threshold)


def hash_ngrams(text: str | None, ngram_sizes: Sequence[int]) -> np.ndarray:
    """Return the hash bucket of every n-gram in the lowercased text, padded with a space at both ends."""
    code_points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), "<u4")
    hashes, buckets = code_points, []
    for size in range(1, max(ngram_sizes) + 1):
        if size in ngram_sizes:
            buckets.append(hashes * _MIX >> np.uint32(32 - _SLOT_BITS))
        hashes = hashes[:-1] * _ROLL ^ code_points[size:]
    return np.concatenate(buckets)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _build_slot_lookup(buckets: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps a text's buckets to distinct indices in the sorted ``buckets``, skipping misses."""
    is_selected = np.zeros(2**_SLOT_BITS, bool)
    is_selected[buckets] = True
    return lambda text_buckets: np.searchsorted(
        buckets, _distinct(text_buckets[is_selected.take(text_buckets)])
    ).astype(np.int32)


def _extract_feature_indices(
    texts: pa.Array, buckets: np.ndarray, ngram_sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield, for each text, the indices of the sorted ``buckets`` that occur in it."""
    lookup = _build_slot_lookup(buckets)
    for text in texts:
        yield lookup(hash_ngrams(text.as_py(), ngram_sizes))


def _aggregate_by_bucket(
    rows: DataFrame, ngram_sizes: Sequence[int], model: ToxicityModel | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-bucket and total row counts for each label, as fixed-size arrays.

    If ``model`` is given, each row is weighted by its prediction error. The error is computed in the same
    pass, since a separate scoring column would keep a second Python worker alive for every core.
    """
    n_buckets = 2**_SLOT_BITS
    range_size = math.ceil(2 * (n_buckets + 1) / _N_RANGES)

    def serialize_sums(range_id: int, sums: np.ndarray) -> Parcel:
        nonzero_indices = np.flatnonzero(sums)
        return Parcel(
            range_id,
            0,
            0,
            pack_columns([np.diff(nonzero_indices, prepend=0), sums[nonzero_indices]]),
        )

    def accumulate_sums(parcel: Parcel, sums: np.ndarray) -> None:
        index_deltas, values = unpack_columns(parcel.payload)
        sums[np.cumsum(index_deltas)] += values

    def compute_partial_sums(examples: Iterator[tuple[str, int]]) -> Iterator[Parcel]:
        sums = np.zeros((2, n_buckets + 1), np.int64)
        lookup = model and _build_slot_lookup(model.slots)
        for text, toxic in examples:
            text_buckets = hash_ngrams(text, ngram_sizes)
            row_weight = 1
            if model:
                score = _sigmoid(
                    model.intercept + model.weights[lookup(text_buckets)].sum()
                )
                row_weight = int(abs(score - toxic) * _ERROR_UNITS + 0.5)
            # NumPy fancy indexing increments a repeated bucket only once.
            sums[toxic][text_buckets] += row_weight
            sums[toxic, n_buckets] += row_weight
        if sums[:, n_buckets].any():
            for range_id in range(_N_RANGES):
                yield serialize_sums(
                    range_id, sums.ravel()[range_id * range_size :][:range_size]
                )

    def merge_partial_sums(
        range_id: int, parcels: Iterator[Parcel]
    ) -> Iterator[Parcel]:
        sums = np.zeros(range_size, np.int64)
        for parcel in parcels:
            accumulate_sums(parcel, sums)
        yield serialize_sums(range_id, sums)

    totals = np.zeros((2, n_buckets + 1), np.int64)
    for parcel in shuffle_and_apply(
        map_rows(rows.select("text", "toxic"), compute_partial_sums), merge_partial_sums
    ).collect():
        accumulate_sums(parcel, totals.ravel()[parcel.recipient * range_size :])
    return totals[:, :n_buckets], totals[:, n_buckets]


def _fit_intercept_only(rows: DataFrame, ngram_sizes: Sequence[int]) -> ToxicityModel:
    n_clean, n_toxic = rows.agg(
        *[count_if(col("toxic") == label) for label in (0, 1)]
    ).first()
    return ToxicityModel(
        ngram_sizes,
        np.zeros(0, np.uint32),
        np.zeros(0),
        math.log((n_toxic + 0.5) / (n_clean + 1)),
    )


def _fit_all_buckets(
    sample: DataFrame,
    log_ratios: np.ndarray,
    ngram_sizes: Sequence[int],
    penalty: float,
    l1_share: float,
) -> ToxicityModel:
    """Fit the regression over all buckets, using an active set to avoid holding every n-gram in memory.

    A zero weight is optimal if and only if the absolute loss gradient for that bucket is within the L1
    penalty (the KKT condition). After each fit, the executors compute the gradients of all buckets, and
    those with the largest join the active set. Only the active buckets of each text are collected for the
    next fit. This repeats until no inactive bucket violates the condition, with no cap on the set's size.
    """
    n_rows = sample.count()
    l1 = penalty * l1_share
    l2 = penalty * (1 - l1_share)
    model = _fit_intercept_only(sample, ngram_sizes)
    active_buckets = np.zeros(0, np.uint32)
    weights = np.zeros(len(log_ratios))
    while True:
        errors, _ = _aggregate_by_bucket(sample, ngram_sizes, model)
        abs_gradients = np.abs(log_ratios * (errors[0] - errors[1])) / (
            _ERROR_UNITS * n_rows
        )
        abs_gradients[active_buckets] = 0
        if abs_gradients.max() <= l1 and len(active_buckets):
            return model
        candidates = (
            np.flatnonzero(abs_gradients > _NEARLY * l1)
            if len(active_buckets)
            else np.arange(len(abs_gradients))
        )
        new_buckets = candidates[
            np.argsort(-abs_gradients[candidates], kind="stable")[
                : max(_STARTING_SLOTS, 3 * len(active_buckets))
            ]
        ]
        active_buckets = np.union1d(active_buckets, new_buckets).astype(np.uint32)
        warm_start = np.append(weights[active_buckets], model.intercept)
        coefficients = fit_logistic(
            *_collect_bucket_indicators(sample, active_buckets, ngram_sizes),
            log_ratios[active_buckets],
            warm_start,
            l1,
            l2,
        )
        weights[active_buckets], intercept = coefficients[:-1], float(coefficients[-1])
        nonzero_buckets = active_buckets[weights[active_buckets] != 0]
        model = ToxicityModel(
            ngram_sizes,
            nonzero_buckets,
            weights[nonzero_buckets] * log_ratios[nonzero_buckets],
            intercept,
        )


def _collect_bucket_indicators(
    rows: DataFrame, buckets: np.ndarray, ngram_sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each row's indices into ``buckets`` and its label, in an order independent of partitioning."""

    @arrow_udf("array<int>")
    def extract_indices(texts: pa.Array) -> pa.Array:
        return pa.array(
            _extract_feature_indices(texts, buckets, ngram_sizes), pa.list_(pa.int32())
        )

    table = rows.select(
        xxhash64("text").alias("hash"), "toxic", extract_indices("text").alias("held")
    ).toArrow()
    table = table.sort_by([("hash", "ascending"), ("toxic", "ascending")])
    return table["held"].to_numpy(), table["toxic"].to_numpy()
