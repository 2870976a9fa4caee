"""Tests for the skip-gram word vector training schedule."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import create_dataframe
from textduet.models import skipgram

PAIR_SCHEMA = "word long, context long, weight double"


def test_small_input_is_trained_in_four_blocks_per_epoch(spark, monkeypatch, tmp_path):
    make_trainer = skipgram._trainer

    def make_recording_trainer(size: int, seed: int, epoch: int):
        train = make_trainer(size, seed, epoch)

        def record_and_train(pairs: pa.Table, messages: pa.Table) -> pa.Table:
            (tmp_path / f"{epoch}-{pairs['block'][0]}").write_text(str(len(pairs)))
            return train(pairs, messages)

        return record_and_train

    monkeypatch.setattr(skipgram, "_trainer", make_recording_trainer)
    pairs_df = create_dataframe(
        spark,
        [(word, context, 1.0) for word in range(6) for context in range(6)],
        PAIR_SCHEMA,
    )
    assert sorted(
        row.id for row in skipgram.train_vectors(pairs_df, 4, 1).collect()
    ) == list(range(6))
    calls = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert calls == {
        f"{epoch}-{block}": "9"
        for epoch in range(skipgram.N_PASSES)
        for block in range(4)
    }


@pytest.mark.parametrize("pairs", [[], [(7, 7, 1.0)]])
def test_training_handles_empty_blocks(spark, pairs):
    assert skipgram.train_vectors(
        create_dataframe(spark, pairs, PAIR_SCHEMA), 4, 1
    ).count() == len(pairs)


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_average_vectors_peak_memory_is_below_input_size():
    ids = np.arange(5000)
    ones = np.ones((5000, 50), np.float32)
    messages = [
        skipgram._build_message(
            block, 0, 0, ids, np.full(5000, block + 1.0), block * ones
        )
        for block in range(16)
    ]
    message_table = pa.concat_tables(messages)
    assert (
        measure_peak_memory(lambda: skipgram._average_vectors(message_table))
        < 16 * ones.nbytes
    )
    np.testing.assert_allclose(skipgram._average_vectors(message_table)[1], 10 * ones)


def test_initialize_vectors_has_low_memory_overhead():
    ids = np.arange(-50_000, 50_000)
    assert measure_peak_memory(
        lambda: skipgram.initialize_vectors(ids, 50, 1)
    ) < 1.5 * 4 * 50 * len(ids)
    np.testing.assert_array_equal(
        skipgram.initialize_vectors(ids, 50, 1)[-3:],
        skipgram.initialize_vectors(ids[-3:], 50, 1),
    )


def test_each_block_receives_its_averaged_vectors_in_one_row_per_shard():
    messages = [
        skipgram._build_message(
            block, 0, 0, np.array(ids), np.ones(2), np.full((2, 1), block, np.float32)
        )
        for block, ids in enumerate([[4, 8], [8, 12]])
    ]
    replies = skipgram._build_replies(pa.concat_tables(messages))
    assert replies["route"].to_pylist() == [0, 1]
    assert [
        vectors.tolist()
        for vectors in skipgram._unpack_arrays(replies["vectors"], np.float32)
    ] == [[0, 0.5], [0.5, 1]]


@pytest.mark.parametrize("rows", [[3], [5, 1, 2], [4, 4, 4], [9, 2, 9, 7, 2, 9, 0]])
def test_gradients_are_summed_by_row(rows):
    rows, gradients = np.array(rows), np.arange(
        2 * len(rows), dtype=np.float32
    ).reshape(-1, 2)
    unique_rows, sums = skipgram._sum_gradients_by_row(rows, gradients)
    assert unique_rows.tolist() == sorted(set(rows))
    np.testing.assert_array_equal(
        sums, [gradients[rows == row].sum(axis=0) for row in unique_rows]
    )


def test_frequent_pairs_use_bounded_memory_per_training_sample():
    word, context = np.divmod(np.arange(10_000), 100)
    columns = {"word": word, "context": context, "weight": np.full(10_000, 100.0**2)}
    pairs = pa.table(
        {**columns, "block": np.zeros(10_000, int), "n_shards": np.ones(10_000, int)}
    )
    empty_messages = skipgram._build_message(0, 0, 0, word, word, word).slice(0, 0)
    train = skipgram._trainer(4, 1, 0)
    assert train(pairs, empty_messages) == train(
        pairs.take(np.arange(10_000)[::-1]), empty_messages
    )
    assert measure_peak_memory(lambda: train(pairs, empty_messages)) < 8 * 100 * len(
        pairs
    )
