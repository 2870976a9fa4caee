"""Tests for shard balance, contiguous positions and minimal data movement on rebalancing."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from textduet.llm.sharding import SlotMapStore, assign_shards, write_shards


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(
        spark,
        [
            (doc_id, "é" * (doc_id % 97) if doc_id % 3 else "one hot text")
            for doc_id in range(3000)
        ],
    )


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(
    spark, docs, tmp_path
):
    slot_map = SlotMapStore(spark, str(tmp_path)).rebalance(docs, 7)
    assigned_df = assign_shards(docs, slot_map).select(
        "doc.doc_id", "size", "shard", "position"
    )
    shards = assigned_df.toPandas().groupby("shard")
    assert (
        list(shards.groups) == list(range(7))
        and shards["size"].sum().max() < 1.01 * shards["size"].sum().min()
    )
    assert all(sorted(shard.position) == list(range(len(shard))) for _, shard in shards)
    assert_rows(
        assign_shards(docs.repartition(5), slot_map).select(
            "doc.doc_id", *assigned_df.columns[1:]
        ),
        collect_tuples(assigned_df),
    )


def test_rebalance_updates_stored_slot_map_incrementally(spark, docs, tmp_path):
    initial, unchanged, scaled_up, scaled_down = (
        SlotMapStore(spark, str(tmp_path)).rebalance(docs, n_shards)
        for n_shards in (7, 7, 8, 7)
    )
    assert [initial.version, scaled_down.version] == [0, 3] and SlotMapStore(
        spark, str(tmp_path)
    ).current() == scaled_down
    assert (
        unchanged.shard_of_slot == initial.shard_of_slot
        and max(scaled_down.shard_of_slot) == 6
    )
    assignments = assign_shards(docs, scaled_up).drop("doc").toPandas()
    has_moved = (
        assignments.shard != np.array(initial.shard_of_slot)[assignments.virtual_slot]
    )
    assert assignments["size"][has_moved].sum() / assignments[
        "size"
    ].sum() == pytest.approx(1 / 8, abs=0.02)
    assert (
        assignments.groupby("shard")["size"].sum().std()
        < 0.01 * assignments["size"].sum() / 8
    )


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs = create_documents_df(spark, make_edge_case_rows())
    write_shards(
        docs,
        SlotMapStore(spark, f"{tmp_path}/map").rebalance(docs, 3),
        f"{tmp_path}/shards",
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards").select(
        "doc.doc_id", "doc.text", "size", "doc.shard"
    )
    assert_rows(
        written_df,
        [
            (doc_id, text, len((text or "").encode()) + 16, "extra")
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_empty_table_produces_balanced_slot_map(spark, tmp_path):
    docs = create_documents_df(spark, [])
    store = SlotMapStore(spark, str(tmp_path))
    slot_map = store.rebalance(docs, 4)
    assert (
        np.bincount(slot_map.shard_of_slot).tolist() == [1024] * 4
        and assign_shards(docs, slot_map).count() == 0
    )
    with pytest.raises(ValueError, match="n_shards"):
        store.rebalance(docs, 5000)
