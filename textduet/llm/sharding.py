"""Sharding with a fixed number of virtual slots.

A record's slot is a hash of its id and never changes. Only the small slot-to-shard map does: it is
balanced by each slot's byte size, versioned, and updated incrementally when the data or the number
of shards changes, which limits data movement.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from textduet.llm.documents import text_or_empty
from textduet.sources import filesystem
from textduet.sources.versions import VersionedFolder

N_SLOTS = 4096
RECORD_OVERHEAD_BYTES = 16
TOLERANCE = 0.002


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map: ``shard_of_slot[slot]`` is a shard id from 0 to ``n_shards - 1``."""

    version: int
    n_shards: int
    shard_of_slot: list[int]


class SlotMapStore:
    """Versioned storage for a slot map, under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folder = VersionedFolder(spark, root)

    def current(self) -> SlotMap | None:
        """Return the latest committed version, or ``None`` if there is none."""
        if not self._folder.has_version():
            return None
        return SlotMap(
            **json.loads(
                filesystem.read_text(
                    self._folder.spark, f"{self._folder.current()}/map.json"
                )
            )
        )

    def rebalance(
        self,
        docs: DataFrame,
        n_shards: int,
        n_slots: int = N_SLOTS,
        tolerance: float = TOLERANCE,
    ) -> SlotMap:
        """Publish a new version that balances ``docs`` across ``n_shards`` shards by byte size.

        ``n_slots`` applies only to the first version. Slots are reassigned until the largest and smallest
        shards differ by at most ``tolerance`` times the mean size, or no single move improves the balance.
        """
        previous = self.current()
        shard_of_slot = (
            np.array(previous.shard_of_slot) if previous else np.full(n_slots, n_shards)
        )
        if not 1 <= n_shards <= len(shard_of_slot):
            raise ValueError(
                f"n_shards must be between 1 and the number of slots, {len(shard_of_slot)}"
            )
        slot_sizes = _aggregate_by_slot(docs, len(shard_of_slot), F.sum(record_size()))
        shard_of_slot = _rebalance_shards(
            _assign_orphaned_slots(shard_of_slot, slot_sizes, n_shards),
            slot_sizes,
            n_shards,
            tolerance,
        )
        updated = SlotMap(
            previous.version + 1 if previous else 0, n_shards, shard_of_slot.tolist()
        )
        with self._folder.new_version(updated.version, is_delta=True) as path:
            filesystem.create_text(
                self._folder.spark, f"{path}/map.json", json.dumps(asdict(updated))
            )
        return updated


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null) plus a fixed per-record overhead."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def virtual_slot(n_slots: int) -> Column:
    """Hash a record's id to a slot, falling back to its text if the id is null."""
    key_hash = when(col("doc_id").isNull(), xxhash64("text")).otherwise(
        xxhash64("doc_id")
    )
    return pmod(key_hash, lit(n_slots)).cast("int")


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return each row as the struct ``doc``, with its ``size``, ``virtual_slot``, ``shard`` and ``position``.

    Positions are contiguous from 0 within each shard, ordered by slot, id and text hash. Sorting is
    per slot, never per shard. Duplicate rows are preserved and get adjacent positions. A text larger
    than the target shard size is not split, so its shard is larger than the others.
    """
    shard_of_slot = np.array(slot_map.shard_of_slot)
    row_counts = _aggregate_by_slot(docs, len(shard_of_slot), count("*"))
    slot_offsets = np.zeros_like(row_counts)
    for shard in range(slot_map.n_shards):
        in_shard = shard_of_slot == shard
        slot_offsets[in_shard] = np.cumsum(row_counts[in_shard]) - row_counts[in_shard]

    slot = col("virtual_slot")
    index_in_slot = (
        row_number().over(Window.partitionBy(slot).orderBy("doc_id", "tie_break")) - 1
    )
    return docs.select(
        struct("*").alias("doc"),
        "doc_id",
        xxhash64("text").alias("tie_break"),
        record_size().alias("size"),
        virtual_slot(len(shard_of_slot)).alias("virtual_slot"),
    ).select(
        "doc",
        "size",
        slot,
        lit(shard_of_slot.astype(np.int32))[slot].alias("shard"),
        (lit(slot_offsets)[slot] + index_in_slot).alias("position"),
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file holding a range of positions."""
    partitioned = assign_shards(docs, slot_map).repartitionByRange("shard", "position")
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _aggregate_by_slot(docs: DataFrame, n_slots: int, agg_expr: Column) -> np.ndarray:
    values = np.zeros(n_slots, np.int64)
    for slot, value in docs.groupBy(virtual_slot(n_slots)).agg(agg_expr).collect():
        values[slot] = value
    return values


def _assign_orphaned_slots(
    shard_of_slot: np.ndarray, slot_sizes: np.ndarray, n_shards: int
) -> np.ndarray:
    """Assign slots without a shard to the smallest shard, largest first. Empty slots are assigned round-robin."""
    shard_of_slot = shard_of_slot.copy()
    shard_sizes = np.bincount(shard_of_slot, slot_sizes, n_shards)[:n_shards]
    orphaned_slots = np.flatnonzero(shard_of_slot >= n_shards)
    for i, slot in enumerate(
        orphaned_slots[np.argsort(-slot_sizes[orphaned_slots], kind="stable")]
    ):
        shard_of_slot[slot] = shard_sizes.argmin() if slot_sizes[slot] else i % n_shards
        shard_sizes[shard_of_slot[slot]] += slot_sizes[slot]
    return shard_of_slot


def _rebalance_shards(
    shard_of_slot: np.ndarray, slot_sizes: np.ndarray, n_shards: int, tolerance: float
) -> np.ndarray:
    """Greedily move slots to the smallest shard, choosing whichever most reduces the sum of squared shard sizes."""
    shard_of_slot = shard_of_slot.copy()
    while True:
        shard_sizes = np.bincount(shard_of_slot, slot_sizes, n_shards)
        gain = slot_sizes * (
            shard_sizes[shard_of_slot] - shard_sizes.min() - slot_sizes
        )
        if gain.max() <= 0 or np.ptp(shard_sizes) <= tolerance * shard_sizes.mean():
            return shard_of_slot
        shard_of_slot[gain.argmax()] = shard_sizes.argmin()
