"""A persisted table that merges incoming batches by key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textduet.sources import filesystem
from textduet.sources.versions import VersionedFolder, read_paths

SMALL_TABLE_BYTES = 64 * 2**20
MAX_DELTAS = 64


class MergedTable:
    """A Parquet table whose rows are reduced by ``combine``, for example to one row per key.

    ``combine`` maps rows of ``schema`` to rows of ``schema`` and must be independent of batch
    boundaries, as with sums or last-write-wins. A batch may omit the columns that ``combine`` derives.

    A small table is rewritten on each merge (copy-on-write). For a large table that would cost a full
    shuffle per batch, so batches are stored as deltas (merge-on-read) and compacted once their total
    size reaches half the base size or their count reaches ``max_deltas``. Versions written by this
    instance are deleted once they are superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        small_table_bytes: int = SMALL_TABLE_BYTES,
        max_deltas: int = MAX_DELTAS,
    ) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, root, may_replay=True)
        self._schema = schema
        self._combine = combine
        self._small_table_bytes = small_table_bytes
        self._max_deltas = max_deltas

    def read(self) -> DataFrame:
        """Return the table as of the last committed merge."""
        paths = self._folder.live_paths()
        return self._combine(self._scan(paths)) if len(paths) > 1 else self._scan(paths)

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch into the table. Replaying it with the same ``batch_id`` is idempotent."""
        paths = self._folder.live_paths(before=batch_id)
        should_compact = self._is_due_for_rewrite(paths)
        existing_df = self._scan(paths if should_compact else [])
        with self._folder.new_version(batch_id, is_delta=not should_compact) as path:
            self._combine(
                existing_df.unionByName(batch_df, allowMissingColumns=True)
            ).write.parquet(path)
        if should_compact:
            self._folder.remove_own_superseded()

    def _scan(self, paths: list[str]) -> DataFrame:
        return read_paths(self._spark, self._schema, paths)

    def _is_due_for_rewrite(self, paths: list[str]) -> bool:
        if not paths or len(paths) > self._max_deltas:
            return True
        base_size, *delta_sizes = (
            filesystem.size_in_bytes(self._spark, path) for path in paths
        )
        return base_size <= self._small_table_bytes or 2 * sum(delta_sizes) >= base_size
