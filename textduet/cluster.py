"""Cluster utilities: shared storage, checkpointing and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Self, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from textduet.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups and frequent size checks limit writer and reader memory, even for multi-megabyte values.
STAGING_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

T = TypeVar("T")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a folder that goes when Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = _get_local_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="textduet-", ignore_cleanup_errors=True)


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path on shared storage."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet: slower to write than :func:`checkpoint`, but far smaller and columnar."""
    return _write_and_read(rows, make_scratch_path(rows.sparkSession, prefix))


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**STAGING_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Context manager that tracks intermediate tables and deletes them on exit.

    Data read after the block must be materialized with :func:`stage_as_parquet` or :func:`checkpoint`.
    Within the block, Spark deletes each action's shuffle files as soon as the action completes.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._tables: list[tuple[DataFrame, str]] = []
        self._cleanup = session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")

    def __enter__(self) -> Self:
        self._cleanup.__enter__()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.__exit__(None, None, None)
        self.release(*(table for table, _ in self._tables))

    def table(self, rows: DataFrame, prefix: str) -> DataFrame:
        """Materialize ``rows`` as Parquet in a new directory on shared storage."""
        path = make_scratch_path(self._spark, prefix)
        table = _write_and_read(rows, path)
        self._tables.append((table, path))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables created by :meth:`table` early, once they are no longer needed."""
        for table, path in self._tables:
            if any(table is released for released in tables):
                filesystem.remove(self._spark, path)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it has too few splits.

    Text processing costs far more per byte than Spark's split size assumes. An input that already
    uses most cores is returned unchanged, so large tables never incur this shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def release_memory() -> None:
    """Release unused memory to the OS. Reused Python workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
