"""Helpers for streaming files into persisted tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from textduet.cluster import session_setting
from textduet.sources import filesystem

# Limit each micro-batch to a few input splits per core, regardless of backlog size.
BATCH_BYTES_PER_CORE = 512 * 2**20

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream with a declared schema."""
    path = str(path)
    if filesystem.is_file(spark, path):
        # The file source accepts only directories and glob patterns, so convert the file name to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    if files_per_batch:
        rate_limit_options = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit_options = {
            "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
        }
    # Raise maxFileAge: by default Spark ignores files more than a week older than the latest file.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **rate_limit_options)
        .parquet(path)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, regardless of how late duplicates arrive.

    A streaming ``dropDuplicates`` would send all copies of a row to one task. Partial aggregation merges
    them before the shuffle instead. The state tracks each row's first and last batch timestamps, and
    the row is emitted only when they are equal. State is never evicted, so keep the rows narrow.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def run_available_now(
    writer: DataStreamWriter, spark: SparkSession, checkpoint_dir: str
) -> None:
    """Process all data that has arrived since the last run, then stop.

    Unless the session configures another provider, RocksDB keeps state on executor disks rather than the heap.
    """
    with session_setting(
        spark,
        _STATE_STORE_PROVIDER_KEY,
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_STATE_STORE_PROVIDER),
    ):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def run_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Pass each new micro-batch and its ID to ``write_batch``, which must be idempotent on replay."""
    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(write_batch),
        stream.sparkSession,
        checkpoint_dir,
    )
