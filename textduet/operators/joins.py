"""Lookup joins for large DataFrames with potentially skewed join keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from textduet.cluster import checkpoint, get_shuffle_partitions

BROADCAST_LIMIT_KEY = "spark.textduet.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32
# Salt buckets hash to arbitrary partitions, so several per partition are needed to balance the load.
_SALT_BUCKETS_PER_PARTITION = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size from its JSON-serialized size. Triggers a full scan."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``lookup``, which must have one row per join key.

    The lookup is checkpointed and its size estimated. Up to ``spark.textduet.maxBroadcastBytes`` it is
    broadcast to avoid shuffling ``rows``. Otherwise both sides are shuffled, with hot keys salted.
    """
    lookup = checkpoint(lookup)
    if estimate_size_bytes(lookup) <= get_broadcast_limit(rows.sparkSession):
        return rows.join(broadcast(lookup), list(keys), how)
    return _salted_join(rows, lookup, list(keys), how)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join by splitting each hot key into salt buckets and replicating its lookup row once per bucket."""
    n_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    key_counts = checkpoint(rows.groupBy(*keys).agg(count("*").alias("_size")))
    bucket_size = (key_counts.agg(F.sum("_size")).first()[0] or 0) // n_buckets + 1
    # Fewer than n_buckets keys can exceed bucket_size, which bounds the broadcast size.
    hot_keys = broadcast(key_counts.filter(col("_size") > bucket_size))
    n_salts = coalesce(ceil(col("_size") / bucket_size), lit(1))

    # Hashing the partition id spreads out duplicate rows. Null keys never match, so they can take any salt.
    has_null_key = reduce(operator.or_, map(isnull, keys))
    salt = pmod(
        F.hash(spark_partition_id(), *rows.columns),
        when(has_null_key, n_buckets).otherwise(n_salts),
    )
    salted_rows = rows.join(hot_keys, keys, "left").select(
        *rows.columns, salt.alias("_salt")
    )
    all_salts = explode(sequence(lit(0), n_salts - 1))
    replicated_lookup = lookup.join(hot_keys, keys, "left").select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")
