"""Distributed running totals over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, spark_partition_id, when

from textduet.cluster import checkpoint


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the 1-based row number ``place``, and ``running_<col>`` and ``total_<col>`` for each of ``sum_cols``.

    A window per group would sort a whole group in one task. Instead, rows are range-partitioned into
    blocks of similar size. Each block is summed independently and offset by the totals of the preceding
    blocks, so the per-group window only processes one row per block.

    ``group_cols`` must not be null, and ``order_by`` must have no ties within a group.
    """
    block_keys = [*group_cols, "_block"]
    # Range boundaries are sampled. Checkpoint so that both uses below see the same blocks.
    blocks = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    sum_inputs = {
        "place": lit(1),
        **{f"running_{name}": col(name) for name in sum_cols},
    }

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocks.groupBy(*block_keys)
        .agg(*[F.sum(value).alias(name) for name, value in sum_inputs.items()])
        .select(
            *block_keys,
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_before_{name}"
                )
                for name in sum_inputs
            ],
            *[
                F.sum(f"running_{name}").over(group_window).alias(f"total_{name}")
                for name in sum_cols
            ],
        )
    )

    # Partition by block id; hash partitioning would distribute the blocks unevenly across tasks.
    n_blocks = max(1, blocks.rdd.getNumPartitions())
    blocks, offsets = (
        side.repartitionById(n_blocks, "_block") for side in (blocks, offsets)
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = blocks.withColumns(
        {name: F.sum(value).over(running_window) for name, value in sum_inputs.items()}
    )
    return local_sums.join(offsets, block_keys).select(
        *df.columns,
        *[(col(name) + col(f"_before_{name}")).alias(name) for name in sum_inputs],
        *[f"total_{name}" for name in sum_cols],
    )


def with_bin_index(
    df: DataFrame, edges_col: str, value: Column, max_edges: int
) -> DataFrame:
    """Add ``at``: the index of the last edge <= ``value`` in the ascending array ``edges_col``, or 0 if none.

    Uses a binary search, unrolled for arrays of up to ``max_edges`` elements so that Spark can compile it.
    """
    bin_index = col("at")
    df = df.withColumn("at", lit(0))
    for bit in reversed(range(max_edges.bit_length())):
        candidate = bin_index + 2**bit
        df = df.withColumn(
            "at",
            when(get(edges_col, candidate) <= value, candidate).otherwise(bin_index),
        )
    return df
