"""Global row numbering and ranking without a single-partition sort."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from textduet.cluster import ScratchSpace


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str | Column],
    keep_cols: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``keep_cols`` and ``place``, the zero-based global row index when sorted by ``order_by``."""
    staged = scratch.table(
        _range_partition_and_sort(df, order_by).select(*keep_cols, "_range", "_row"),
        "places",
    )
    return staged.select(
        *keep_cols, _global_row_index(_collect_partition_stats(staged))
    )


def with_dense_rank(
    df: DataFrame, key_cols: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Replace the non-null ``key_cols`` with ``name``, their one-based dense rank.

    The remaining columns act as tie-breakers, which spreads even a hot key across many tasks.
    """
    other_cols = [name for name in df.columns if name not in key_cols]

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_distinct, last_key = 0, None
        for batch in batches:
            keys = batch.select(key_cols).to_struct_array()
            key_changed = reduce(
                pc.or_,
                (pc.not_equal(column[1:], column[:-1]) for column in keys.flatten()),
            )
            ranks = n_distinct + np.cumsum(
                np.append(
                    keys[0].as_py() != last_key,
                    key_changed.to_numpy(zero_copy_only=False),
                )
            )
            n_distinct, last_key = ranks[-1], keys[-1].as_py()
            indices = np.arange(len(batch))
            boundary_keys = keys.take(
                pa.array(indices, mask=(0 < indices) & (indices < len(batch) - 1))
            )
            yield batch.drop_columns(key_cols).append_column(
                "name", pa.array(ranks)
            ).append_column("_edge", boundary_keys)

    sorted_df = _range_partition_and_sort(df, [*key_cols, *other_cols])
    key_type = StructType(
        [StructField(name, df.schema[name].dataType) for name in key_cols]
    )
    schema = (
        StructType(list(sorted_df.drop(*key_cols).schema))
        .add("name", LongType())
        .add("_edge", key_type)
    )
    staged = scratch.table(sorted_df.mapInArrow(rank_partition, schema), "names")

    # Keys are stored only at batch boundaries, to detect when a partition starts with the previous one's last key.
    partition_stats = _collect_partition_stats(
        staged.filter(col("_edge").isNotNull()),
        F.min("_edge"),
        F.max("_edge"),
        F.max("name"),
    )
    offsets, total, previous_key = {}, 0, None
    for partition_id, _, _, first_key, last_key, n_distinct in partition_stats:
        offsets[partition_id] = total - (first_key == previous_key)
        total = offsets[partition_id] + n_distinct
        previous_key = last_key
    return staged.select(
        *other_cols, (col("name") + _partition_offset(offsets)).alias("name")
    )


def with_running_count(
    df: DataFrame,
    order_by: Sequence[str],
    flag_col: str,
    keep_cols: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``keep_cols``, ``flag_col``, ``place`` and ``running``, the inclusive running count of flagged rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [0]
        for batch in batches:
            counts = counts[-1] + np.cumsum(
                batch[flag_col].to_numpy(zero_copy_only=False)
            )
            yield batch.append_column("running", pa.array(counts))

    sorted_df = _range_partition_and_sort(df, order_by).select(
        *keep_cols, flag_col, "_range", "_row"
    )
    schema = StructType(list(sorted_df.schema)).add("running", LongType())
    staged = scratch.table(
        sorted_df.mapInArrow(count_partition, schema), "running-counts"
    )
    partition_stats = _collect_partition_stats(staged, F.max("running"))
    offsets = {}
    total = 0
    for partition_id, _, _, count in partition_stats:
        offsets[partition_id], total = total, total + count
    return staged.select(
        *keep_cols,
        flag_col,
        _global_row_index(partition_stats),
        (col("running") + _partition_offset(offsets)).alias("running"),
    )


def collect_ordered_list(value_col: str, position_col: str) -> Column:
    """Collect the values of a small group into a list ordered by ``position_col``."""
    return sort_array(collect_list(struct(position_col, value_col)))[value_col]


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and sort rows. The bounds are sampled, so materialize the result before reading it twice."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumns(
        {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    )


def _collect_partition_stats(staged: DataFrame, *agg_exprs: Column) -> list[Row]:
    """Collect one row of statistics per partition, ordered by partition id."""
    return sorted(
        staged.groupBy("_range").agg(F.min("_row"), F.max("_row"), *agg_exprs).collect()
    )


def _global_row_index(partition_stats: list[Row]) -> Column:
    offsets, total = {}, 0
    for partition_id, first_row, last_row, *_ in partition_stats:
        offsets[partition_id] = total - first_row
        total += last_row - first_row + 1
    return (col("_row") + _partition_offset(offsets)).alias("place")


def _partition_offset(offsets: dict[int, int]) -> Column:
    dense_offsets = [
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    ]
    return from_json(lit(str(dense_offsets)), "array<long>")[col("_range")]
