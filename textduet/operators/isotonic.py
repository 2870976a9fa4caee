"""Isotonic regression of binary labels on scores, for any number of groups at once.

Uses a parallel pool adjacent violators algorithm (PAVA). Scores pooled within a score range are also
pooled in the global solution, so ranges are solved in parallel and then merged hierarchically. The pools
of a range have strictly increasing positive rates, so n rows produce at most about n^(2/3) pools.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from textduet.cluster import checkpoint
from textduet.operators.curves import filter_labelled
from textduet.operators.joins import join_lookup
from textduet.operators.ordering import with_bin_index

RANGES_PER_MERGE = 256


def fit_isotonic(
    scored: DataFrame, by: Sequence[str], ranges_per_merge: int = RANGES_PER_MERGE
) -> DataFrame:
    """Fit a non-decreasing calibration map per group and return its knots (``score``, ``calibrated``).

    Rows not labelled 0 or 1 are ignored.
    """
    counts = filter_labelled(scored).groupBy(*by, col("score").alias("low"))
    counts = counts.agg(
        F.max("score").alias("high"),
        count_if(col("label") == 1).alias("positives"),
        count("*").alias("n_rows"),
    )
    pools = checkpoint(
        counts.repartitionByRange(*by, "low").withColumn("range", spark_partition_id())
    )
    n_ranges = pools.rdd.getNumPartitions()
    pools = pools.groupBy(*by, "range").applyInArrow(
        _pool_adjacent_violators, pools.schema
    )
    while n_ranges > 1:
        n_ranges = -(-n_ranges // ranges_per_merge)
        merged = pools.withColumn(
            "range", (col("range") / ranges_per_merge).cast("int")
        )
        pools = merged.groupBy(*by, "range").applyInArrow(
            _pool_adjacent_violators, merged.schema
        )
    endpoints = explode(array_distinct(array("low", "high"))).alias("score")
    return pools.select(
        *by, endpoints, (col("positives") / col("n_rows")).alias("calibrated")
    )


def apply_isotonic(scored: DataFrame, knots: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``calibrated`` by linear interpolation between each group's knots.

    Out-of-range scores are clipped to the nearest knot. Groups without knots get null.
    """
    maps = knots.groupBy(*by).agg(
        sort_array(collect_list(struct("score", "calibrated"))).alias("knots")
    )
    maps = maps.select(
        *by, col("knots.score").alias("edges"), col("knots.calibrated").alias("values")
    )
    max_knots = maps.agg(F.max(size("edges"))).first()[0] or 0
    score, bin_index = col("score"), col("at")
    (x0, x1), (y0, y1) = (
        (get(name, bin_index), get(name, bin_index + 1)) for name in ("edges", "values")
    )
    delta = when(score > x0, (y1 - y0) * ((score - x0) / (x1 - x0)))
    binned = with_bin_index(
        join_lookup(scored, maps, by, "left"), "edges", score, max_knots
    )
    return binned.select(
        *scored.columns, (y0 + coalesce(delta, lit(0.0))).alias("calibrated")
    )


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    """Merge adjacent pools until their positive rates are strictly increasing."""
    pools = pools.sort_by("low")
    low, high, positives, n_rows = (
        pools[name].to_numpy() for name in ("low", "high", "positives", "n_rows")
    )
    while len(
        starts := np.flatnonzero(np.diff(positives / n_rows, prepend=-1) > 0)
    ) < len(low):
        low, high = low[starts], np.maximum.reduceat(high, starts)
        positives = np.add.reduceat(positives, starts)
        n_rows = np.add.reduceat(n_rows, starts)
    merged = {"low": low, "high": high, "positives": positives, "n_rows": n_rows}
    return pa.table(
        {name: merged.get(name, pools[name][: len(low)]) for name in pools.column_names}
    )
