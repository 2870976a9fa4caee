"""Connected components by randomized contraction.

In each step every node merges into the node with the lowest random rank among itself and its
neighbours. This shrinks any graph by a constant factor in expectation, so even a long chain
needs only O(log n) steps (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). The number of edges never grows, and no step collects a node's neighbours in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from textduet.cluster import checkpoint, stage_as_parquet
from textduet.operators.joins import join_lookup
from textduet.operators.reshape import stack

LINKS_PER_CHUNK = 2_000_000


def find_connected_components(
    nodes: DataFrame, links: DataFrame, links_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Label each distinct ``node`` with the smallest node in its component and the component's size.

    ``links`` is an edge list with non-null bigint columns ``a`` and ``b``; direction and duplicates are ignored.
    The result has the columns ``node``, ``group_id`` and ``group_size``.
    """
    node_roots = _find_roots(links, links_per_chunk)
    components = node_roots.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    connected_nodes = join_lookup(node_roots, components, ["root"]).drop("root")
    singletons = nodes.select(
        "node", col("node").alias("group_id"), lit(1).alias("group_size")
    )
    return (
        connected_nodes.unionByName(singletons)
        .groupBy("node")
        .agg(
            F.min("group_id").alias("group_id"), F.max("group_size").alias("group_size")
        )
    )


def _find_roots(links: DataFrame, links_per_chunk: int) -> DataFrame:
    """Map every linked ``node`` to the ``root`` that represents its component."""
    mappings: list[DataFrame] = []
    for step in count():
        # A checkpoint would preserve Spark's size estimate, which each step's join squares until query planning stalls.
        links = stage_as_parquet(_compress_paths(links, step, links_per_chunk), "links")
        if mappings and links.isEmpty():
            break
        mapping, links = _merge_neighbours(links, step)
        mappings.append(mapping)

    # The mappings shrink geometrically, so composing them in reverse costs about as much as the first step.
    roots = mappings.pop()
    for previous_mapping in reversed(mappings):
        final_roots = roots.select(
            col("node").alias("root"), col("root").alias("final")
        )
        roots = join_lookup(previous_mapping, final_roots, ["root"], "left").select(
            "node", coalesce("final", "root").alias("root")
        )
    return checkpoint(roots)


def _rank(node: str, step: int) -> Column:
    """Return a node's pseudorandom rank for this step. The hash is one-to-one on 64-bit integers, so there are no ties."""
    return xxhash64(lit(step), node)


def _merge_neighbours(links: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step. Return the ``node`` to ``root`` mapping and the remaining edges between roots."""
    n_salts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a, b = col("a"), col("b")
    directed_edges = stack(
        links, [], [{"node": a, "other": b}, {"node": b, "other": a}]
    ).withColumns(
        {
            "salt": pmod(F.hash("other"), lit(n_salts)),
            "root": when(
                _rank("other", step) < _rank("node", step), col("other")
            ).otherwise(col("node")),
        }
    )
    # Keep one row per node and salt to avoid join skew: a high-degree node's edges are spread over many tasks.
    min_rank_root = min_by("root", _rank("root", step))
    partial_roots = directed_edges.groupBy("node", "salt").agg(
        min_rank_root.alias("root")
    )
    salted_roots = checkpoint(
        partial_roots.withColumn("root", min_rank_root.over(Window.partitionBy("node")))
    )
    contracted_edges = (
        directed_edges.drop("root")
        .join(salted_roots, ["node", "salt"])
        .groupBy(least("node", "other"), greatest("node", "other"))
        .agg(F.min("root").alias("a"), F.max("root").alias("b"))
    )
    return (
        salted_roots.select("node", "root").distinct(),
        contracted_edges.filter(a != b).distinct(),
    )


def _compress_paths(links: DataFrame, step: int, links_per_chunk: int) -> DataFrame:
    """Within each chunk of a partition, connect every node directly to its lowest-ranked reachable node.

    Like a map-side combine, this preserves the components while deduplicating edges and saving steps.
    The helpers are nested so that they are serialized with the task, and executors do not need this package.
    """

    def build_star_edges(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        _, first_indices, inverse = np.unique(
            np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        endpoints = inverse.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_leaf = nodes[parent] != nodes
        return pa.record_batch(
            [nodes[is_leaf], nodes[parent[is_leaf]]], names=["a", "b"]
        )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_links = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, links_per_chunk):
                chunk.append(batch.slice(start, links_per_chunk))
                n_links += chunk[-1].num_rows
                if n_links >= links_per_chunk:
                    yield build_star_edges(chunk)
                    chunk, n_links = [], 0
        if chunk:
            yield build_star_edges(chunk)

    ranked_edges = links.select(
        "a", "b", _rank("a", step).alias("rank_a"), _rank("b", step).alias("rank_b")
    )
    return ranked_edges.mapInArrow(compress_partition, "a bigint, b bigint")
