"""Approximate maximum inner product search using shifted Hilbert curves.

For each curve, the vectors are projected to a few dimensions, randomly shifted and sorted by Hilbert
index. Similar vectors are then close together in at least some of the orderings (Liao, Lopez and
Leutenegger, "High dimensional similarity search with space filling curves", 2001). Each ordering is
range-partitioned into equal-sized blocks. A query scans a window of blocks around its own position on
each curve, and the candidates from all windows are merged and ranked by exact inner product.

The required window size depends on the data, so it is calibrated: a brute-force search gives the ground
truth for a sample of queries, and the windows are made just wide enough to reach the target recall.
Unstructured vectors need windows that cover much of the index, which saves little over brute force.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from textduet.cluster import ScratchSpace, stage_as_parquet
from textduet.functions.numeric import SEED
from textduet.llm.documents import find_runs
from textduet.llm.hilbert import hilbert_index
from textduet.llm.ranking import collect_ordered_list, with_running_count

N_NEIGHBOURS = 20
N_CURVES = 8
ROWS_PER_BLOCK = 1024
TARGET_RECALL = 0.96
FIT_ROWS = 10_000
CALIBRATION_QUERIES = 256

_AXES, _BITS = 12, 5
_MIN_BLOCKS = 32
_QUERY_BATCH_SIZE = 1024
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATES_SCHEMA = "query_id long, vec_id array<long>, score array<double>"


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, ``recall`` on the calibration queries, and the fraction of the index per window."""

    neighbours: DataFrame
    recall: float
    window_share: float


@dataclass(frozen=True)
class _HilbertEncoder:
    """Encodes vectors with a norm of at most ``radius`` as one Hilbert key per curve."""

    radius: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        points = (
            _project_to_unit_sphere(
                vectors,
                np.where(is_query, np.linalg.norm(vectors, axis=1), self.radius),
            )
            - self.centre
        )
        cells = (
            np.floor((points @ axes + shift) * 2**_BITS)
            for axes, shift in zip(self.projections, self.shifts)
        )
        return np.column_stack(
            [
                hilbert_index(
                    np.clip(np.nan_to_num(curve_cells), 0, 2**_BITS - 1), _BITS
                )
                for curve_cells in cells
            ]
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = N_NEIGHBOURS,
    n_curves: int = N_CURVES,
    target_recall: float = TARGET_RECALL,
    rows_per_block: int = ROWS_PER_BLOCK,
    fit_rows: int = FIT_ROWS,
    calibration_queries: int = CALIBRATION_QUERIES,
) -> SearchResult:
    """Find the ``k`` nearest ``vectors`` for each query, excluding those with the query's own id.

    Both inputs have ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the double-precision inner product ``score``; ties are broken by ascending id. The
    projections are fitted on ``fit_rows`` rows and the windows are calibrated on ``calibration_queries``
    queries, both sampled by hash. The index itself is not sampled.

    A row is dropped if its id is null, or if its vector is null, is zero, contains a non-finite value or
    does not have the most common dimension. Duplicate ids count once, with their highest score.
    """
    spark = vectors.sparkSession
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dim_stats = vectors.groupBy(F.size("embedding").alias("width")).agg(
        count("*").alias("n_rows"), F.max("norm")
    )
    dim, n_rows, max_norm = dim_stats.orderBy(desc("n_rows"), "width").first() or (
        0,
        0,
        0.0,
    )
    vectors, queries = (
        df.filter(F.size("embedding") == dim).drop("norm") for df in (vectors, queries)
    )
    query_sample = _collect_sample(queries, calibration_queries)
    if not n_rows or not len(query_sample):
        return SearchResult(spark.createDataFrame([], _RESULT_SCHEMA), 1.0, 0.0)

    block_size = min(rows_per_block, max(k + 1, n_rows // _MIN_BLOCKS))
    n_blocks = max(1, n_rows // block_size)
    with ScratchSpace(spark) as scratch:
        combined = vectors.withColumn("is_query", lit(False)).unionByName(
            queries.withColumn("is_query", lit(True))
        )
        rows = scratch.table(
            combined.withColumn("row", monotonically_increasing_id()), "vectors"
        )
        encoder = _fit_curves(
            _to_matrix(
                _collect_sample(vectors, fit_rows)["embedding"].combine_chunks()
            ),
            max_norm,
            n_curves,
        )
        index = scratch.table(
            rows.join(
                _assign_blocks(rows, encoder, n_rows, block_size, scratch), "row"
            ),
            "index",
        )

        distances = _compute_block_distances(
            index, _select_top_k(_search_brute_force(vectors, query_sample, k), k)
        )
        window_radius = int(np.quantile(distances, target_recall, method="higher"))
        neighbours = stage_as_parquet(
            _select_top_k(_search_windows(index, window_radius, n_blocks, k), k),
            "neighbours",
        )
    result = SearchResult(
        neighbours,
        float(np.mean(distances <= window_radius)),
        min(1.0, (2 * window_radius + 1) / n_blocks),
    )
    logging.getLogger(__name__).info(
        "Recall %.3f with windows of %.3f of the index.",
        result.recall,
        result.window_share,
    )
    return result


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    norm = sqrt(
        aggregate("embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    with_norm = rows.select(col("vec_id").cast("long"), "embedding", norm.alias("norm"))
    return with_norm.filter(
        col("vec_id").isNotNull() & (col("norm") > 0) & (col("norm") < float("inf"))
    )


def _collect_sample(rows: DataFrame, size: int) -> pa.Table:
    return rows.orderBy(xxhash64("vec_id"), xxhash64("embedding")).limit(size).toArrow()


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _project_to_unit_sphere(
    vectors: np.ndarray, radii: np.ndarray | float
) -> np.ndarray:
    """Scale vectors and append a coordinate for unit norm, so the largest inner product is the smallest distance."""
    scaled = vectors / np.reshape(radii, (-1, 1))
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def _fit_curves(sample: np.ndarray, radius: float, n_curves: int) -> _HilbertEncoder:
    """Fit random projections biased towards the sample's principal components, scaled so it spans half the grid."""
    rng = np.random.default_rng(SEED)
    points = _project_to_unit_sphere(sample, radius)
    centred = points - points.mean(axis=0)
    weights = rng.normal(size=(n_curves, len(points), min(_AXES, points.shape[1])))
    projections = np.linalg.qr(centred.T @ weights).Q
    extent = np.quantile(np.abs(centred @ projections), 0.99) or 1.0
    return _HilbertEncoder(
        radius,
        points.mean(axis=0),
        projections / (4 * extent),
        rng.uniform(0.45, 0.55, (n_curves, weights.shape[2])),
    )


def _assign_blocks(
    rows: DataFrame,
    encoder: _HilbertEncoder,
    n_rows: int,
    block_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign each ``row`` a block per curve, breaking ties by id. Queries do not count towards the block size."""

    @arrow_udf("array<long>")
    def compute_keys(embedding: pa.Array, is_query: pa.Array) -> pa.Array:
        return pa.array(
            list(
                encoder.keys(
                    _to_matrix(embedding), is_query.to_numpy(zero_copy_only=False)
                )
            )
        )

    curve_keys = posexplode_outer(compute_keys("embedding", "is_query")).alias(
        "curve", "key"
    )
    keyed = rows.select(
        "row", "vec_id", (~col("is_query")).alias("is_indexed"), curve_keys
    )
    ranked = with_running_count(
        keyed,
        ["curve", "key", "vec_id", "is_indexed"],
        "is_indexed",
        ["row", "curve"],
        scratch,
    )
    position = (
        col("running")
        - col("is_indexed").cast("long")
        - col("curve").cast("long") * n_rows
    )
    block = least(floor(position / block_size), lit(max(0, n_rows // block_size - 1)))
    return (
        ranked.withColumn("block", block)
        .groupBy("row")
        .agg(collect_ordered_list("block", "curve").alias("blocks"))
    )


def _search_brute_force(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["embedding"].combine_chunks())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _VectorBlock(batch).candidates(query_ids, query_matrix, k)

    return vectors.mapInArrow(search_partition, _CANDIDATES_SCHEMA)


def _compute_block_distances(index: DataFrame, ground_truth: DataFrame) -> np.ndarray:
    """Collect each true neighbour's minimum block distance from its query. ``ground_truth`` is bounded in size."""
    query_blocks = index.filter("is_query").select(
        col("vec_id").alias("query_id"), col("blocks").alias("homes")
    )
    neighbours = (
        index.filter(~col("is_query"))
        .join(broadcast(ground_truth), "vec_id")
        .groupBy("query_id", "vec_id")
    )
    pairs = query_blocks.join(
        broadcast(neighbours.agg(F.min("blocks").alias("blocks"))), "query_id"
    )
    distance = array_min(
        zip_with(
            "homes", "blocks", lambda query_block, block: F.abs(query_block - block)
        )
    )
    return np.array(
        [
            row[2]
            for row in pairs.groupBy("query_id", "vec_id")
            .agg(F.min(distance))
            .collect()
        ]
        or [0]
    )


def _search_windows(
    index: DataFrame, window_radius: int, n_blocks: int, k: int
) -> DataFrame:
    """Replicate each query to the blocks in its windows. A task loads one block at a time and streams its queries."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_cell = None
        vector_batches = []
        block = None
        for batch in batches:
            cells = batch["cell"].to_numpy()
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            for start, stop in find_runs(2 * cells + is_query):
                rows = batch.slice(start, stop - start)
                if cells[start] != current_cell:
                    current_cell = cells[start]
                    vector_batches = []
                    block = None
                if not is_query[start]:
                    vector_batches.append(rows)
                elif vector_batches:
                    block = block or _VectorBlock(pa.concat_batches(vector_batches))
                    yield from block.candidates(
                        rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"]), k
                    )

    centre_block = col("home")
    radius = when(col("is_query"), window_radius).otherwise(0)
    window = sequence(
        greatest(centre_block - radius, lit(0)),
        least(centre_block + radius, lit(n_blocks - 1)),
    )
    return (
        index.select(
            "is_query",
            "vec_id",
            "embedding",
            posexplode("blocks").alias("curve", "home"),
        )
        .withColumn("block", explode(window))
        .select(
            (col("curve").cast("long") * n_blocks + col("block")).alias("cell"),
            "is_query",
            "vec_id",
            "embedding",
        )
        .repartition("cell")
        .sortWithinPartitions("cell", "is_query")
        .mapInArrow(search_partition, _CANDIDATES_SCHEMA)
    )


class _VectorBlock:
    """An in-memory block of vectors, sorted by id, to score queries against."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        rows = rows.sort_by("vec_id")
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows["embedding"])
        # Deduplicate the vectors, since matrix multiplication can round identical rows differently.
        as_bytes = self._vectors.view(f"V{self._vectors[0].nbytes}").ravel()
        _, first_indices, self._copy_of = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        self._distinct = self._vectors[first_indices]

    def candidates(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield enough top-scoring rows per query to include ``k`` distinct ids other than its own."""
        top_n = min(len(self._ids), k + 1 + int((np.diff(self._ids) == 0).sum()))
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            scores = (queries[batch_slice] @ self._distinct.T).take(
                self._copy_of, axis=1
            )
            threshold = np.partition(scores, -top_n, axis=1)[:, [-top_n]]
            is_above = scores > threshold
            is_tied = scores == threshold
            max_ties = top_n - is_above.sum(axis=1, keepdims=True)
            top_indices = np.nonzero(
                is_above
                | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= max_ties)
            )[1].reshape(-1, top_n)
            # Recompute the scores pairwise so that they are bit-identical across blocks.
            exact_scores = np.column_stack(
                [
                    (self._vectors[rows] * queries[batch_slice]).sum(axis=1)
                    for rows in top_indices.T
                ]
            )
            offsets = np.arange(len(top_indices) + 1, dtype=np.int32) * top_n
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values.ravel())
                for values in (self._ids[top_indices], exact_scores)
            ]
            yield pa.record_batch(
                [query_ids[batch_slice], *list_arrays],
                names=["query_id", "vec_id", "score"],
            )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate each query's candidates and keep the top ``k`` by score, excluding self-matches."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates.repartition("query_id")
        .select("query_id", inline(arrays_zip("vec_id", "score")))
        .filter(col("vec_id") != col("query_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )
