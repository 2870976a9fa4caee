"""Exact substring deduplication using a suffix array.

A byte is removed if it lies in a window of ``min_bytes`` that also occurs at another position, in the
same document or another. Sorting a suffix for every byte would shuffle the corpus dozens of times over,
so the suffix array is built over phrases (see :mod:`textduet.llm.phrases`):

1. A phrase that occurs once cannot lie within a repeat. Unique phrases are filtered out, and the text
   segments between them are deduplicated. Long periodic runs, which have up to one phrase per byte,
   are trimmed to their ends, since those contain all of their distinct windows.
2. Phrases are dense-ranked in byte order, and :mod:`textduet.llm.suffix_array` sorts their suffixes.
3. Adjacent suffixes are compared, by phrase and then by byte, to find their longest common prefix (LCP).
4. A suffix that starts between anchors consists of leading bytes plus the next anchor's suffix. Its
   window is a repeat if a suffix with the same leading bytes has a long enough LCP with it.

The result is exact: short hashes are used only for filtering, where a collision just keeps extra candidates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    inline,
    inline_outer,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from textduet.cluster import ScratchSpace, get_shuffle_partitions, stage_as_parquet
from textduet.llm.documents import split_batch_by_bytes, text_bytes
from textduet.llm.periodic import split_at_runs
from textduet.llm.phrases import PhraseChunker
from textduet.llm.ranking import collect_ordered_list, with_dense_rank
from textduet.llm.suffix_array import rank_suffixes
from textduet.operators.joins import join_lookup

MIN_BYTES = 400
SUFFIXES_PER_BLOCK = 8192

# Rows are keyed by both id and text, so ids may be null or duplicated.
_ROW_KEY = ["id_hash", "text_hash"]
_SPANS_DDL = "array<struct<start int, stop int>>"
# Large enough to amortize NumPy call overhead, small enough to limit memory even with one phrase per byte.
_BATCH_BYTES = 2**18
_SEGMENTS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_ROW_KEY, pa.int64()),
        "origin": pa.int32(),
        "stretch": pa.binary(),
        "run": pa.struct({"start": pa.int32(), "stop": pa.int32()}),
    }
)
_PHRASES_SCHEMA = pa.schema(
    {
        "string_id": pa.int64(),
        "depth": pa.int32(),
        "phrase": pa.binary(),
        "at": pa.list_(pa.int32()),
    }
)
_SUFFIXES_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "string_id": pa.int64(),
        "anchor": pa.int32(),
        "head": pa.binary(),
        "core": pa.binary(),
        "core_bytes": pa.int32(),
        "tail": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    suffixes_per_block: int = SUFFIXES_PER_BLOCK,
) -> DataFrame:
    """Return each row as the struct ``doc``, with its removed byte ``spans`` and the ``kept`` bytes.

    Spans are maximal, ascending and half-open, and ``n_bytes`` is the original length. Every occurrence
    of a repeat is removed, including the first, and overlapping occurrences count. Matches never cross
    documents. Duplicate rows count as repeats. Null, empty and short texts are unchanged.
    ``suffixes_per_block`` only affects performance.
    """
    chunker = PhraseChunker(min_bytes)
    key_cols = [
        xxhash64("doc_id").alias("id_hash"),
        xxhash64("text").alias("text_hash"),
    ]
    texts = docs.select(*key_cols, text_bytes().alias("text")).where(
        length("text") >= min_bytes
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        spans = stage_as_parquet(
            _repeated_spans(texts, chunker, suffixes_per_block, scratch),
            "repeated-spans",
        )

    text = text_bytes("doc.text")
    stops = col("spans.stop")
    starts = col("spans.start")
    kept_slices = zip_with(
        array_prepend(stops, 0),
        array_append(starts, length(text)),
        lambda start, stop: substr(text, start + 1, stop - start),
    )
    return (
        join_lookup(
            docs.select(struct("*").alias("doc"), *key_cols), spans, _ROW_KEY, "left"
        )
        .select("doc", coalesce("spans", array().cast(_SPANS_DDL)).alias("spans"))
        .withColumn("n_bytes", length(text).cast("long"))
        .withColumn(
            "kept", array_join(kept_slices.cast("array<string>"), "").cast("binary")
        )
    )


def deduplicated_text() -> Column:
    """Return the text left by :func:`remove_repeats`, dropping partial UTF-8 characters. Nulls are preserved."""

    @arrow_udf("string")
    def decode_utf8(kept_bytes: pa.Array) -> pa.Array:
        return pa.array(
            [text and text.decode(errors="ignore") for text in kept_bytes.to_pylist()],
            pa.string(),
        )

    return coalesce(decode_utf8(when(size("spans") > 0, col("kept"))), "doc.text")


def drop_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeated passages from ``text``, preserving all other columns.

    Partially removed characters are dropped entirely. A document that contained a repeat is dropped if
    only whitespace remains. Documents without repeats, including null and empty ones, are unchanged.
    """
    has_repeats = size("spans") > 0
    deduplicated = remove_repeats(docs, min_bytes).withColumn(
        "rest", deduplicated_text()
    )
    return (
        deduplicated.where(~has_repeats | col("kept").cast("string").rlike(r"[^\s�]"))
        .select(col("doc").withField("text", col("rest")).alias("doc"))
        .select("doc.*")
    )


def _repeated_spans(
    texts: DataFrame,
    chunker: PhraseChunker,
    suffixes_per_block: int,
    scratch: ScratchSpace,
) -> DataFrame:
    segments = scratch.table(
        _trim_periodic_runs(_find_candidate_segments(texts, chunker), chunker.window),
        "stretches",
    )
    distinct_segments = segments.groupBy("stretch").agg(
        (count("*") > 1).alias("is_copied")
    )
    id_cols = {
        "string_id": monotonically_increasing_id(),
        "digest": _sha256_digest("stretch"),
    }
    strings = scratch.table(distinct_segments.withColumns(id_cols), "strings")

    suffixes = _build_suffix_array(
        strings.select("string_id", "stretch"), chunker, scratch
    )
    duplicate_spans = strings.where("is_copied").select(
        "string_id", lit(0).alias("start"), length("stretch").alias("stop")
    )
    windows = _find_repeated_windows(
        suffixes, chunker.window, suffixes_per_block, scratch
    )
    spans_by_string = _merge_spans(windows.unionByName(duplicate_spans), ["string_id"])
    spans_by_digest = spans_by_string.join(
        strings.select("string_id", "digest"), "string_id"
    ).drop("string_id")

    occurrences = segments.select(
        *_ROW_KEY, "origin", _sha256_digest("stretch").alias("digest")
    )
    segment_spans = join_lookup(occurrences, spans_by_digest, ["digest"]).select(
        *_ROW_KEY, "origin", inline("spans")
    )
    doc_spans = segment_spans.select(
        *_ROW_KEY,
        *[
            (col(endpoint) + col("origin")).alias(endpoint)
            for endpoint in ("start", "stop")
        ],
    )
    run_spans = segments.where(col("run").isNotNull()).select(*_ROW_KEY, "run.*")
    return _merge_spans(doc_spans.unionByName(run_spans), _ROW_KEY)


def _sha256_digest(column: str) -> Column:
    return unhex(sha2(column, 256))


def _slice_bytes(
    buffer: bytes, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    return (buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist()))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        sub_batch
        for batch in batches
        for sub_batch in split_batch_by_bytes(batch, _BATCH_BYTES, "stretch")
    )


def _find_candidate_segments(texts: DataFrame, chunker: PhraseChunker) -> DataFrame:
    """Return the maximal segments that are at least one window long and contain no complete unique phrase.

    ``stretch`` holds the segment's bytes and ``origin`` its offset in the text.
    """

    @arrow_udf("array<struct<phrase long, start int, step int>>")
    def hash_phrases(text_array: pa.Array) -> pa.Array:
        phrase_lists = []
        for batch in split_batch_by_bytes(
            pa.record_batch({"text": text_array}), _BATCH_BYTES
        ):
            buffer, offsets, anchors, rows = chunker.joined_anchors(
                batch["text"].to_pylist()
            )
            indices = np.flatnonzero(rows[:-1] == rows[1:])
            starts = anchors[indices]
            steps = np.diff(anchors)[indices]
            rows = rows[indices]
            phrase_bytes = _slice_bytes(
                buffer, starts, starts + steps + chunker.overlap
            )
            hashes = np.frombuffer(
                b"".join(map(xxhash.xxh3_64_digest, phrase_bytes)), np.int64
            )
            columns = [
                hashes,
                (starts - offsets[rows]).astype(np.int32),
                steps.astype(np.int32),
            ]
            phrases = pa.StructArray.from_arrays(columns, ["phrase", "start", "step"])
            phrase_lists.append(
                pa.ListArray.from_arrays(
                    np.searchsorted(starts, offsets).astype(np.int32), phrases
                )
            )
        return pa.concat_arrays(phrase_lists)

    # Select unique phrases rather than repeated ones, so that hot keys collapse in the aggregation.
    position_cols = [*_ROW_KEY, "start", "step"]
    unique_phrases = (
        texts.select(*_ROW_KEY, inline_outer(hash_phrases("text")))
        .groupBy("phrase")
        .agg(
            count("*").alias("n_places"),
            *[F.min(name).alias(name) for name in position_cols],
        )
        .where("n_places = 1")
        .groupBy(*_ROW_KEY)
        .agg(sort_array(collect_list(struct("start", "step"))).alias("unique"))
    )
    split_points = coalesce("unique", array())
    origins = array_prepend(
        transform(split_points, lambda phrase: phrase["start"] + 1), 0
    )
    ends = transform(
        split_points,
        lambda phrase: phrase["start"] + phrase["step"] + chunker.overlap - 1,
    )
    bounds = arrays_zip(
        origins.alias("origin"), array_append(ends, length("text")).alias("stop")
    )
    candidate_bounds = F.filter(
        bounds, lambda bound: bound["stop"] - bound["origin"] >= chunker.window
    )

    def extract_segment(bound: Column) -> Column:
        segment = substr(
            col("text"), bound["origin"] + 1, bound["stop"] - bound["origin"]
        )
        return struct(bound["origin"].alias("origin"), segment.alias("stretch"))

    return texts.join(unique_phrases, _ROW_KEY, "left").select(
        *_ROW_KEY, inline(transform(candidate_bounds, extract_segment))
    )


def _trim_periodic_runs(segments: DataFrame, window_size: int) -> DataFrame:
    """Split segments around the middle of each long periodic run. The preceding part stores the span in ``run``."""

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            rows = [
                (
                    *key,
                    origin + start,
                    text[start:stop],
                    run and (origin + run[0], origin + run[1]),
                )
                for *key, origin, text in zip(*batch.to_pydict().values())
                for start, stop, run in split_at_runs(text, window_size)
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_SEGMENTS_SCHEMA)

    return segments.mapInArrow(split_segments, from_arrow_schema(_SEGMENTS_SCHEMA))


def _build_suffix_array(
    strings: DataFrame, chunker: PhraseChunker, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``rank`` of the suffix at each ``anchor``, with the fields needed to compare suffixes.

    ``head`` holds the bytes since the previous anchor, ``core`` the phrase symbols covered by any window
    starting in the head, and ``tail`` the bytes from the end of the core up to one window past the anchor.
    """

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            buffer, offsets, starts, rows = chunker.joined_anchors(
                batch["stretch"].to_pylist()
            )
            indices = np.arange(len(starts))
            row_bounds = np.searchsorted(starts, offsets)
            first = row_bounds[rows]
            last = row_bounds[rows + 1] - 1
            stops = np.where(
                indices == last,
                offsets[rows + 1],
                np.roll(starts, -1) + chunker.overlap,
            )
            depths = (
                np.minimum(np.searchsorted(stops, starts + chunker.window), last)
                - indices
                + 1
            )
            phrases = pa.array(_slice_bytes(buffer, starts, stops), pa.binary())

            # Emit each distinct phrase once per string, with all of its positions.
            keys = rows * len(indices) + phrases.dictionary_encode().indices.to_numpy()
            order = np.argsort(keys, kind="stable")
            group_offsets = np.flatnonzero(
                np.diff(keys[order], prepend=-1, append=-1)
            ).astype(np.int32)
            distinct_indices = order[group_offsets[:-1]]
            depths = np.maximum.reduceat(depths[order], group_offsets[:-1])
            positions = pa.ListArray.from_arrays(
                group_offsets, (indices - first)[order].astype(np.int32)
            )
            string_ids = batch["string_id"].take(rows[distinct_indices])
            yield pa.record_batch(
                [string_ids, depths, phrases.take(distinct_indices), positions],
                schema=_PHRASES_SCHEMA,
            )

    def build_suffix_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            buffer, offsets, anchors, rows = chunker.joined_anchors(
                batch["stretch"].to_pylist()
            )
            symbols, ranks = (
                batch[name].flatten().to_numpy() for name in ("symbols", "ranks")
            )
            end_indices = np.searchsorted(
                anchors, anchors + chunker.core - chunker.overlap
            )
            indices = np.flatnonzero(np.append(rows, -1)[end_indices] == rows)
            starts = anchors[indices]
            end_indices = end_indices[indices]
            rows = rows[indices]
            core_ends = anchors[end_indices] + chunker.overlap
            heads = _slice_bytes(
                buffer,
                np.maximum(np.append(0, anchors + 1)[indices], offsets[rows]),
                starts,
            )
            cores = _slice_bytes(
                symbols.tobytes(),
                indices * symbols.itemsize,
                end_indices * symbols.itemsize,
            )
            tails = _slice_bytes(
                buffer,
                core_ends,
                np.minimum(starts + chunker.window, offsets[rows + 1]),
            )
            position_arrays = [
                ranks[indices],
                batch["string_id"].take(rows),
                starts - offsets[rows],
            ]
            yield pa.record_batch(
                [
                    *position_arrays,
                    list(heads),
                    list(cores),
                    core_ends - starts,
                    list(tails),
                ],
                schema=_SUFFIXES_SCHEMA,
            )

    with ScratchSpace(strings.sparkSession) as rank_scratch:
        phrases = strings.mapInArrow(
            extract_phrases, from_arrow_schema(_PHRASES_SCHEMA)
        )
        ranked_by_string = (
            with_dense_rank(phrases, ["phrase"], rank_scratch)
            .withColumn("at", explode("at"))
            .groupBy("string_id")
        )
        encoded = scratch.table(
            ranked_by_string.agg(
                collect_ordered_list("name", "at").alias("symbols"),
                F.max("depth").alias("depth"),
            ),
            "parse",
        )
    ranks = rank_suffixes(
        encoded.drop("depth"), encoded.agg(F.max("depth")).first()[0] or 1, scratch
    )
    return (
        strings.join(encoded.drop("depth"), "string_id")
        .join(ranks, "string_id")
        .mapInArrow(build_suffix_records, from_arrow_schema(_SUFFIXES_SCHEMA))
    )


def _find_repeated_windows(
    suffixes: DataFrame,
    window_size: int,
    suffixes_per_block: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``start`` and ``stop`` of each string's repeated windows, scanning the suffix array in blocks.

    The first and last runs of equal cores in a block may extend into any number of other blocks. These
    runs emit each distinct window once, and an aggregation then finds the cross-block repeats.
    """

    def compare_block(block: pa.Table) -> pa.Table:
        return _compare_adjacent(
            block.sort_by("rank").combine_chunks().to_batches()[0], window_size
        )

    with_block_id = suffixes.withColumn(
        "block", floor(col("rank") / suffixes_per_block).cast("int")
    )
    blocks = with_block_id.repartitionById(
        get_shuffle_partitions(suffixes.sparkSession), "block"
    ).groupBy("block")
    windows = blocks.applyInArrow(
        compare_block, "string_id long, start int, stop int, open_window binary"
    )
    windows = scratch.table(windows, "windows")
    span = struct("string_id", "start", "stop")
    # Each block emits a given window at most once.
    cross_block_repeats = (
        windows.where(col("open_window").isNotNull())
        .groupBy("open_window")
        .agg(collect_list(span).alias("spans"))
        .where(size("spans") > 1)
        .select(inline("spans"))
    )
    return (
        windows.where(col("open_window").isNull())
        .drop("open_window")
        .unionByName(cross_block_repeats)
    )


def _compare_adjacent(block: pa.RecordBatch, window_size: int) -> pa.Table:
    """Find the repeated windows among consecutive suffixes of the suffix array."""
    string_id, anchor, core_bytes = (
        block[name].to_numpy() for name in ("string_id", "anchor", "core_bytes")
    )
    heads, cores, tails = (block[name].to_pylist() for name in ("head", "core", "tail"))
    same_core = np.append(
        False,
        pc.equal(block["core"][1:], block["core"][:-1]).to_numpy(zero_copy_only=False),
    )
    lcp = np.where(same_core, core_bytes + _compute_lcp_lengths(tails), 0)
    run_ids = np.cumsum(~same_core)
    in_boundary_run = (run_ids == 1) | (run_ids == run_ids[-1])

    reversed_heads = [head[::-1] for head in heads]
    head_order = np.array(sorted(range(len(heads)), key=reversed_heads.__getitem__))
    head_lcp = _compute_lcp_lengths([reversed_heads[row] for row in head_order])
    head_rank = np.argsort(head_order)

    # A window starting ``lead`` bytes before an anchor takes that many from the head and the rest from the suffix.
    # It can repeat only if an adjacent suffix shares the rest, or if its run extends into another block.
    neighbour_lcp = np.maximum(lcp, np.append(lcp[1:], 0))
    min_lead = window_size - np.where(
        in_boundary_run,
        core_bytes + pc.binary_length(block["tail"]).to_numpy(),
        neighbour_lcp,
    )
    max_lead = pc.binary_length(block["head"]).to_numpy()
    start, stop = np.zeros((2, len(heads)), np.int32)
    boundary_rows = []
    boundary_leads = []
    boundary_digests = []
    for lead in range(max_lead.max() + 1):
        rows = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        suffix_groups = np.cumsum(lcp < window_size - lead)[rows]
        head_groups = np.cumsum(head_lcp < lead)[head_rank[rows]]
        _, first_indices, group_ids, group_sizes = np.unique(
            suffix_groups * len(heads) + head_groups, True, True, True
        )
        repeated = rows[group_sizes[group_ids] > 1]
        start[repeated] = anchor[repeated] - lead
        stop[repeated] = np.maximum(stop[repeated], start[repeated] + window_size)
        for row in rows[first_indices][in_boundary_run[rows[first_indices]]].tolist():
            parts = (
                reversed_heads[row][:lead],
                cores[row],
                tails[row][: window_size - lead - core_bytes[row]],
            )
            boundary_digests.append(
                hashlib.blake2b(
                    lead.to_bytes(4) + b"".join(parts), digest_size=16
                ).digest()
            )
            boundary_rows.append(row)
            boundary_leads.append(lead)

    matched_rows = np.flatnonzero(stop)
    boundary_starts = anchor[boundary_rows] - np.array(boundary_leads, np.int32)
    return pa.table(
        {
            "string_id": np.append(string_id[matched_rows], string_id[boundary_rows]),
            "start": np.append(start[matched_rows], boundary_starts),
            "stop": np.append(stop[matched_rows], boundary_starts + window_size),
            "open_window": pa.array(
                [None] * len(matched_rows) + boundary_digests, pa.binary()
            ),
        }
    )


def _compute_lcp_lengths(texts: list[bytes]) -> np.ndarray:
    """Return the length in bytes of each text's longest common prefix with the previous text."""
    lengths = np.array(list(map(len, texts)))
    width = lengths.max() + 1
    matrix = np.array(texts, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatches = (matrix[1:] != matrix[:-1]) | (
        np.arange(width) >= np.minimum(lengths[1:], lengths[:-1])[:, None]
    )
    return np.append(0, mismatches.argmax(axis=1))


def _merge_spans(spans: DataFrame, key_cols: list[str]) -> DataFrame:
    """Group spans by ``key_cols`` and merge overlapping or adjacent ones."""

    @arrow_udf(_SPANS_DDL)
    def merge_intervals(span_lists: pa.Array) -> pa.Array:
        # Pack the row index into the upper 32 bits so that spans from different rows never merge.
        row_prefix = (
            pc.list_parent_indices(span_lists).to_numpy().astype(np.int64) << 32
        )
        start, stop = (
            np.sort(row_prefix + endpoint.to_numpy())
            for endpoint in span_lists.flatten().flatten()
        )
        is_gap = start[1:] > stop[:-1]
        start = start[np.append(True, is_gap)]
        stop = stop[np.append(is_gap, True)]
        offsets = np.searchsorted(start >> 32, np.arange(len(span_lists) + 1)).astype(
            np.int32
        )
        merged = pa.StructArray.from_arrays(
            [start.astype(np.int32), stop.astype(np.int32)], ["start", "stop"]
        )
        return pa.ListArray.from_arrays(offsets, merged)

    grouped = spans.groupBy(*key_cols).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    return grouped.withColumn("spans", merge_intervals("spans"))
