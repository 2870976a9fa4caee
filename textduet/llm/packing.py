"""Harmonic bin packing of tokenized documents into training sequences.

A piece longer than 1/(k+1) of a sequence and at most 1/k belongs to size class k, and a sequence of that
class has exactly k slots of one piece each (Lee and Lee, "A simple on-line bin-packing algorithm", 1985).
As in the paper, the smallest pieces form a final class that is packed with next-fit. No search or
coordination is needed, so pieces are hash-partitioned into lanes of a fixed target size that workers
pack independently.

Standard harmonic packing leaves up to half of a sequence empty. Here, a piece that would need too much
padding is split so that its first part exactly fills a slot of the next class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from textduet.cluster import release_memory, stage_as_parquet
from textduet.llm.documents import text_or_empty
from textduet.llm.tokenizing import broadcast_encoder

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
N_SIZE_CLASSES = 32
MAX_PADDING = 1 / 16
PIECES_PER_LANE = 4096

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class PackingResult:
    """Staged ``pieces`` and the ``layout`` that maps each ``piece_id`` to its ``sequence_id`` and ``offset``.

    A piece has ``doc_id``, ``start`` within its document, ``length``, the document's ``doc_tokens`` and
    its token ``ids`` as little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.
    """

    pieces: DataFrame
    layout: DataFrame
    capacity: int

    def placed_pieces(self) -> DataFrame:
        """Return the pieces joined with their sequence ids and offsets."""
        return self.pieces.join(self.layout, "piece_id").drop("piece_id")

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Assemble each sequence's ``doc_ids``, ``n_tokens`` and ``ids``.

        The ids are padded to ``capacity``, unless the token count is a power of two.
        """
        n_tokens = col("n_tokens")
        n_pad_tokens = (
            when(bit_count(n_tokens) == 1, 0)
            .otherwise(self.capacity - n_tokens)
            .cast("int")
        )
        padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), n_pad_tokens))
        token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
        parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
        return (
            self.placed_pieces()
            .groupBy("sequence_id")
            .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
            .select(
                "sequence_id",
                col("parts.doc_id").alias("doc_ids"),
                n_tokens,
                concat(token_ids, padding).alias("ids"),
            )
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    n_classes: int = N_SIZE_CLASSES,
    max_padding: float = MAX_PADDING,
    pieces_per_lane: int = PIECES_PER_LANE,
) -> PackingResult:
    """Tokenize each text without truncation, append ``eos_id``, and assign each token to exactly one piece.

    A piece leaves at most a ``max_padding`` fraction of its slot empty; at 1, only documents longer than
    ``capacity`` are split. A null or empty text becomes one piece containing only ``eos_id``. All rows are
    packed, including duplicates and those with a null id. Within a size class, pieces are packed in order
    of ``doc_id`` and ``start``.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in get_encoder().slices(batch)
        ):
            ids, doc_offsets = get_encoder().encode(chunk["text"])
            ids = np.insert(ids, doc_offsets[1:], eos_id).astype("<u4", copy=False)
            doc_tokens = np.diff(doc_offsets).astype(np.int64) + 1
            lengths_by_doc = [
                compute_piece_lengths(n_tokens, capacity, n_classes, max_padding)
                for n_tokens in doc_tokens.tolist()
            ]
            doc_indices = np.repeat(
                np.arange(len(lengths_by_doc)), list(map(len, lengths_by_doc))
            )
            length = np.concatenate(lengths_by_doc)
            piece_offsets = np.append(0, np.cumsum(length))
            start = (
                piece_offsets[:-1] - (np.cumsum(doc_tokens) - doc_tokens)[doc_indices]
            )
            buffers = [
                None,
                pa.py_buffer((4 * piece_offsets).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                [
                    chunk["doc_id"].take(doc_indices),
                    start,
                    length,
                    doc_tokens[doc_indices],
                    pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )
        release_memory()

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    tokenized = texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)
    pieces = stage_as_parquet(
        tokenized.withColumn("piece_id", monotonically_increasing_id()), "pieces"
    )
    n_lanes = max(1, math.ceil(pieces.count() / pieces_per_lane))

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "piece_id")]
        )
        sequence_indices, offsets = fill_sequences(
            lane["length"].to_numpy(), capacity, n_classes
        )
        sequence_ids = sequence_indices * n_lanes + lane["lane"].to_numpy()
        return pa.table(
            {
                "piece_id": lane["piece_id"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    lane_key = xxhash64(
        "doc_id", "start", when(col("doc_id").isNull(), col("piece_id"))
    )
    layout = (
        pieces.select(
            "piece_id",
            "doc_id",
            "start",
            "length",
            pmod(lane_key, lit(n_lanes)).alias("lane"),
        )
        .groupBy("lane")
        .applyInArrow(pack_lane, "piece_id long, sequence_id long, offset long")
    )
    return PackingResult(pieces, layout, capacity)


def compute_piece_lengths(
    n_tokens: int, capacity: int, n_classes: int, max_padding: float
) -> list[int]:
    """Split off full sequences, then split the remainder until it meets ``max_padding`` or is in the final class."""
    n_full, remainder = divmod(n_tokens, capacity)
    lengths = [capacity] * n_full
    while remainder:
        n_slots = capacity // remainder
        fits = (
            n_slots >= min(n_classes, capacity)
            or remainder * n_slots >= (1 - max_padding) * capacity
        )
        lengths.append(remainder if fits else capacity // (n_slots + 1))
        remainder -= lengths[-1]
    return lengths


def fill_sequences(
    lengths: np.ndarray, capacity: int, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each piece in a lane.

    Leftover pieces of class k (fewer than k) are packed with the final class, so a lane does not end
    with one partially filled sequence per class.
    """
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    size_classes = np.minimum(capacity // lengths, n_classes)
    n_sequences, leftovers = 0, []
    for n_slots in range(1, n_classes):
        piece_indices = np.flatnonzero(size_classes == n_slots)
        n_filled = len(piece_indices) // n_slots
        packed_indices = piece_indices[: n_filled * n_slots].reshape(n_filled, n_slots)
        sequence_indices[packed_indices] = n_sequences + np.arange(n_filled)[:, None]
        offsets[packed_indices] = (
            np.cumsum(lengths[packed_indices], axis=1) - lengths[packed_indices]
        )
        n_sequences += n_filled
        leftovers.extend(piece_indices[packed_indices.size :])

    used_tokens = 0
    for piece in (*leftovers, *np.flatnonzero(size_classes == n_classes)):
        if used_tokens + lengths[piece] > capacity:
            n_sequences, used_tokens = n_sequences + 1, 0
        sequence_indices[piece], offsets[piece] = n_sequences, used_tokens
        used_tokens += lengths[piece]
    return sequence_indices, offsets
