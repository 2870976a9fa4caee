"""Shuffle numeric columns as compressed messages (parcels) instead of one row per value.

Shuffling a Spark row costs tens of bytes and about a microsecond. That overhead is too high for data with
one row per token, so each task packs all of its data for a recipient (the shuffle key) into a single row.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textduet.cluster import release_memory

PARCEL_SCHEMA = "recipient long, kind int, sender long, payload binary"

_HEADER_FORMAT = "<?BQ"
_BATCH_BYTES = 2**22


class Parcel(NamedTuple):
    """A shuffle message of packed columns from ``sender`` to ``recipient``. ``kind`` identifies the payload type."""

    recipient: int
    kind: int
    sender: int
    payload: bytes


def pack_columns(columns: Iterable[np.ndarray]) -> bytes:
    """Compress columns of floats or non-negative integers. Integer columns are split into byte planes first."""
    frames = []
    compressor = zstandard.ZstdCompressor(level=1)
    for column in columns:
        is_float = column.dtype.kind == "f"
        if is_float:
            planes = [column.astype("<f8", copy=False)]
        else:
            n_planes = (int(column.max(initial=0)).bit_length() + 7) // 8
            planes = [
                (column >> (8 * plane_index)).astype(np.uint8)
                for plane_index in range(n_planes)
            ]
        frames.append(struct.pack(_HEADER_FORMAT, is_float, len(planes), len(column)))
        for plane in planes:
            compressed = compressor.compress(plane.tobytes())
            frames += [len(compressed).to_bytes(4), compressed]
    return b"".join(frames)


def unpack_columns(payload: bytes) -> list[np.ndarray]:
    """Decompress packed columns into int64 or float64 arrays."""
    columns = []
    stream = io.BytesIO(payload)
    decompressor = zstandard.ZstdDecompressor()
    while header := stream.read(struct.calcsize(_HEADER_FORMAT)):
        is_float, n_planes, length = struct.unpack(_HEADER_FORMAT, header)
        planes = [
            decompressor.decompress(stream.read(int.from_bytes(stream.read(4))))
            for _ in range(n_planes)
        ]
        if is_float:
            columns.append(np.frombuffer(planes[0], "<f8"))
            continue
        value_bytes = np.zeros((length, 8), np.uint8)
        for plane_index, plane in enumerate(planes):
            value_bytes[:, plane_index] = np.frombuffer(plane, np.uint8)
        columns.append(value_bytes.view("<i8").ravel())
    return columns


def unpack_parcels(parcels: Iterable[Parcel]) -> list[np.ndarray]:
    """Unpack parcels that share a payload schema and concatenate each column."""
    return [
        np.concatenate(chunks)
        for chunks in zip(*(unpack_columns(parcel.payload) for parcel in parcels))
    ]


def to_parcels(
    rows: DataFrame, recipient_col: str, kind: int, payload: Column
) -> DataFrame:
    """Convert each row to a parcel. Concatenated payloads unpack to the columns of each payload in order."""
    return rows.select(recipient_col, lit(kind), lit(0), payload).toDF(*Parcel._fields)


def flat_map(
    rows: DataFrame,
    func: Callable[..., Iterable[Sequence]],
    schema: str = PARCEL_SCHEMA,
) -> DataFrame:
    """Call ``func`` with each row's fields and flatten the results. Intended for a small number of large rows."""
    return map_rows(
        rows,
        lambda partition: (
            output_row for row in partition for output_row in func(*row)
        ),
        schema,
    )


def shuffle_and_apply(
    parcels: DataFrame,
    func: Callable[[int, Iterator[Parcel]], Iterable[Sequence]],
    schema: str = PARCEL_SCHEMA,
) -> DataFrame:
    """Shuffle parcels by recipient and stream each group through ``func``, ordered by kind and sender."""

    def apply_to_groups(partition: Iterator[tuple]) -> Iterator[Sequence]:
        for recipient, group in groupby(
            map(Parcel._make, partition), attrgetter("recipient")
        ):
            yield from func(recipient, group)

    sorted_parcels = (
        parcels.select(*Parcel._fields)
        .repartition("recipient")
        .sortWithinPartitions(*Parcel._fields[:3])
    )
    return map_rows(sorted_parcels, apply_to_groups, schema)


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[Sequence]],
    schema: str = PARCEL_SCHEMA,
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples, emitting Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            tuple(value.as_py() for value in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        buffer, n_bytes = [], 0
        for row in transform(input_rows):
            buffer.append(row)
            n_bytes += sum(
                len(value) for value in row if isinstance(value, bytes | np.ndarray)
            )
            if n_bytes >= _BATCH_BYTES:
                yield pa.record_batch(
                    list(map(list, zip(*buffer))), schema=arrow_schema
                )
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=arrow_schema)
        release_memory()

    return rows.mapInArrow(process_partition, schema)
