"""Row-level array and map lookup expressions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    crc32,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

_MAX_SLICE_LENGTH = 2**30


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def drop_first(items: Column) -> Column:
    """Drop the first element, if there is one."""
    return F.slice(items, 2, _MAX_SLICE_LENGTH)


def term_counts(terms: Column) -> Column:
    """Compute term frequencies in O(n log n), as an array of ``(term, tf)`` sorted by term."""

    def count_runs(sorted_terms: Column) -> Column:
        ends = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i),
        )
        return bind(
            array_compact(ends),
            lambda run_ends: _run_length_encode(sorted_terms, run_ends),
        )

    return bind(sort_array(terms), count_runs)


def _run_length_encode(sorted_terms: Column, run_ends: Column) -> Column:
    def encode_run(end: Column, run_index: Column) -> Column:
        previous_end = coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(sorted_terms[end].alias("term"), (end - previous_end).alias("tf"))

    return transform(run_ends, encode_run)


def map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is absent.

    Spark map lookups are linear scans, so the mapping is hash-bucketed into many small maps.
    """
    buckets: list[dict[str, str]] = [{} for _ in range(len(mapping) // 4 + 1)]
    for word, value in mapping.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = value
    maps = from_json(lit(json.dumps(buckets)), "array<map<string, string>>")
    return try_element_at(
        get(maps, (crc32(key.cast("binary")) % len(buckets)).cast("int")), key
    )
