"""Distributed suffix sorting with the DC3 (difference cover modulo 3) algorithm.

Two thirds of the suffixes form the sample. Their leading triples are sorted and given lexicographic
names, which form reduced strings that are sorted recursively. A non-sample suffix can then be merged
in by comparing at most two symbols and one sample rank (Kärkkäinen, Sanders and Burkhardt,
"Linear work suffix array construction", 2006).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    get,
    lit,
    posexplode,
    shiftright,
    size,
    transform,
    when,
)

from textduet.cluster import ScratchSpace
from textduet.llm.ranking import (
    collect_ordered_list,
    with_dense_rank,
    with_row_index,
    with_running_count,
)

DIRECT_DEPTH = 30

_TRIPLE_COLUMNS = ["first", "second", "third"]


def rank_suffixes(
    strings: DataFrame,
    depth: int,
    scratch: ScratchSpace,
    direct_depth: int = DIRECT_DEPTH,
) -> DataFrame:
    """Rank the suffixes of all strings globally, by at least their first ``depth`` symbols.

    ``strings`` has a unique, non-negative ``string_id`` and a ``symbols`` array of positive integers.
    Each non-empty string gets a 1-based ``ranks`` array: the inverse suffix array. Suffixes do not cross
    string boundaries. Those that share their first ``depth`` symbols get adjacent ranks in arbitrary
    order. Each recursion level uses one more bit of ``string_id`` and divides the depth by 3. Recursion
    stops once the remaining depth is at most ``direct_depth``, so that a prefix fits in one sort key.
    """
    with ScratchSpace(strings.sparkSession) as level_scratch:
        ranks = _merge_suffix_ranks(
            strings,
            _rank_sample(strings, math.ceil(depth / 3), level_scratch, direct_depth),
            level_scratch,
        )
        return scratch.table(
            ranks.groupBy("string_id").agg(
                collect_ordered_list("rank", "at").alias("ranks")
            ),
            "suffix-ranks",
        )


def _sliding_triples(array_col: str) -> Column:
    """Zip each array element with the next two elements."""
    return arrays_zip(
        *[
            F.slice(array_col, offset + 1, size(array_col)).alias(name)
            for offset, name in enumerate(_TRIPLE_COLUMNS)
        ]
    )


def _get_field_or_zero(struct_col: str, field: str) -> Column:
    """Return a struct field, or 0 past the end of a string. Zero sorts before every symbol and rank."""
    return coalesce(col(struct_col)[field], lit(0)).cast("long")


def _rank_sample(
    strings: DataFrame, depth: int, scratch: ScratchSpace, direct_depth: int
) -> DataFrame:
    """Return ``ranks1`` and ``ranks2`` for each string: the sample ranks of positions 1 and 2 modulo 3."""
    remainder = col("at") % 3
    triples = (
        strings.select(
            "string_id", posexplode(_sliding_triples("symbols")).alias("at", "symbols")
        )
        .filter(remainder > 0)
        .select(
            "string_id",
            "at",
            *[
                _get_field_or_zero("symbols", name).alias(name)
                for name in _TRIPLE_COLUMNS
            ],
        )
    )
    named_triples = with_dense_rank(triples, _TRIPLE_COLUMNS, scratch)
    by_remainder = named_triples.groupBy(
        (2 * col("string_id") + remainder - 1).alias("string_id")
    )
    reduced_strings = by_remainder.agg(
        collect_ordered_list("name", "at").alias("symbols")
    )
    if depth <= direct_depth:
        ranked = _rank_directly(reduced_strings, depth, scratch)
    else:
        ranked = rank_suffixes(
            scratch.table(reduced_strings, "named-triples"),
            depth,
            scratch,
            direct_depth,
        )
    rank_exprs = [
        first(when(col("string_id") % 2 == parity, col("ranks")), ignorenulls=True)
        for parity in (0, 1)
    ]
    by_string = ranked.groupBy(shiftright("string_id", 1).alias("string_id"))
    return by_string.agg(rank_exprs[0].alias("ranks1"), rank_exprs[1].alias("ranks2"))


def _rank_directly(strings: DataFrame, depth: int, scratch: ScratchSpace) -> DataFrame:
    prefixes = transform("symbols", lambda _, pos: F.slice("symbols", pos + 1, depth))
    suffixes = strings.select("string_id", posexplode(prefixes).alias("at", "prefix"))
    indexed = with_row_index(
        suffixes, ["prefix", "string_id", "at"], ["string_id", "at"], scratch
    )
    ranks = indexed.withColumn("rank", col("place") + 1)
    return ranks.groupBy("string_id").agg(
        collect_ordered_list("rank", "at").alias("ranks")
    )


def _merge_suffix_ranks(
    strings: DataFrame, sample_ranks: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Rank all suffixes, given the ranks of the sample suffixes.

    No single sort key orders all three remainders, but one orders 0 with 1 (side 1) and another 0 with 2
    (side 2). Both sides are sorted, and each rank sums the counts of preceding suffixes per remainder.
    """

    def get_sample_rank(_: Column, pos: Column) -> Column:
        return get(
            when(pos % 3 == 1, col("ranks1")).when(pos % 3 == 2, col("ranks2")),
            (pos / 3).cast("int"),
        )

    zipped_triples = arrays_zip(
        _sliding_triples("symbols").alias("symbols"),
        _sliding_triples("ranks").alias("ranks"),
    )
    remainder, side = col("at") % 3, col("side")
    keyed_suffixes = (
        strings.join(sample_ranks, "string_id", "left")
        .withColumn("ranks", transform("symbols", get_sample_rank))
        .select("string_id", posexplode(zipped_triples).alias("at", "suffix"))
        .select("string_id", "at", "suffix.*")
        .withColumn(
            "side",
            explode(when(remainder == 0, lit([1, 2])).otherwise(array(remainder))),
        )
        .select(
            side,
            # Spark sorts fastest when the leading column decides the order, so pack side and symbol into it.
            (
                when(side == 1, -(2**63)).otherwise(0)
                + _get_field_or_zero("symbols", "first")
            ).alias("first"),
            when(side == 1, _get_field_or_zero("ranks", "second"))
            .otherwise(_get_field_or_zero("symbols", "second"))
            .alias("second"),
            when(side == 1, 0)
            .otherwise(_get_field_or_zero("ranks", "third"))
            .alias("third"),
            "string_id",
            "at",
            _get_field_or_zero("ranks", "first").alias("sample_rank"),
            (remainder == 0).alias("is_rest"),
        )
    )
    keep_cols = ["side", "string_id", "at", "sample_rank"]
    running_counts = with_running_count(
        keyed_suffixes,
        [*_TRIPLE_COLUMNS, "string_id", "at"],
        "is_rest",
        keep_cols,
        scratch,
    )
    n_nonsample, n_first_side = (
        running_counts.filter(side == 1).agg(count_if("is_rest"), count("*")).first()
    )
    running_nonsample_count = col("running") - when(side == 1, 0).otherwise(n_nonsample)
    running_sample_count = (
        col("place")
        + 1
        - when(side == 1, 0).otherwise(n_first_side)
        - running_nonsample_count
    )
    partial_rank = (
        when(~col("is_rest"), col("sample_rank") + running_nonsample_count)
        .when(side == 1, running_nonsample_count + running_sample_count)
        .otherwise(running_sample_count)
    )
    by_string = running_counts.select(
        "string_id", "at", partial_rank.alias("share")
    ).repartition("string_id")
    return by_string.groupBy("string_id", "at").agg(F.sum("share").alias("rank"))
