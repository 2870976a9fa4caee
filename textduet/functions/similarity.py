"""Similarity and distance metrics for strings and token arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, array_union, levenshtein, size, when

from textduet.functions.numeric import safe_divide


def overlap(left: Column, right: Column) -> Column:
    """Count the distinct tokens present in both arrays."""
    return size(array_intersect(left, right))


def dice(left: Column, right: Column) -> Column:
    """Compute the Dice coefficient, counting duplicate tokens in the denominator; 0 if there are no tokens."""
    return safe_divide(2 * overlap(left, right), size(left) + size(right))


def overlap_ratio(left: Column, right: Column) -> Column:
    """Compute overlap / (total token count - overlap). Unlike Jaccard, duplicate tokens lower the score."""
    n_shared = overlap(left, right)
    return safe_divide(n_shared, size(left) + size(right) - n_shared)


def jaccard(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of the two token sets; 0 if either is empty."""
    return safe_divide(overlap(left, right), size(array_union(left, right)))


def edit_distance(left: Column, right: Column, bound: int | None = None) -> Column:
    """Compute the Levenshtein distance between two full strings; -1 if it exceeds ``bound``.

    A bound lets Spark compute only a band of the distance matrix. Equal strings short-circuit to 0.
    """
    return when(left == right, 0).otherwise(levenshtein(left, right, bound))
