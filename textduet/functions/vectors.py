"""Column expressions that read MLlib vectors in the JVM without densifying them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    coalesce,
    lit,
    sequence,
    size,
    unwrap_udt,
    when,
)


def stored_values(vector: Column) -> Column:
    """Return the explicitly stored values of a sparse or dense vector."""
    return unwrap_udt(vector)["values"]


def stored_positions(vector: Column) -> Column:
    """Return the indices of :func:`stored_values` in ascending order."""
    dense_indices = sequence(lit(0), size(stored_values(vector)) - 1)
    return coalesce(unwrap_udt(vector)["indices"], dense_indices)


def stored_entries(vector: Column) -> Column:
    """Return the stored ``(position, value)`` entries of a vector."""
    return arrays_zip(
        stored_positions(vector).alias("position"), stored_values(vector).alias("value")
    )


def nonzero_positions(vector: Column) -> Column:
    """Return the indices of a vector's nonzero values in ascending order."""
    return _filter_nonzero(stored_positions(vector), vector, "position")


def nonzero_values(vector: Column) -> Column:
    """Return the values at :func:`nonzero_positions`."""
    return _filter_nonzero(stored_values(vector), vector, "value")


def _filter_nonzero(unfiltered: Column, vector: Column, field: str) -> Column:
    """Drop explicit zeros. Spark interprets ``filter`` per element, so vectors with no stored zeros skip it."""
    nonzeros = F.filter(stored_entries(vector), lambda entry: entry["value"] != 0)
    return when(array_contains(stored_values(vector), 0.0), nonzeros[field]).otherwise(
        unfiltered
    )
