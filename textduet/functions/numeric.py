"""Safe arithmetic, strict number parsing and deterministic pseudorandom values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    log,
    regexp_extract,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

SEED = 42

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def idf(n_documents: Column | int, doc_freq: Column) -> Column:
    """Compute the smoothed inverse document frequency, ``ln((N + 1) / (df + 1))``."""
    return log((n_documents + 1) / (doc_freq + 1))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A{pattern}\z")


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer. Invalid input returns null."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number, ignoring surrounding whitespace. Invalid input returns null.

    A plain cast would also accept 'NaN', 'Infinity' and Java literals such as '1d'.
    """
    return regexp_extract(text, rf"(?U)\A\s*({DECIMAL_PATTERN})\s*\z", 1).try_cast(
        "double"
    )


def hash_to_uniform(key: Column, salt: str, seed: int = SEED) -> Column:
    """Hash ``key`` to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result does not depend on row order, partitioning or task retries.
    Different salts produce independent values.
    """
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 11) / float(2**53)
