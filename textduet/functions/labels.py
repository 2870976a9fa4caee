"""Column expressions for labels and predicted probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nanvl, when

from textduet.functions.numeric import parse_decimal

# The three inference classes, ordered by label index.
CLASS_NAMES = ("entailment", "contradiction", "neutral")
CLASS_TITLES = tuple(name.capitalize() for name in CLASS_NAMES)


def inference_label(gold_label: Column) -> Column:
    """Encode a class name as a numeric label by exact match. Unknown and null values default to neutral."""
    return (
        when(gold_label == CLASS_NAMES[0], 0.0)
        .when(gold_label == CLASS_NAMES[1], 1.0)
        .otherwise(2.0)
    )


def is_unknown_label(gold_label: Column) -> Column:
    """Check whether a class name is null or unknown, so that :func:`inference_label` defaults to neutral."""
    return gold_label.isNull() | ~gold_label.isin(*CLASS_NAMES)


def class_name(label: Column) -> Column:
    """Return the inference class name for a label, or null if the label is invalid."""
    return when(
        is_valid_class(label, len(CLASS_NAMES)),
        lit(list(CLASS_NAMES))[label.cast("int")],
    )


def duplicate_label(flag: Column) -> Column:
    """Parse a duplicate flag as a number. Null becomes 0; a malformed flag becomes null."""
    return when(flag.isNull(), 0.0).otherwise(parse_decimal(flag.cast("string")))


def is_valid_class(value: Column, n_classes: int = 2) -> Column:
    """Check whether a label or prediction is a class index from 0 to ``n_classes - 1``."""
    return value.isin(list(range(n_classes)))


def class_probability(probability: Column, label: int) -> Column:
    """Extract one class's probability from the array, or null if it is missing or NaN."""
    return nanvl(get(probability, label), lit(None).cast("double"))
