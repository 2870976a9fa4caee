"""Negation flags."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_overlap,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# English negation words and contractions.
NEGATION_WORDS = tuple("""
    no not never none nobody nothing neither nor nowhere hardly scarcely barely
    doesn't isn't wasn't shouldn't wouldn't couldn't won't can't don't
    """.split())

# Match apostrophes only inside a word, to exclude surrounding quotation marks.
_WORD_PATTERN = "[{0}](?:[{0}']*[{0}])?".format(string.ascii_letters)


def has_negation(tokens: Column) -> Column:
    """Return 1 if any of the lowercase tokens is a negation word, else 0. Null input returns 0."""
    negations = split(lit(" ".join(NEGATION_WORDS)), " ")
    return when(arrays_overlap(tokens, negations), 1).otherwise(0)


def text_has_negation(text: Column) -> Column:
    """Flag negation in raw text, where contractions are intact. Curly apostrophes are normalized first."""
    normalized = replace(text, lit("’"), lit("'"))
    return has_negation(
        transform(regexp_extract_all(normalized, lit(_WORD_PATTERN), 0), lower)
    )


def flags_differ(left: Column, right: Column) -> Column:
    """Return 1 if exactly one side is flagged, else 0."""
    return (left != right).cast("int")
