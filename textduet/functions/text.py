"""Text normalization, either by keeping only ASCII letters or by stripping punctuation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)


def _expand_char_class(characters: str) -> str:
    """Build the body of a regex character class, listing each character explicitly.

    The JVM then tests a character with one table lookup. Ranges such as ``a-z`` become chained
    predicates, which are slower.
    """
    return "".join(c if c.isalpha() else f"\\x{ord(c):02x}" for c in characters)


_NOT_LETTER_OR_WHITE_SPACE = (
    f"[^{_expand_char_class(string.ascii_letters + string.whitespace)}]"
)
_NOT_LETTER_OR_SPACE = f"[^{_expand_char_class(string.ascii_letters)} ]"
# Unicode whitespace is category Z plus these control characters.
_CONTROL_WHITE_SPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f\x85"
_SEPARATOR_PATTERN = (
    rf"[{_expand_char_class(string.punctuation + _CONTROL_WHITE_SPACE)}\p{{Z}}]+"
)


def is_missing(text: Column) -> Column:
    """Check whether text is null or empty. Whitespace-only text does not count as missing."""
    return text.isNull() | (text == "")


def letters_only(text: Column, placeholder: str) -> Column:
    """Lowercase ASCII letters, keep ASCII whitespace and replace every other character with a space.

    Spaces are not collapsed, so length is preserved. Null or empty text becomes ``placeholder``.
    """
    cleaned = lower(regexp_replace(text, _NOT_LETTER_OR_WHITE_SPACE, " "))
    return when(text != "", cleaned).otherwise(placeholder)


def letters_only_length(text: Column, placeholder: str) -> Column:
    """Return the output length of :func:`letters_only` without the cost of normalizing the text."""
    return when(text != "", length(text)).otherwise(len(placeholder))


def letters_and_spaces(text: Column, placeholder: str) -> Column:
    """Normalize like :func:`letters_only`, but also replace tabs and line breaks with spaces."""
    cleaned = lower(regexp_replace(text, _NOT_LETTER_OR_SPACE, " "))
    return when(text != "", cleaned).otherwise(placeholder)


def strip_punctuation(text: Column) -> Column:
    """Lowercase, collapse each run of ASCII punctuation and Unicode whitespace into one space, and trim.

    Digits, accents and non-Latin scripts are preserved. Null becomes an empty string.
    """
    return trim(regexp_replace(lower(coalesce(text, lit(""))), _SEPARATOR_PATTERN, " "))
