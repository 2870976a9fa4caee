"""Tokenization, stop word removal and bigrams as column expressions that match MLlib's transformers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    expr,
    lit,
    rtrim,
    split,
    transform,
)

from textduet.functions.arrays import bind, drop_first
from textduet.functions.text import letters_and_spaces

# The 181 default English stop words that ship with Spark.
STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
    her hers herself it its itself they them their theirs themselves what which who whom this that
    these those am is are was were be been being have has had having do does did doing a an the and
    but if or because as until while of at by for with about against between into through during
    before after above below to from up down in out on off over under again further then once here
    there when where why how all any both each few more most other some such no nor not only own
    same so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll
    i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've
    they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't
    shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's
    what's when's where's who's why's would
    """.split())

# A SQL lambda needs a single Py4J call to the JVM; ``isin`` would need one call per word.
_IS_CONTENT_WORD = "word -> word NOT IN ({})".format(
    ", ".join("'{}'".format(word.replace("'", r"\'")) for word in STOP_WORDS)
)


def split_at_spaces(text: Column) -> Column:
    """Split on every space, keeping empty tokens except trailing ones."""
    # Prepend a space and drop the resulting first token, so all-space text yields an empty array.
    return drop_first(split(rtrim(concat(lit(" "), text)), " "))


def letter_tokens(text: Column, placeholder: str) -> Column:
    """Split raw text into lowercase tokens on every character that is not an ASCII letter.

    'A, b.' yields 'a', '', 'b'. Null or empty text yields only ``placeholder``.
    """
    return split_at_spaces(letters_and_spaces(text, placeholder))


def drop_stop_words(tokens: Column) -> Column:
    """Remove English stop words from lowercase tokens, preserving order, duplicates and empty tokens."""
    return call_function("filter", tokens, expr(_IS_CONTENT_WORD))


def bigrams(tokens: Column) -> Column:
    """Build bigrams by joining each pair of adjacent tokens with a space."""

    def join_adjacent(items: Column) -> Column:
        return transform(
            drop_first(items),
            lambda next_token, i: concat_ws(" ", items[i], next_token),
        )

    return bind(tokens, join_adjacent)
