"""Token lemmatization using a lexicon table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_if,
    length,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from textduet.functions.arrays import map_lookup
from textduet.operators.joins import join_lookup, estimate_size_bytes

SMALL_LEXICON_BYTES = 8 * 2**20


def build_lemma_lookup(lexicon: DataFrame) -> DataFrame:
    """Select the shortest ``lemma`` for each ``token``, breaking ties by code-point order."""
    shortest = min_by("lemma", struct(length("lemma"), "lemma"))
    return (
        lexicon.dropna(subset=["token", "lemma"])
        .groupBy("token")
        .agg(shortest.alias("lemma"))
    )


def lemmatize(
    texts: DataFrame,
    keys: Sequence[str],
    lexicon: DataFrame,
    small_lexicon_bytes: int = SMALL_LEXICON_BYTES,
) -> DataFrame:
    """Map each text's ``tokens`` to ``lemmas``, preserving order, and count the changes in ``n_changed``.

    ``keys`` uniquely identify a text. Tokens without a lemma are left unchanged. A lexicon of up to
    ``small_lexicon_bytes`` is applied as a map lookup, which avoids shuffling the texts; a larger one
    is joined to the exploded tokens.
    """
    if estimate_size_bytes(lexicon) <= small_lexicon_bytes:
        return _lemmatize_in_row(
            texts, keys, dict(build_lemma_lookup(lexicon).collect())
        )
    return _lemmatize_by_join(texts, keys, build_lemma_lookup(lexicon))


def _lemmatize_in_row(
    texts: DataFrame, keys: Sequence[str], lemma_lookup: dict[str, str]
) -> DataFrame:
    lemmas = transform(
        "tokens", lambda token: coalesce(map_lookup(lemma_lookup, token), token)
    )
    changed = array_remove(
        zip_with("tokens", "lemmas", lambda token, lemma: token != lemma), False
    )
    return (
        texts.withColumn("tokens", coalesce("tokens", array()))
        .withColumn("lemmas", lemmas)
        .select(*keys, "lemmas", size(changed).alias("n_changed"))
    )


def _lemmatize_by_join(
    texts: DataFrame, keys: Sequence[str], lemma_lookup: DataFrame
) -> DataFrame:
    tokens = texts.select(*keys, posexplode_outer("tokens").alias("position", "token"))
    indexed_lemma = when(
        col("position").isNotNull(),
        struct("position", coalesce("lemma", "token").alias("lemma")),
    )
    return (
        join_lookup(tokens, lemma_lookup, ["token"], "left")
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(indexed_lemma))["lemma"].alias("lemmas"),
            count_if(col("lemma") != col("token")).cast("int").alias("n_changed"),
        )
    )
