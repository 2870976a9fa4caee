"""Synthetic documents for the corpus tests. All words, including the insults, are invented."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_dataframe

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "nu", "ri", "so", "pe"],
    "bb": ["sch", "ung", "öst", "keit", "ach", "pfl", "erz", "üb"],
    "cc": ["жа", "ше", "до", "ру", "би", "фы", "ля", "ск"],
}
INSULTS = ["grumblewick", "snarfblat", "dweezlox"]

# Column names that operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "doc score size shard position fingerprint row block rank start length ids count key name slot rate copies spans "
    "kept n_tokens result first_id stretch trains piece_id posterior virtual_slot"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  two",
    "12 34 !!",
    "naïve 字 😀 x\x00y",
    "same text twice",
    "same text twice",
]


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate synthetic text in which the shorter words are the most frequent."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def insert_insults(text: str, seed: int) -> str:
    """Insert two invented insults at random word positions in the text."""
    rng, words = random.Random(seed), text.split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, duplicate and very long texts, a duplicate row, and a null id."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(-1, 30_000), generate_text(-2, 90)],
            first_id,
        )
    )
    return [*rows, rows[-1], (None, generate_text(-3, 20))]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        create_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )
