"""Tests for applying word embeddings when the full table is too large to broadcast."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path
from textwrap import dedent

import pyarrow as pa
import pytest

from tests.helpers import create_dataframe, collect_tuples
from textduet.models import embeddings


def test_joins_only_words_missing_from_broadcast(spark, set_conf, monkeypatch):
    table = [("a", 9, [1.0, 0.0]), ("b", 5, [0.0, 1.0]), ("c", 2, [4.0, 8.0])]
    table = create_dataframe(
        spark, table, "word string, n_occurrences long, embedding array<float>"
    )
    stage = embeddings.WordVectors(table, inputCol="words", outputCol="mean", size=2)
    texts_df = create_dataframe(
        spark,
        enumerate([["a", "b"], ["a", "c", "c", "x"], ["x"], []]),
        "id int, words array<string>",
    )
    joined_words = []
    original_join_lookup = embeddings.join_lookup

    def spy_join_lookup(tokens_df, *args):
        joined_words.extend(row.word for row in tokens_df.collect())
        return original_join_lookup(tokens_df, *args)

    monkeypatch.setattr(embeddings, "join_lookup", spy_join_lookup)
    set_conf("spark.textduet.maxBroadcastBytes", "30")
    means = sorted(collect_tuples(stage.embed(texts_df).select("id", "mean.*")))
    assert means == [
        (0, 2, [0.5, 0.5]),
        (1, 3, [2.25, 4.0]),
        (2, 0, [0.0, 0.0]),
        (3, 0, [0.0, 0.0]),
    ]
    assert sorted(joined_words) == ["c", "c", "x", "x"]


@pytest.mark.parametrize(
    ("words", "known", "places"),
    [
        (["b", None, "x", "", "b"], ["a", "", "b"], [2, -1, -1, 1, 2]),
        ([], ["a"], []),
        (["a"], [], [-1]),
    ],
)
def test_word_lookup_returns_vocabulary_indices(words, known, places):
    assert (
        embeddings._places(
            pa.array(words, pa.string()), pa.array(known, pa.string())
        ).tolist()
        == places
    )


def test_word_lookup_uses_less_memory_than_vocabulary():
    # Arrow only reports peak memory per process, so run the lookup in a subprocess.
    script = """
        import pyarrow as pa
        from textduet.models.embeddings import _places
        known = pa.array([f"word{number}" for number in range(300_000)])
        before = pa.default_memory_pool().max_memory()
        assert _places(pa.array(["word7", "other"]), known).tolist() == [7, -1]
        assert pa.default_memory_pool().max_memory() - before < known.nbytes
    """
    subprocess.run(
        [sys.executable, "-c", dedent(script)],
        check=True,
        cwd=Path(__file__).parents[1],
    )
