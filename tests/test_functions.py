"""Test column expressions against pure Python implementations and MLlib text stages."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer, VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr

from tests.helpers import create_dataframe, collect_tuples
from tests.odd_rows import TEXTS
from textduet.functions import labels, negation, numeric, similarity, text, tokens
from textduet.functions.arrays import map_lookup, term_counts
from textduet.functions.vectors import stored_entries


@pytest.fixture(scope="module")
def texts(spark):
    """Return a DataFrame of the edge-case texts plus random strings built from edge-case fragments."""
    fragments = [*"aAb I.,'_-\t\n\v7éİ😀\xa0\x1f", "  ", "the", "not"]
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(400)
    ]
    return create_dataframe(
        spark, [(value,) for value in TEXTS + random_texts], "text string"
    )


def apply_column_function(spark, function, values, data_type):
    return [
        result
        for (result,) in collect_tuples(
            create_dataframe(spark, zip(values), f"x {data_type}").select(
                function(col("x"))
            )
        )
    ]


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_letters_only_preserves_length(texts):
    allowed_chars = string.ascii_letters + string.whitespace
    cleaned_df = texts.select(
        "text",
        text.letters_only(texts.text, "none"),
        text.letters_only_length(texts.text, "none"),
    )
    for raw, result, length in collect_tuples(cleaned_df):
        assert result == (
            "".join(c.lower() if c in allowed_chars else " " for c in raw)
            if raw
            else "none"
        )
        assert length == len(result)


def test_strip_punctuation_matches_python_and_is_idempotent(texts):
    stripped = text.strip_punctuation(texts.text)
    punctuation_to_space = dict.fromkeys(map(ord, string.punctuation), " ")
    for raw, result, reapplied in collect_tuples(
        texts.select("text", stripped, text.strip_punctuation(stripped))
    ):
        assert (
            result
            == reapplied
            == " ".join((raw or "").lower().translate(punctuation_to_space).split())
        )


def test_all_unicode_whitespace_separates_words(spark):
    spaces = [chr(code) for code in range(0x3100) if chr(code).isspace()]
    assert set(
        apply_column_function(
            spark, text.strip_punctuation, [f"a{space}b" for space in spaces], "string"
        )
    ) == {"a b"}


def test_stop_words_match_spark_defaults(spark):
    assert list(tokens.STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokens_words_and_bigrams_match_mllib(texts):
    stages = [
        Tokenizer(inputCol="cleaned", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
    ]
    mllib_df = PipelineModel(stages).transform(
        texts.withColumn("cleaned", text.letters_only(texts.text, "no_text"))
    )
    tokens_col = tokens.letter_tokens(col("text"), "no_text")
    words_col = tokens.drop_stop_words(tokens_col)
    for row in collect_tuples(
        mllib_df.select(
            "tokens",
            "words",
            "bigrams",
            tokens_col,
            words_col,
            tokens.bigrams(words_col),
        )
    ):
        assert row[:3] == row[3:]


def test_term_counts(texts):
    tokens_col = tokens.letter_tokens(texts.text, "none")
    for terms, counts in collect_tuples(
        texts.select(tokens_col, term_counts(tokens_col))
    ):
        assert [(entry["term"], entry["tf"]) for entry in counts] == sorted(
            Counter(terms).items()
        )


@pytest.mark.parametrize(
    "dictionary",
    [{}, {"": "empty", "猫": "cat", **{f"w{n}": str(n) for n in range(500)}}],
)
def test_map_lookup(spark, dictionary):
    keys = ["", "猫", "w7", "w499", "W7", None]
    assert apply_column_function(
        spark, lambda key: map_lookup(dictionary, key), keys, "string"
    ) == [dictionary.get(key) for key in keys]


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        (["a", "a", "", "b"], ["a", "", "", "c"], (2, 0.5, 2 / 6, 0.5)),
        ([""], [""], (1, 1.0, 1.0, 1.0)),
        ([], ["a"], (0, 0.0, 0.0, 0.0)),
        ([], [], (0, 0.0, 0.0, 0.0)),
    ],
)
def test_token_similarities(spark, left, right, expected):
    pair_df = create_dataframe(
        spark, [(left, right)], "a array<string>, b array<string>"
    )
    measures = (
        similarity.overlap,
        similarity.dice,
        similarity.overlap_ratio,
        similarity.jaccard,
    )
    assert collect_tuples(
        pair_df.select(*[measure(pair_df.a, pair_df.b) for measure in measures])
    ) == [expected]


def test_edit_distance_with_and_without_threshold(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("ab ", k=rng.randrange(16))) for _ in range(300)]
    pairs_df = create_dataframe(
        spark, [*zip(words, words[1:]), ("same", "same")], "a string, b string"
    )
    distances = [
        similarity.edit_distance(pairs_df.a, pairs_df.b, threshold)
        for threshold in (None, 5)
    ]
    for a, b, unbounded, bounded in collect_tuples(
        pairs_df.select("a", "b", *distances)
    ):
        assert unbounded == levenshtein(a, b)
        assert bounded == (unbounded if unbounded <= 5 else -1)


def test_negation_in_tokens(spark):
    token_lists = [["no"], ["never", None], ["nothings"], [None], [], None]
    assert apply_column_function(
        spark, negation.has_negation, token_lists, "array<string>"
    ) == [1, 1, 0, 0, 0, 0]


def test_negation_in_raw_text(texts):
    for raw, flag in collect_tuples(
        texts.select("text", negation.text_has_negation(texts.text))
    ):
        words = {
            token.strip("'").lower()
            for token in re.findall("[A-Za-z']+", (raw or "").replace("’", "'"))
        }
        assert flag == bool(words & set(negation.NEGATION_WORDS))


def test_duplicate_label_parses_only_decimal_numbers(spark):
    cases = {
        None: 0.0,
        " 1\n": 1.0,
        "1.0": 1.0,
        "2": 2.0,
        ".5": 0.5,
        "": None,
        "NaN": None,
        "1d": None,
        "1 1": None,
    }
    assert apply_column_function(
        spark, labels.duplicate_label, cases, "string"
    ) == list(cases.values())


def test_class_names_and_labels_round_trip(spark):
    names = [*labels.CLASS_NAMES, "-", None]
    assert apply_column_function(spark, labels.inference_label, names, "string") == [
        0.0,
        1.0,
        2.0,
        2.0,
        2.0,
    ]
    label_values = [0.0, 1.0, 2.0, 0.5, 3.0, 1e99, float("nan"), None]
    assert apply_column_function(spark, labels.class_name, label_values, "double") == [
        *labels.CLASS_NAMES,
        None,
        None,
        None,
        None,
        None,
    ]


def test_hash_to_uniform_is_uniform_and_uncorrelated_across_salts(spark):
    samples_df = spark.range(40_000).select(
        *[numeric.hash_to_uniform(col("id"), salt).alias(salt) for salt in "ab"]
    )
    low, high, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert 0 <= low < 0.001 and 0.999 < high < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert correlation == pytest.approx(0, abs=0.02)


def test_stored_entries_of_sparse_and_dense_vectors(spark):
    df = create_dataframe(
        spark,
        [(0, 0, 0, 7, 0, 0), (1, 2, 3, 4, 5, 6)],
        "a int, b int, c int, d int, e int, f int",
    )
    vectors_df = VectorAssembler(inputCols=df.columns, outputCol="vector").transform(df)
    sparse, dense = (
        row[0] for row in vectors_df.select(stored_entries(col("vector"))).collect()
    )
    assert sparse == [(3, 7.0)]
    assert dense == [(i, i + 1.0) for i in range(6)]
