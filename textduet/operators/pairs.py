"""Text cleaning, tokenization and feature engineering for the three text-pair tasks.

Each ``prepare_*`` function adds all derived columns for its task. They are projections, so Catalyst
prunes unused columns, and they also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, concat_ws, lit, split, when

from textduet.functions import similarity
from textduet.functions.negation import flags_differ, has_negation
from textduet.functions.numeric import safe_divide
from textduet.functions.text import letters_only, letters_only_length, strip_punctuation
from textduet.functions.tokens import bigrams, drop_stop_words, letter_tokens
from textduet.operators.reshape import stack

SIDES = (1, 2)

# Placeholders for null or empty text.
EMPTY_QUESTION = "empty_question"
EMPTY_SENTENCE = "empty_sentence"

# The engineered features of each task, in feature vector order.
QUESTION_SCALARS = ("q1_length", "q2_length", "length_diff", "token_overlap")
INFERENCE_SCALARS = (
    "s1_length",
    "s2_length",
    "length_diff",
    "length_ratio",
    "token_overlap",
    "dice",
    "edit_distance",
)
ENTAIL_SCALARS = (
    "len_diff",
    "len_ratio",
    "token_overlap",
    "token_overlap_ratio",
    "negation_s1",
    "negation_s2",
    "negation_diff",
)

# Maps each text view of a binary entailment pair to the column that holds its words.
ENTAIL_VIEWS = {
    "combined": "words_combined",
    "sentence1": "words1",
    "sentence2": "words2",
}

# Named column expressions; each layer may reference earlier layers. Layers are cached because
# building an expression takes many calls into the JVM.
_ColumnLayers = tuple[dict[str, Column], ...]


def _apply_layers(pairs: DataFrame, layers: _ColumnLayers) -> DataFrame:
    return reduce(DataFrame.withColumns, layers, pairs)


@cache
def _build_alphabetic_layers(text: str, length: str, placeholder: str) -> _ColumnLayers:
    """Build the letters-only feature expressions. ``text`` and ``length`` are column name templates."""
    text_features = {}
    for side in SIDES:
        raw = col(text.format(side))
        text_features[f"{text.format(side)}_cleaned"] = letters_only(raw, placeholder)
        text_features[length.format(side)] = letters_only_length(raw, placeholder)
        text_features[f"tokens{side}"] = letter_tokens(raw, placeholder)
    cleaned, lengths, tokens = (
        [col(name.format(side)) for side in SIDES]
        for name in (f"{text}_cleaned", length, "tokens{}")
    )
    token_features = {
        "words1": drop_stop_words(tokens[0]),
        "words2": drop_stop_words(tokens[1]),
        "length_diff": F.abs(lengths[0] - lengths[1]),
        "length_ratio": safe_divide(*lengths),
        "token_overlap": similarity.overlap(*tokens),
        "dice": similarity.dice(*tokens),
        "edit_distance": similarity.edit_distance(*cleaned),
    }
    return (
        text_features,
        token_features,
        {f"bigrams{side}": bigrams(col(f"words{side}")) for side in SIDES},
    )


def prepare_questions(pairs: DataFrame) -> DataFrame:
    """Normalize ``question1`` and ``question2`` to lowercase ASCII letters and derive features.

    Adds, per side N, ``questionN_cleaned``, ``tokensN``, ``wordsN`` (without stop words) and
    ``bigramsN``; then :data:`QUESTION_SCALARS`, ``length_ratio``, ``dice`` and ``edit_distance``.
    """
    return _apply_layers(
        pairs, _build_alphabetic_layers("question{}", "q{}_length", EMPTY_QUESTION)
    )


def prepare_inference(pairs: DataFrame) -> DataFrame:
    """Normalize three-class ``sentence1`` and ``sentence2`` to lowercase ASCII letters and derive features.

    Adds, per side N, ``sentenceN_cleaned``, ``tokensN``, ``wordsN`` (without stop words) and
    ``bigramsN``; then :data:`INFERENCE_SCALARS`.
    """
    return _apply_layers(
        pairs, _build_alphabetic_layers("sentence{}", "s{}_length", EMPTY_SENTENCE)
    )


@cache
def _build_entail_layers() -> _ColumnLayers:
    text1 = col("sentence1_clean")
    text2 = col("sentence2_clean")
    words = col("words1"), col("words2")
    text_features = {
        "combined_text": concat_ws(" ", text1, text2),
        "len_diff": F.length(text1) - F.length(text2),
        "len_ratio": safe_divide(F.length(text1), F.length(text2)),
        "tokens1": split(text1, " "),
        "tokens2": split(text2, " "),
    }
    word_features = {
        "words_combined": when(text2 != "", concat(*words))
        .when(text1 != "", words[0])
        .otherwise(array()),
        "token_overlap": similarity.overlap(*words),
        "token_overlap_ratio": similarity.overlap_ratio(*words),
        "negation_s1": has_negation(words[0]),
        "negation_s2": has_negation(words[1]),
    }
    return (
        {
            f"sentence{side}_clean": strip_punctuation(col(f"sentence{side}"))
            for side in SIDES
        },
        text_features,
        {f"words{side}": drop_stop_words(col(f"tokens{side}")) for side in SIDES},
        word_features,
        {"negation_diff": flags_differ(col("negation_s1"), col("negation_s2"))},
    )


def prepare_entail(pairs: DataFrame) -> DataFrame:
    """Lowercase ``sentence1`` and ``sentence2``, strip punctuation and derive binary entailment features.

    Adds, per side N, ``sentenceN_clean``, ``tokensN`` and ``wordsN`` (without stop words); then
    ``combined_text``, its ``words_combined`` and :data:`ENTAIL_SCALARS`. An empty text yields one
    empty token, which the combined view keeps only if it is followed by a non-empty text.
    """
    return _apply_layers(pairs, _build_entail_layers())


def unpivot_sides(
    prepared: DataFrame, keep_cols: Sequence[str] = (), **columns: str
) -> DataFrame:
    """Return one row per pair and ``side``. ``terms="words"`` unpivots ``words1``/``words2`` into ``terms``."""
    records = [
        {
            "side": side,
            **{name: col(f"{prefix}{side}") for name, prefix in columns.items()},
        }
        for side in SIDES
    ]
    return stack(prepared, keep_cols, records)


def unpivot_views(prepared: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per binary entailment pair and ``text_view``, with the view's words as ``terms``."""
    return stack(
        prepared,
        keep_cols,
        [
            {"text_view": view, "terms": col(words)}
            for view, words in ENTAIL_VIEWS.items()
        ],
    )


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both inputs on their common columns, adding ``dataset`` to identify each row's source."""
    common_cols = [name for name in test.columns if name in train.columns]
    return train.select(lit("train").alias("dataset"), *common_cols).unionByName(
        test.select(lit("test").alias("dataset"), *common_cols)
    )
