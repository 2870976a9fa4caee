"""Queries that clean and tokenize text pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textduet.functions.labels import duplicate_label
from textduet.operators.labelling import encode_inference_labels
from textduet.operators.lemmas import lemmatize
from textduet.operators.pairs import (
    unpivot_sides,
    prepare_entail,
    prepare_inference,
    prepare_questions,
)
from textduet.queries import sql
from textduet.sources.tables import read_pairs, read_table


def prepare_inference_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize three-class pairs to alphabetic text, encode their labels and add length features."""
    pairs = prepare_inference(
        encode_inference_labels(read_table(spark, data_dir, "inference_train"))
    )
    length_columns = ["s1_length", "s2_length", "length_diff", "length_ratio"]
    return pairs.select(
        "pair_index", "sentence1_cleaned", "sentence2_cleaned", "label", *length_columns
    )


PREPARE_INFERENCE_PAIRS_SQL = f"""
SELECT pair_index, sentence1_cleaned, sentence2_cleaned, {sql.INFERENCE_LABEL}::DOUBLE AS label,
    s1_length, s2_length, length_diff, length_ratio
FROM {sql.inference()}"""


def prepare_question_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize question pairs to alphabetic text, encode the duplicate flag as a label and add length features."""
    pairs = prepare_questions(read_table(spark, data_dir, "question_train"))
    label = duplicate_label(col("is_duplicate")).alias("label")
    return pairs.select(
        "id",
        "question1_cleaned",
        "question2_cleaned",
        label,
        "q1_length",
        "q2_length",
        "length_diff",
    )


PREPARE_QUESTION_PAIRS_SQL = f"""
SELECT id, question1_cleaned, question2_cleaned, {sql.DUPLICATE_LABEL} AS label, q1_length, q2_length, length_diff
FROM {sql.questions()}"""


def prepare_entail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from binary entailment pairs, concatenate the sentences and add signed length features."""
    pairs = prepare_entail(read_table(spark, data_dir, "entail_train"))
    return pairs.select(
        "pair_index",
        "sentence1_clean",
        "sentence2_clean",
        "combined_text",
        "len_diff",
        "len_ratio",
    )


PREPARE_ENTAIL_PAIRS_SQL = f"""
SELECT pair_index, sentence1_clean, sentence2_clean, combined_text, len_diff, len_ratio FROM {sql.entail()}"""


def tokens_and_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize both sentences of each three-class pair, with and without stop words."""
    pairs = prepare_inference(read_pairs(spark, data_dir, "inference_train"))
    return unpivot_sides(pairs, ["pair_index"], tokens="tokens", filtered="words")


TOKENS_AND_STOP_WORDS_SQL = f"""
SELECT pair_index, side, tokens, words AS filtered FROM {sql.by_side(sql.inference(), "tokens", "words")}"""


def question_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate word bigrams for both questions after stop-word removal."""
    return prepare_questions(read_pairs(spark, data_dir, "question_train")).select(
        "id", "bigrams1", "bigrams2"
    )


QUESTION_BIGRAMS_SQL = f"SELECT id, bigrams1, bigrams2 FROM {sql.questions()}"


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each token in the binary entailment pairs with its lemma from the lexicon."""
    tokens_df = unpivot_sides(
        prepare_entail(read_pairs(spark, data_dir, "entail_train")),
        ["pair_index"],
        tokens="tokens",
    )
    return lemmatize(
        tokens_df, ["pair_index", "side"], read_table(spark, data_dir, "lemma_lexicon")
    )


LEMMATIZE_TOKENS_SQL = f"""
SELECT pair_index, side, list(coalesce(lemma, token) ORDER BY place) AS lemmas,
    count(*) FILTER (lemma <> token)::INT AS n_changed
FROM (
    SELECT pair_index, side, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM {sql.by_side(sql.entail(), "tokens")})
LEFT JOIN (
    SELECT token, first(lemma ORDER BY length(lemma), lemma) AS lemma
    FROM lemma_lexicon WHERE lemma IS NOT NULL GROUP BY token) USING (token)
GROUP BY pair_index, side"""
