"""Vocabulary, feature hashing and TF-IDF queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, count, lit

from textduet.functions.labels import CLASS_NAMES
from textduet.models.features import (
    INFERENCE_BIGRAM_VOCAB_SIZE,
    INFERENCE_HASH_BUCKETS,
    INFERENCE_WORD_VOCAB_SIZE,
    QUESTION_HASH_BUCKETS,
)
from textduet.operators import diagnostics, hashing, vocabulary
from textduet.operators.labelling import encode_inference_labels
from textduet.operators.pairs import (
    ENTAIL_VIEWS,
    SIDES,
    unpivot_sides,
    unpivot_views,
    prepare_entail,
    prepare_inference,
    prepare_questions,
    union_train_test,
)
from textduet.operators.reshape import stack, fill_missing_keys
from textduet.queries import sql
from textduet.sources.tables import read_pairs, read_table

_QUESTION_SIDES = sql.by_side(sql.questions(), "words", "bigrams")
_INFERENCE_SIDES = sql.by_side(sql.inference(), "words", "bigrams")
_WORD_VOCABULARY = sql.vocabulary(
    _INFERENCE_SIDES, "side", "words", INFERENCE_WORD_VOCAB_SIZE
)
_VIEW_VOCABULARY = sql.vocabulary(
    sql.by_view(sql.entail()), "text_view", "words", vocabulary.MAX_VOCAB_SIZE
)


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each training question's words and bigrams into sparse count vectors of 1,000 buckets each."""
    pairs = prepare_questions(read_pairs(spark, data_dir, "question_train"))
    questions = unpivot_sides(pairs, ["id"], words="words", bigrams="bigrams")
    questions = hashing.hash_terms(
        questions, "words", QUESTION_HASH_BUCKETS, "word_slots", "word_counts"
    )
    questions = hashing.hash_terms(
        questions, "bigrams", QUESTION_HASH_BUCKETS, "bigram_slots", "bigram_counts"
    )
    return questions.drop("words", "bigrams")


def _bucket_counts_sql(kind: str) -> str:
    return f"""(
        SELECT id, side, list(slot ORDER BY slot) AS {kind}_slots, list(n ORDER BY slot) AS {kind}_counts
        FROM (
            SELECT id, side, slot, count(*)::INT AS n
            FROM (SELECT id, side, unnest({kind}s) AS term FROM (SELECT DISTINCT * FROM questions))
            JOIN {sql.hash_terms("questions", f"{kind}s", QUESTION_HASH_BUCKETS)} USING (term) GROUP BY ALL)
        GROUP BY ALL)"""


HASHED_TERM_COUNTS_SQL = f"""
WITH questions AS (SELECT id, side, words, bigrams FROM {_QUESTION_SIDES})
SELECT id, side, coalesce(word_slots, []) AS word_slots, coalesce(word_counts, []) AS word_counts,
    coalesce(bigram_slots, []) AS bigram_slots, coalesce(bigram_counts, []) AS bigram_counts
FROM questions
LEFT JOIN {_bucket_counts_sql("word")} USING (id, side)
LEFT JOIN {_bucket_counts_sql("bigram")} USING (id, side)"""


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights over 200 hash buckets for each side of the three-class pairs."""
    pairs = prepare_inference(read_pairs(spark, data_dir, "inference_train"))
    n_pairs = read_table(spark, data_dir, "inference_train").count()
    sentences = unpivot_sides(pairs, ["pair_index"], terms="words")
    return hashing.compute_hashed_tfidf(
        sentences, ["side"], INFERENCE_HASH_BUCKETS, n_pairs, vocabulary.MIN_DOC_FREQ
    )


HASHED_TFIDF_SQL = f"""
WITH sentences AS (SELECT pair_index, side, words FROM {_INFERENCE_SIDES})
SELECT pair_index, side, slot, tf,
    CASE WHEN df < 2 THEN 0 ELSE tf * ln(((SELECT count(*) FROM inference_train) + 1) / (df + 1)) END AS weight
FROM (
    SELECT pair_index, side, slot, count(*)::INT AS tf, count(*) OVER (PARTITION BY side, slot) AS df
    FROM (SELECT pair_index, side, unnest(words) AS term FROM sentences)
    JOIN {sql.hash_terms("sentences", "words", INFERENCE_HASH_BUCKETS)} USING (term)
    GROUP BY pair_index, side, slot)"""


def hash_slot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the words in each hash bucket to detect collisions and interpret model weights."""
    questions = unpivot_sides(
        prepare_questions(read_pairs(spark, data_dir, "question_train")), terms="words"
    )
    return hashing.profile_hash_buckets(questions, ["side"], QUESTION_HASH_BUCKETS)


HASH_SLOT_LOAD_SQL = f"""
WITH questions AS (SELECT side, words FROM {_QUESTION_SIDES})
SELECT side, slot, count(*) AS n_words, sum(n)::BIGINT AS n_occurrences,
    first(term ORDER BY n DESC, term) AS top_word, max(n) / sum(n) AS top_share
FROM (SELECT side, term, count(*) AS n FROM (SELECT side, unnest(words) AS term FROM questions) GROUP BY ALL)
JOIN {sql.hash_terms("questions", "words", QUESTION_HASH_BUCKETS)} USING (term)
GROUP BY side, slot"""


def _fit_side_vocabulary(
    spark: SparkSession, data_dir: str, stem: str, max_terms: int
) -> DataFrame:
    sentences = unpivot_sides(
        prepare_inference(read_pairs(spark, data_dir, "inference_train")), terms=stem
    )
    vocab_df = vocabulary.fit_vocabulary(sentences, ["side"], max_terms)
    return vocab_df.select("side", "term", "term_index", "n_occurrences", "n_rows")


def word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-side vocabulary of the 300 most frequent words that occur in at least two three-class pairs."""
    return _fit_side_vocabulary(spark, data_dir, "words", INFERENCE_WORD_VOCAB_SIZE)


WORD_VOCABULARY_SQL = (
    f"SELECT side, term, term_index, n_occurrences, n_rows FROM {_WORD_VOCABULARY}"
)


def bigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-side vocabulary of the 200 most frequent bigrams that occur in at least two three-class pairs."""
    return _fit_side_vocabulary(
        spark, data_dir, "bigrams", INFERENCE_BIGRAM_VOCAB_SIZE
    ).withColumnRenamed("term", "bigram")


BIGRAM_VOCABULARY_SQL = f"""
SELECT side, term AS bigram, term_index, n_occurrences, n_rows
FROM {sql.vocabulary(_INFERENCE_SIDES, "side", "bigrams", INFERENCE_BIGRAM_VOCAB_SIZE)}"""


def vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode three-class test sentences as sparse count vectors using each side's training vocabulary."""
    vocab_rows = sorted(
        word_vocabulary(spark, data_dir).collect(), key=lambda row: row.term_index
    )
    pairs = prepare_inference(read_pairs(spark, data_dir, "inference_test"))
    for side in SIDES:
        terms = [row.term for row in vocab_rows if row.side == side]
        pairs = vocabulary.count_known_terms(
            pairs, f"words{side}", terms, f"indexes{side}", f"counts{side}"
        )
        pairs = pairs.withColumn(f"width{side}", lit(len(terms)))
    return unpivot_sides(
        pairs,
        ["pair_index"],
        width="width",
        term_indexes="indexes",
        term_counts="counts",
    )


VOCABULARY_COUNTS_SQL = f"""
WITH vocabulary AS {_WORD_VOCABULARY},
sentences AS (SELECT pair_index, side, words FROM {sql.by_side(sql.inference("inference_test"), "words")}),
counts AS (
    SELECT pair_index, side, term_index, count(*)::INT AS n
    FROM (SELECT pair_index, side, unnest(words) AS term FROM sentences) JOIN vocabulary USING (side, term)
    GROUP BY ALL)
SELECT pair_index, side, (SELECT count(*)::INT FROM vocabulary WHERE side = sentences.side) AS width,
    coalesce(list(term_index ORDER BY term_index) FILTER (n > 0), []) AS term_indexes,
    coalesce(list(n ORDER BY term_index) FILTER (n > 0), []) AS term_counts
FROM sentences LEFT JOIN counts USING (pair_index, side) GROUP BY pair_index, side"""


def _fit_view_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    views = unpivot_views(prepare_entail(read_pairs(spark, data_dir, "entail_train")))
    return vocabulary.fit_vocabulary(views, ["text_view"]).drop("term_index")


def idf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the vocabulary and IDF for each side of the two-class pairs and for their combined text."""
    return vocabulary.with_idf(
        _fit_view_vocabulary(spark, data_dir),
        read_table(spark, data_dir, "entail_train").count(),
    )


IDF_TABLE_SQL = f"""
SELECT text_view, term, n_occurrences, n_rows, ln(((SELECT count(*) FROM entail_train) + 1) / (n_rows + 1)) AS idf
FROM {_VIEW_VOCABULARY}"""


def tfidf_three_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for two-class training and test pairs, with IDF fitted on the training pairs."""
    pairs = union_train_test(
        read_pairs(spark, data_dir, "entail_train"),
        read_pairs(spark, data_dir, "entail_test"),
    )
    views = unpivot_views(prepare_entail(pairs), ["dataset", "pair_index"])
    return vocabulary.compute_tfidf_weights(
        views, idf_table(spark, data_dir), ["text_view"]
    )


TFIDF_THREE_VIEWS_SQL = f"""
WITH pairs AS (SELECT 'train' AS dataset, * FROM entail_train UNION ALL SELECT 'test', * FROM entail_test)
SELECT dataset, pair_index, text_view, term, count(*)::INT AS tf, count(*) * idf AS weight
FROM (SELECT dataset, pair_index, text_view, unnest(words) AS term FROM {sql.by_view(sql.entail("pairs"))})
JOIN ({IDF_TABLE_SQL}) USING (text_view, term)
GROUP BY dataset, pair_index, text_view, term, idf"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the two-class test text each view's training vocabulary covers."""
    vocab_df = _fit_view_vocabulary(spark, data_dir)
    vocab_sizes = vocab_df.groupBy("text_view").agg(count("*").alias("vocabulary_size"))
    views = unpivot_views(
        prepare_entail(read_pairs(spark, data_dir, "entail_test")), ["pair_index"]
    )
    report = vocab_sizes.join(
        vocabulary.compute_vocabulary_coverage(
            views, "pair_index", vocab_df, ["text_view"]
        ),
        "text_view",
        "full",
    )
    count_cols = [
        "vocabulary_size",
        "n_tokens",
        "n_unknown",
        "n_unknown_terms",
        "n_rows_uncovered",
    ]
    return fill_missing_keys(
        report, [{"text_view": view} for view in ENTAIL_VIEWS], count_cols
    )


VOCABULARY_COVERAGE_SQL = f"""
WITH vocabulary AS {_VIEW_VOCABULARY},
views AS (SELECT unnest({sql.string_list_literal(ENTAIL_VIEWS)}) AS text_view),
tokens AS (SELECT pair_index, text_view, unnest(words) AS term FROM {sql.by_view(sql.entail("entail_test"))})
SELECT text_view, (SELECT count(*) FROM vocabulary WHERE text_view = views.text_view) AS vocabulary_size,
    count(term) AS n_tokens, count(term) FILTER (n_rows IS NULL) AS n_unknown,
    count(DISTINCT term) FILTER (n_rows IS NULL) AS n_unknown_terms,
    (SELECT count(*) FROM entail_test) - count(DISTINCT pair_index) FILTER (n_rows > 0) AS n_rows_uncovered,
    1 - n_unknown / nullif(n_tokens, 0) AS coverage
FROM views LEFT JOIN tokens USING (text_view) LEFT JOIN vocabulary USING (text_view, term) GROUP BY text_view"""


def vocabulary_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word and bigram counts per question side, to help choose vocabulary sizes."""
    pairs = prepare_questions(read_pairs(spark, data_dir, "question_train"))
    group_keys = [
        {"side": side, "term_kind": kind}
        for side in SIDES
        for kind in ("word", "bigram")
    ]
    documents = stack(
        pairs,
        [],
        [
            {**key, "terms": col("{term_kind}s{side}".format(**key))}
            for key in group_keys
        ],
    )
    estimates = vocabulary.estimate_vocabulary_size(documents, ["side", "term_kind"])
    return fill_missing_keys(
        estimates, group_keys, ["n_occurrences", "distinct_estimate"]
    )


def label_cue_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that predict the three-class label from one sentence alone, scored by chi-square."""
    label_counts = dict(
        encode_inference_labels(read_table(spark, data_dir, "inference_train"))
        .groupBy("label")
        .count()
        .collect()
    )
    pairs = prepare_inference(
        encode_inference_labels(read_pairs(spark, data_dir, "inference_train"))
    )
    documents = unpivot_sides(pairs, ["label"], terms="tokens").withColumn(
        "terms", array_remove("terms", "")
    )
    word_stats = diagnostics.compute_word_label_association(
        documents,
        ["side"],
        [label_counts.get(label, 0) for label in range(len(CLASS_NAMES))],
    )
    count_cols = [
        col("counts")[label].alias(f"n_{name}")
        for label, name in enumerate(CLASS_NAMES)
    ]
    return word_stats.select("side", "word", *count_cols, "chi_square", "cue_label")


LABEL_CUE_WORDS_SQL = f"""
WITH totals AS (
    SELECT {
        sql.INFERENCE_LABEL
    } AS label, count(*) AS total, sum(count(*)) OVER () AS n FROM inference_train GROUP BY 1),
held AS (
    SELECT side, {sql.INFERENCE_LABEL} AS held_by, unnest(list_distinct(tokens)) AS word
    FROM {sql.by_side(sql.inference(), "tokens")}),
cells AS (
    SELECT side, word, label, total, count(*) FILTER (held_by = label) AS present, count(*) * total / n AS expected
    FROM held, totals WHERE word <> '' GROUP BY side, word, label, total, n HAVING count(*) > 1)
SELECT side, word,
    {", ".join(f"sum(if(label = {label}, present, 0))::BIGINT AS n_{name}" for label, name in enumerate(CLASS_NAMES))},
    sum((present - expected) ** 2 * (1 / expected + {sql.safe_divide("1", "total - expected")})) AS chi_square,
    first(label ORDER BY present / total DESC, label) AS cue_label
FROM cells GROUP BY side, word"""
