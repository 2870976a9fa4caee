"""Pairwise text similarity queries and duplicate question clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_union, col, explode, size

from textduet.functions import similarity
from textduet.functions.labels import duplicate_label
from textduet.functions.negation import flags_differ, text_has_negation
from textduet.operators.components import find_connected_components
from textduet.operators.pairs import (
    SIDES,
    unpivot_sides,
    prepare_entail,
    prepare_inference,
    prepare_questions,
)
from textduet.operators.vocabulary import (
    MIN_DOC_FREQ,
    compute_term_statistics,
    compute_tfidf_cosine,
    with_idf,
)
from textduet.queries import sql
from textduet.sources.tables import read_pairs, read_table

EDIT_BOUND = 50


def _token_counts(col_prefix: str) -> list[Column]:
    return [size(f"{col_prefix}{side}").alias(f"n_tokens{side}") for side in SIDES]


def token_overlap_dice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token overlap and Dice coefficient of each three-class pair."""
    pairs = prepare_inference(read_pairs(spark, data_dir, "inference_train"))
    return pairs.select("pair_index", *_token_counts("tokens"), "token_overlap", "dice")


TOKEN_OVERLAP_DICE_SQL = f"""
SELECT pair_index, len(tokens1)::INT AS n_tokens1, len(tokens2)::INT AS n_tokens2, token_overlap, dice
FROM {sql.inference()}"""


def content_overlap_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each two-class pair's content word overlap and its ratio to the combined word count."""
    pairs = prepare_entail(read_pairs(spark, data_dir, "entail_train"))
    return pairs.select(
        "pair_index", *_token_counts("words"), "token_overlap", "token_overlap_ratio"
    )


CONTENT_OVERLAP_RATIO_SQL = f"""
SELECT pair_index, len(words1)::INT AS n_tokens1, len(words2)::INT AS n_tokens2, token_overlap, token_overlap_ratio
FROM {sql.entail()}"""


def set_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of each two-class pair's sets of content words."""
    word_cols = col("words1"), col("words2")
    return prepare_entail(read_pairs(spark, data_dir, "entail_train")).select(
        "pair_index",
        similarity.overlap(*word_cols).alias("n_shared"),
        size(array_union(*word_cols)).alias("n_union"),
        similarity.jaccard(*word_cols).alias("jaccard"),
    )


SET_JACCARD_SQL = f"""
SELECT pair_index, token_overlap AS n_shared, len(list_distinct(words1 || words2))::INT AS n_union,
    {sql.safe_divide("n_shared", "n_union")} AS jaccard
FROM {sql.entail()}"""


def edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edit distance between the full cleaned sentences of each three-class pair."""
    return prepare_inference(read_pairs(spark, data_dir, "inference_train")).select(
        "pair_index", "edit_distance"
    )


EDIT_DISTANCE_SQL = f"SELECT pair_index, edit_distance FROM {sql.inference()}"


def edit_distance_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each question pair's edit distance, returning -1 if it exceeds 50."""
    distance = similarity.edit_distance(
        col("question1_cleaned"), col("question2_cleaned"), EDIT_BOUND
    )
    pairs = prepare_questions(read_pairs(spark, data_dir, "question_train"))
    return pairs.select("id", distance.alias("edit_distance"))


EDIT_DISTANCE_WITHIN_SQL = f"""
SELECT id, CASE WHEN edit_distance <= {EDIT_BOUND} THEN edit_distance ELSE -1 END AS edit_distance
FROM {sql.questions()}"""


def negation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-class model's negation flags, computed after cleaning and stop-word removal.

    Those steps remove 'no', 'not', 'nor' and all contractions, so only nine negation words remain.
    """
    pairs = prepare_entail(read_pairs(spark, data_dir, "entail_train"))
    return pairs.select("pair_index", "negation_s1", "negation_s2", "negation_diff")


NEGATION_FLAGS_SQL = (
    f"SELECT pair_index, negation_s1, negation_s2, negation_diff FROM {sql.entail()}"
)


def negation_flags_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag negation in the raw sentences, where all 21 negation words can be detected."""
    flag_cols = [
        text_has_negation(col(f"sentence{side}")).alias(f"negation_s{side}")
        for side in SIDES
    ]
    flags_df = read_pairs(spark, data_dir, "entail_train").select(
        "pair_index", *flag_cols
    )
    return flags_df.withColumn(
        "negation_diff", flags_differ(col("negation_s1"), col("negation_s2"))
    )


def _raw_negation_sql(text: str) -> str:
    tokens_expr = (
        f"regexp_extract_all(replace(coalesce({text}, ''), '’', ''''), '[a-zA-Z'']+')"
    )
    return f"list_has_any(list_transform({tokens_expr}, lambda run: lower(trim(run, ''''))), {sql.NEGATIONS})::INT"


NEGATION_FLAGS_RAW_SQL = f"""
SELECT pair_index, {_raw_negation_sql("sentence1")} AS negation_s1, {_raw_negation_sql("sentence2")} AS negation_s2,
    (negation_s1 <> negation_s2)::INT AS negation_diff
FROM entail_train"""


def pair_tfidf_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test question pair's TF-IDF cosine similarity, with IDF fitted on all training questions."""
    questions = unpivot_sides(
        prepare_questions(read_pairs(spark, data_dir, "question_train")), terms="words"
    )
    term_stats = compute_term_statistics(questions).filter(
        (col("term") != "") & (col("n_rows") >= MIN_DOC_FREQ)
    )
    vocab_df = with_idf(
        term_stats, len(SIDES) * read_table(spark, data_dir, "question_train").count()
    )
    test_pairs = prepare_questions(read_pairs(spark, data_dir, "question_test"))
    return compute_tfidf_cosine(
        test_pairs, "id", col("words1"), col("words2"), vocab_df
    )


PAIR_TFIDF_COSINE_SQL = f"""
WITH vocabulary AS (
    SELECT term, ln(((SELECT 2 * count(*) FROM question_train) + 1) / (count(*) + 1)) AS idf
    FROM (SELECT unnest(list_distinct(words)) AS term FROM {sql.by_side(sql.questions(), "words")})
    WHERE term <> '' GROUP BY term HAVING count(*) >= 2),
weights AS (
    SELECT id, count(*) FILTER (side = 1) * idf AS a, count(*) FILTER (side = 2) * idf AS b
    FROM (SELECT id, side, unnest(words) AS term FROM {sql.by_side(sql.questions("question_test"), "words")})
    JOIN vocabulary USING (term) GROUP BY id, term, idf)
SELECT id, {sql.safe_divide("sum(a * b)", "sqrt(sum(a * a)) * sqrt(sum(b * b))")} AS cosine
FROM question_test LEFT JOIN weights USING (id) GROUP BY id"""


def duplicate_question_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the duplicate question graph, each identified by its minimum id."""
    pairs = read_table(spark, data_dir, "question_train")
    nodes = pairs.select(explode(array("qid1", "qid2")).alias("node")).dropna()
    duplicate_pairs = pairs.filter(duplicate_label(col("is_duplicate")) == 1)
    edges = duplicate_pairs.select(
        col("qid1").alias("a"), col("qid2").alias("b")
    ).dropna()
    return find_connected_components(nodes, edges).withColumnRenamed("node", "qid")


DUPLICATE_QUESTION_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT unnest([qid1, qid2]) AS a, unnest([qid2, qid1]) AS b FROM question_train WHERE {sql.DUPLICATE_LABEL} = 1),
smallest (qid, group_id) USING KEY (qid) AS (
    SELECT DISTINCT qid, qid FROM (SELECT unnest([qid1, qid2]) AS qid FROM question_train) WHERE qid IS NOT NULL
    UNION ALL
    SELECT neighbour.qid, min(changed.group_id)
    FROM smallest AS changed
    JOIN links ON links.a = changed.qid
    JOIN recurring.smallest AS neighbour ON neighbour.qid = links.b AND neighbour.group_id > changed.group_id
    GROUP BY neighbour.qid)
SELECT qid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM smallest"""
