"""Building blocks of the DuckDB statements that state the queries' results a second time.

Functions that name a table return a parenthesized subquery.
"""

from __future__ import annotations

from collections.abc import Iterable

from textduet.functions.negation import NEGATION_WORDS
from textduet.functions.tokens import STOP_WORDS


def string_list_literal(words: Iterable[str]) -> str:
    """Write a list literal of texts."""
    return "[" + ", ".join("'" + word.replace("'", "''") + "'" for word in words) + "]"


DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
NEGATIONS = string_list_literal(NEGATION_WORDS)
INFERENCE_LABEL = (
    "(CASE gold_label WHEN 'entailment' THEN 0 WHEN 'contradiction' THEN 1 ELSE 2 END)"
)
DUPLICATE_LABEL = rf"""(CASE
    WHEN is_duplicate IS NULL THEN 0
    WHEN regexp_full_match(is_duplicate, '[\s\v\pZ]*{DECIMAL_PATTERN}[\s\v\pZ]*')
        THEN regexp_extract(is_duplicate, '{DECIMAL_PATTERN}')::DOUBLE END)"""

SCORED = "(SELECT *, probability[2] AS score FROM binary_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score))"
LABELLED_SCORES = f"(FROM {SCORED} WHERE label IN (0, 1))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, giving 0 on a zero or undefined denominator."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _words(tokens: str) -> str:
    return f"list_filter({tokens}, lambda token: NOT list_contains({string_list_literal(STOP_WORDS)}, token))"


def _split(text: str) -> str:
    return f"CASE WHEN rtrim({text}, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim({text}, ' '), ' ') END"


def _prepare_alphabetic_pairs(
    table: str, text: str, length: str, placeholder: str
) -> str:
    sides = ",".join(rf"""
        CASE WHEN coalesce({text}{n}, '') = '' THEN '{placeholder}'
            ELSE lower(regexp_replace({text}{n}, '[^a-zA-Z \t-\r]', ' ', 'g')) END AS {text}{n}_cleaned,
        length({text}{n}_cleaned)::INT AS {length}{n}_length,
        regexp_replace({text}{n}_cleaned, '[\t-\r]', ' ', 'g') AS spaced{n},
        {_split(f"spaced{n}")} AS tokens{n},
        {_words(f"tokens{n}")} AS words{n}""" for n in (1, 2))
    return f"""(
        SELECT *,
            list_transform(range(1, len(words1)), lambda i: words1[i] || ' ' || words1[i + 1]) AS bigrams1,
            list_transform(range(1, len(words2)), lambda i: words2[i] || ' ' || words2[i + 1]) AS bigrams2,
            abs({length}1_length - {length}2_length) AS length_diff,
            {length}1_length / {length}2_length AS length_ratio,
            len(list_intersect(tokens1, tokens2))::INT AS token_overlap,
            {safe_divide("2 * token_overlap", "len(tokens1) + len(tokens2)")} AS dice,
            levenshtein({text}1_cleaned, {text}2_cleaned)::INT AS edit_distance
        FROM (SELECT *, {sides} FROM {table}))"""


def questions(table: str = "question_train") -> str:
    """Question pairs with their cleaned texts, token lists and hand-made features."""
    return _prepare_alphabetic_pairs(table, "question", "q", "empty_question")


def inference(table: str = "inference_train") -> str:
    """Three-class pairs with their cleaned texts, token lists and hand-made features."""
    return _prepare_alphabetic_pairs(table, "sentence", "s", "empty_sentence")


def _unicode_lower(text: str) -> str:
    """DuckDB maps one letter to one letter, so the dotted I and the final sigma are handled first."""
    final_sigma = rf"regexp_replace({text}, '([\p{{Lu}}\p{{Ll}}])Σ([^\p{{Lu}}\p{{Ll}}]|$)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def entail(table: str = "entail_train") -> str:
    """Two-class pairs with their cleaned texts, token lists and hand-made features."""
    sides = ",".join(rf"""
        trim(regexp_replace({_unicode_lower(f"coalesce(sentence{n}, '')")},
            '[[:punct:]\t-\r\x1c-\x1f\x{{85}}\pZ]+', ' ', 'g'), ' ') AS sentence{n}_clean,
        string_split(sentence{n}_clean, ' ') AS tokens{n},
        {_words(f"tokens{n}")} AS words{n}""" for n in (1, 2))
    return f"""(
        SELECT *,
            sentence1_clean || ' ' || sentence2_clean AS combined_text,
            {_words(_split("combined_text"))} AS words_combined,
            (length(sentence1_clean) - length(sentence2_clean))::INT AS len_diff,
            {safe_divide("length(sentence1_clean)", "length(sentence2_clean)")} AS len_ratio,
            len(list_intersect(words1, words2))::INT AS token_overlap,
            {safe_divide("token_overlap", "len(words1) + len(words2) - token_overlap")} AS token_overlap_ratio,
            list_has_any(words1, {NEGATIONS})::INT AS negation_s1,
            list_has_any(words2, {NEGATIONS})::INT AS negation_s2,
            (negation_s1 <> negation_s2)::INT AS negation_diff
        FROM (SELECT *, {sides} FROM {table}))"""


def by_side(pairs: str, *stems: str) -> str:
    """One row per pair and ``side``, with each stem's column for that side."""
    picked = ", ".join(
        f"CASE side WHEN 1 THEN {stem}1 ELSE {stem}2 END AS {stem}" for stem in stems
    )
    return f"(SELECT *, {picked} FROM (SELECT *, unnest([1, 2]) AS side FROM {pairs}))"


def by_view(pairs: str) -> str:
    """One row per two-class pair and ``text_view``, with the view's ``words``."""
    return f"""(
        SELECT *, CASE text_view WHEN 'sentence1' THEN words1 WHEN 'sentence2' THEN words2
            ELSE words_combined END AS words
        FROM (SELECT *, unnest(['sentence1', 'sentence2', 'combined']) AS text_view FROM {pairs}))"""


def vocabulary(documents: str, by: str, terms: str, max_terms: int | None) -> str:
    """The most frequent terms in two or more of the ``documents``, which have a ``pair_index``."""
    return f"""(
        SELECT {by}, term, count(*) AS n_occurrences, count(DISTINCT pair_index) AS n_rows,
            (row_number() OVER (PARTITION BY {by} ORDER BY count(*) DESC, term) - 1)::INT AS term_index
        FROM (SELECT pair_index, {by}, unnest({terms}) AS term FROM {documents})
        GROUP BY {by}, term HAVING n_rows >= 2 {f"QUALIFY term_index < {max_terms}" if max_terms else ""})"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"((({value})::UBIGINT * {factor}::UBIGINT) & 4294967295::UBIGINT)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} | ({value} >> {32 - bits}))"


def hash_terms(documents: str, terms: str, n_slots: int) -> str:
    """Each distinct ASCII ``term`` with its ``slot`` by MurmurHash3 (x86, 32 bits, seed 42)."""
    block = " + ".join(
        f"ascii(substr(term, start + {byte}, 1))::UBIGINT * {256**byte}"
        for byte in range(4)
    )
    mixed = _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )
    absorbed = _multiply_uint32(
        f"{_rotate_left_uint32('xor(state, block)', 13)} * 5 + {0xE6546B64}", 1
    )
    return f"""(
        SELECT term,
            xor(xor(body, coalesce(blocks[length(term) // 4 + 1], 0)), length(term)::UBIGINT) AS h1,
            {_multiply_uint32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2,
            {_multiply_uint32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3,
            xor(h3, h3 >> 16)::BIGINT AS h4,
            (((h4 - (h4 >> 31) * 4294967296) % {n_slots} + {n_slots}) % {n_slots})::INT AS slot
        FROM (
            SELECT *, list_reduce(blocks[:length(term) // 4], lambda state, block: {absorbed}, 42::UBIGINT) AS body
            FROM (
                SELECT term, list_transform(range(1, length(term) + 1, 4), lambda start: {mixed}) AS blocks
                FROM (SELECT DISTINCT unnest({terms}) AS term FROM {documents}))))"""


def roc_area(scored: str, by: str) -> str:
    """The ROC area of each group by the rank-sum formula, with tied scores sharing a mid-rank."""
    return f"""(
        SELECT {by}, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
            (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
                + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mid_rank
            FROM {scored})
        GROUP BY {by})"""


def outcome_metrics(scores: str) -> str:
    """The outcome counts and metrics of each model and dataset in a two-class score log."""
    return f"""(
        SELECT model_name, dataset, count(*) AS n_rows,
            count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
            count(*) FILTER (label = 0 AND prediction = 1) AS fp, count(*) FILTER (label = 1 AND prediction = 0) AS fn,
            (tp + tn) / n_rows AS accuracy, {safe_divide("tp", "tp + fp")} AS "precision", {safe_divide("tp", "tp + fn")} AS recall,
            {safe_divide('2 * "precision" * recall', '"precision" + recall')} AS f1
        FROM {scores} WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY model_name, dataset)"""
