"""Tests that I-Match fingerprints follow the algorithm's definition."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, col

from tests.helpers import assert_rows, create_dataframe, collect_tuples
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from textduet.llm.imatch import (
    fingerprint_documents,
    fit_lexicon,
    fingerprint_similarity,
    pack_fingerprint,
    unpack_fingerprint,
)

ROWS = [
    *((seed, f"everywhere {generate_text(seed, 300)}") for seed in range(80)),
    *make_edge_case_rows(),
]


def get_term_hashes(text: str | None) -> set[int]:
    return {
        int.from_bytes(xxhash.xxh3_64_digest(word), "little") % 2**63
        for word in (text or "").encode().lower().split()
    }


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(create_documents_df(spark, ROWS), max_idf=math.log(40))


def test_first_signature_hashes_sorted_terms_in_idf_range(spark, lexicon):
    texts = {text or "" for _, text in ROWS}
    doc_frequencies = Counter(term for text in texts for term in get_term_hashes(text))
    expected_terms = {
        term for term, count in doc_frequencies.items() if 5 <= len(texts) / count <= 40
    }
    assert {
        row.term for row in lexicon.terms.collect()
    } == expected_terms and lexicon.n_terms == len(expected_terms) > 100
    fingerprinted_rows = fingerprint_documents(
        create_documents_df(spark, ROWS), lexicon
    ).collect()
    assert len(fingerprinted_rows) == len(ROWS)
    for row in fingerprinted_rows:
        terms = sorted(
            get_term_hashes(row.text) & expected_terms or get_term_hashes(row.text)
        )
        assert row.fingerprint.split("-")[0] == xxhash.xxh3_64_hexdigest(
            np.array(terms, "<i8").tobytes()
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_fingerprints_match_when_lexicon_is_too_large_to_broadcast(spark, lexicon):
    docs = create_documents_df(spark, ROWS)
    assert_rows(
        fingerprint_documents(docs, lexicon, max_broadcast_terms=0),
        collect_tuples(fingerprint_documents(docs, lexicon)),
    )


def test_similarity_decreases_with_edit_size(spark, lexicon):
    edits = []
    for seed in range(40):
        words, other_words = (
            generate_text(seed, 300).split(),
            generate_text(seed + 40, 300).split(),
        )
        edits.append(
            (0, " ".join(words), " ".join([*reversed(words), "EVERYWHERE", "tpyo"]))
        )
        edits += [
            (size, " ".join(words), " ".join(words[size:] + other_words[:size]))
            for size in (3, 150, 300)
        ]
    pairs_df = fingerprint_documents(
        create_dataframe(spark, edits, "size int, text string, edited string"), lexicon
    )
    pairs_df = fingerprint_documents(pairs_df, lexicon, "edited", "other")
    mean_similarity = dict(
        collect_tuples(
            pairs_df.groupBy("size").agg(
                avg(fingerprint_similarity(col("fingerprint"), col("other")))
            )
        )
    )
    assert (
        1
        == mean_similarity[0]
        > mean_similarity[3]
        > 0.5
        > mean_similarity[150]
        > 2 * mean_similarity[300]
    )


def test_empty_input_produces_empty_lexicon(spark):
    empty_lexicon = fit_lexicon(create_documents_df(spark, []))
    assert (
        empty_lexicon.n_terms == 0
        and fingerprint_documents(create_documents_df(spark, []), empty_lexicon).count()
        == 0
    )
    fingerprints_df = fingerprint_documents(
        create_documents_df(spark, [(1, "a b"), (2, "B a"), (3, "c")]), empty_lexicon
    )
    assert fingerprints_df.select("fingerprint").distinct().count() == 2


def test_duplicate_texts_do_not_change_lexicon(spark, lexicon):
    lexicon_with_duplicates = fit_lexicon(
        create_documents_df(spark, ROWS + [(2000 + i, ROWS[0][1]) for i in range(50)]),
        max_idf=math.log(40),
    )
    assert_rows(lexicon_with_duplicates.terms, collect_tuples(lexicon.terms))


def test_similarity_decreases_with_edit_size_without_lexicon_terms(spark, lexicon):
    words = [f"unseen{i}" for i in range(400)]
    edits = [
        (size, " ".join(words[:200]), " ".join(words[size : size + 200]))
        for size in (0, 1, 200)
    ]
    pairs_df = fingerprint_documents(
        create_dataframe(spark, edits, "size int, text string, edited string"), lexicon
    )
    pairs_df = fingerprint_documents(pairs_df, lexicon, "edited", "other")
    similarity = dict(
        collect_tuples(
            pairs_df.select(
                "size", fingerprint_similarity(col("fingerprint"), col("other"))
            )
        )
    )
    assert 1 == similarity[0] > similarity[1] > 0.5 > similarity[200] == 0


def test_packed_fingerprint_is_lossless_and_under_half_size(spark):
    docs = create_documents_df(spark, ROWS)
    packed_col = pack_fingerprint(col("fingerprint"))
    round_trip_df = fingerprint_documents(docs, fit_lexicon(docs)).select(
        "fingerprint", packed_col, unpack_fingerprint(packed_col)
    )
    for fingerprint, packed_bytes, unpacked in round_trip_df.collect():
        assert unpacked == fingerprint and 2 * len(packed_bytes) < len(fingerprint)
