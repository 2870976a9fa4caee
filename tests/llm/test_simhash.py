"""Test SimHash fingerprints against a reference implementation and groups against brute-force comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tests.helpers import assert_rows, create_dataframe, collect_tuples
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from textduet.llm import simhash


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def group_by_brute_force(
    rows: list[tuple[int | None, int]], max_distance: int
) -> list[tuple]:
    fingerprints = np.array([value for _, value in rows], np.uint64)
    reachability = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    for _ in range(len(rows).bit_length()):
        reachability = reachability @ reachability
    ids = np.array([2**62 if doc_id is None else doc_id for doc_id, _ in rows])
    group_ids = [int(ids[component_mask].min()) for component_mask in reachability]
    return [
        (doc_id, to_signed_int64(value), None if group_id == 2**62 else group_id)
        for (doc_id, value), group_id in zip(rows, group_ids)
    ]


def test_fingerprints_and_groups_match_reference_for_edge_cases_and_near_duplicates(
    spark,
):
    long_text = generate_text(1, 3000)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (4, long_text.upper()),
        (6, generate_text(2, 3000)),
        *make_edge_case_rows(),
    ]
    expected = group_by_brute_force(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows], 2
    )
    assert [row[2] for row in expected[:4]] == [3, 3, 3, 6]
    assert_rows(
        simhash.find_near_duplicate_groups(create_documents_df(spark, rows)), expected
    )


@pytest.mark.parametrize(
    ("max_distance", "n_segments", "crowded"),
    [(2, 2, 1000), (2, 2, 3), (3, 4, 5), (0, 2, 1)],
)
@pytest.mark.usefixtures("as_on_a_cluster")
def test_groups_match_brute_force_regardless_of_bucket_skew(
    spark, max_distance, n_segments, crowded
):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < 250:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    rows = list(enumerate(rng.sample(fingerprints, len(fingerprints))))
    fingerprints_df = create_dataframe(
        spark,
        [(doc_id, to_signed_int64(value)) for doc_id, value in rows],
        "doc_id long, fingerprint long",
    )
    assert_rows(
        simhash.group_fingerprints(fingerprints_df, max_distance, n_segments, crowded),
        group_by_brute_force(rows, max_distance),
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    docs = create_documents_df(spark, make_edge_case_rows(0))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(collect_tuples(deduplicated_df.select("doc_id", "fingerprint"))) == [
        (doc_id, "extra") for doc_id in (0, 3, 4, 5, 6, 7, 9, 10)
    ]


def test_drop_near_duplicates_handles_empty_table(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).count() == 0
