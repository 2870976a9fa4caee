"""Tests for lossless sequence packing and the layout produced by harmonic bin packing."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from textduet.llm import packing, tokenizing


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_sequences_contain_every_input_token_exactly_once(spark, tokenizer_file):
    rows = [
        *((doc_id, generate_text(doc_id, doc_id % 170)) for doc_id in range(400)),
        *make_edge_case_rows(),
    ]
    packed = packing.pack_documents(
        create_documents_df(spark, rows),
        tokenizer_file,
        capacity=256,
        pieces_per_lane=400,
    )
    sequences = {row.sequence_id: row for row in packed.sequences(pad_id=9).collect()}
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }

    token_coverage = {
        doc_id: np.zeros(len(ids)) for doc_id, ids in expected_ids.items()
    }
    sequence_lengths = dict.fromkeys(sequences, 0)
    for piece in packed.placed_pieces().orderBy("offset").collect():
        ids, doc_slice = np.frombuffer(sequences[piece.sequence_id].ids, "<u4"), slice(
            piece.start, piece.start + piece.length
        )
        assert (
            ids[piece.offset : piece.offset + piece.length].tolist()
            == expected_ids[piece.doc_id][doc_slice]
        )
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(expected_ids[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
        token_coverage[piece.doc_id][doc_slice] += 1
    assert all(
        (counts == [row[0] for row in rows].count(doc_id)).all()
        for doc_id, counts in token_coverage.items()
    )
    for sequence_id, n_tokens in sequence_lengths.items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[n_tokens:].tolist()
        assert n_tokens <= 256 and padding == (
            [] if n_tokens.bit_count() == 1 else [9] * (256 - n_tokens)
        )
    assert sum(sequence_lengths.values()) > 0.96 * 256 * len(sequence_lengths)


def test_empty_input_produces_no_sequences(spark, tokenizer_file):
    assert (
        packing.pack_documents(create_documents_df(spark, []), tokenizer_file)
        .sequences()
        .count()
        == 0
    )


def test_word_cache_does_not_change_token_ids(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = tokenizing.TextEncoder(Path(tokenizer_file).read_text())
    assert encoder.is_wordwise == ("word" in Path(tokenizer_file).name)
    edge_case_fragments = st.sampled_from(
        [
            " ",
            "\n",
            "\x0b",
            "\x1c",
            " ",
            "7",
            "77",
            "'s",
            "é",
            "́",
            "ΑΣ",
            "<|endoftext|>",
        ]
    )

    @given(
        st.lists(
            st.lists(edge_case_fragments | st.text(max_size=4), max_size=12).map(
                "".join
            ),
            min_size=1,
            max_size=4,
        )
    )
    @settings(deadline=None, database=None, max_examples=300)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
        actual_ids = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual_ids == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


def test_sequence_of_size_class_k_contains_k_pieces():
    lengths = np.array([60, 40, 30, 50, 26, 33, 45, 5])
    sequence_ids, offsets = packing.fill_sequences(lengths, capacity=100, n_classes=4)
    assert (sequence_ids.tolist(), offsets.tolist()) == (
        [0, 1, 2, 1, 2, 2, 3, 3],
        [0, 0, 0, 40, 30, 56, 0, 45],
    )


def test_pieces_are_split_only_to_reduce_padding():
    assert packing.compute_piece_lengths(260, 100, 4, max_padding=1) == [100, 100, 60]
    assert packing.compute_piece_lengths(260, 100, 4, max_padding=0.1) == [
        100,
        100,
        50,
        10,
    ]
    assert packing.compute_piece_lengths(95, 100, 4, max_padding=0.1) == [95]
