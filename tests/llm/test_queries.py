"""Tests for the named corpus queries on sample tables and for the pipeline on a corpus with injected cases."""

from __future__ import annotations

import hashlib
import zlib

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import create_arrow_table, assert_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    insert_insults,
)
from textduet.cluster import stage_as_parquet
from textduet.llm import queries
from textduet.llm.tables import SCHEMAS
from textduet.sources.tables import table_path

pytestmark = pytest.mark.slow


def write_corpus(output_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            table_path(output_dir, name),
        )
    return str(output_dir)


def held_out(
    result_df, data_dir: str, table_name: str, modulus: int, remainder: int
) -> pd.DataFrame:
    rows = result_df.toPandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % modulus == remainder
        for doc_id in rows.doc_id
    ]
    return rows[rows.held_out].merge(pd.read_parquet(table_path(data_dir, table_name)))


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, tiny_dir):
    rows = held_out(
        queries.language_model_scores(spark, tiny_dir), tiny_dir, "documents", 7, 2
    )
    assert rows.score.sum() > rows.base_score.sum()


def test_language_identification_accuracy_on_held_out_texts(spark, small_dir):
    rows = held_out(
        queries.document_languages(spark, small_dir), small_dir, "documents", 5, 0
    )
    assert (rows.lang_pred == rows.lang).mean() > 0.95


def test_toxicity_classifier_accuracy_on_held_out_texts(spark, small_dir):
    rows = held_out(
        queries.toxicity_scores(spark, small_dir), small_dir, "labels", 5, 0
    )
    assert (rows.predicted == rows.toxic).mean() > max(0.95, 1 - rows.toxic.mean())


def test_shards_include_sizes_and_checksums(spark, tiny_dir):
    rows = (
        queries.document_shards(spark, tiny_dir)
        .toPandas()
        .merge(pd.read_parquet(table_path(tiny_dir, "documents")))
    )
    encoded_texts = rows.text.str.encode("utf-8")
    assert set(rows.shard) == set(range(40))
    assert (rows["size"] == encoded_texts.map(len) + 16).all() and (
        rows.text_crc32 == encoded_texts.map(zlib.crc32)
    ).all()


def test_repeated_passages_returns_removal_stats_and_remaining_text(spark, tmp_path):
    # Synthetic passages of over 50 words. The shorter is one byte below the threshold; é and è share their first UTF-8 byte.
    long_passage = generate_text(1, 200)[:400]
    short_passage = generate_text(2, 200)[:399]
    cases = [
        (f"left {long_passage}é end", 401, 1, b"left \xa9 end", "left  end"),
        (f"{long_passage}è", 401, 1, b"\xa8", ""),
        (f"{long_passage}|{long_passage}", 800, 2, b"|", "|"),
        (long_passage, 400, 1, b"", ""),
        *(
            (text, 0, 0, (text or "").encode(), text)
            for text in (f"<{short_passage}>", f"[{short_passage}]", "naïve", "", None)
        ),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, (text, *_) in enumerate(cases)]
    result_df = queries.repeated_passages(spark, write_corpus(tmp_path, documents=rows))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    assert_rows(
        result_df,
        [
            (
                doc_id,
                n_removed + len(remaining_bytes),
                n_removed,
                n_spans,
                hashlib.sha256(remaining_bytes).hexdigest(),
                remaining_text,
            )
            for doc_id, (
                _,
                n_removed,
                n_spans,
                remaining_bytes,
                remaining_text,
            ) in enumerate(cases)
        ],
    )


def test_mixing_upweights_all_small_sources(spark, tmp_path):
    sources = [*(f"small{i}" for i in range(1200)), *["hot"] * 1800]
    rows = [
        (doc_id, generate_text(doc_id, 10), "aa", source, None)
        for doc_id, source in enumerate(sources)
    ]
    rates = queries.mixing_rates(
        spark, write_corpus(tmp_path, documents=rows)
    ).toPandas()
    assert rates[rates.source != "hot"].rate.tolist() == pytest.approx(
        [0.9] * 1200, abs=0.005
    )
    assert (rates.rate * rates.n_tokens).sum() == pytest.approx(15_000, rel=0.005)


def test_each_pipeline_stage_handles_its_injected_cases(spark, tmp_path):
    repeated_passage = generate_text(900, 60)
    texts = {
        seed: (
            insert_insults(generate_text(seed, 80), seed)
            if seed % 5 == 0
            else generate_text(seed, 80)
        )
        for seed in range(300)
    }
    texts |= {
        301: texts[1],
        302: texts[1].upper(),
        303: f"{generate_text(303, 40)} {repeated_passage}",
        304: f"{repeated_passage} {generate_text(304, 40)}",
    }
    rows = [
        (doc_id, text, "aa", "small" if doc_id % 7 == 0 else "hot", len(text))
        for doc_id, text in texts.items()
    ]
    rows += [(*row, None, None, None) for row in make_edge_case_rows()]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[(seed, 1, int(seed % 5 == 0)) for seed in range(200)],
    )

    docs, stage_outputs = create_documents_df(spark, rows, SCHEMAS["documents"]), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_columns, docs = docs.columns, stage_as_parquet(
            stage(spark, docs, data_dir), name
        )
        assert docs.columns == input_columns
        stage_outputs.append({row.doc_id: row for row in docs.collect()})
    non_toxic, near_deduped, passage_deduped, mixed = stage_outputs

    assert {row[0] for row in rows} - set(non_toxic) == set(range(0, 300, 5))
    assert set(non_toxic) - set(near_deduped) == {301, 302, 1001, 1002, 1008, None}
    assert {
        doc_id
        for doc_id, row in near_deduped.items()
        if passage_deduped[doc_id].text != row.text
    } == {303, 304}
    assert (passage_deduped[303].text, passage_deduped[303].n_chars) == (
        f"{generate_text(303, 40)} ",
        len(generate_text(303, 40)) + 1,
    )
    sources_before, sources_after = (
        [row.source for row in output.values()] for output in (passage_deduped, mixed)
    )
    assert (
        sources_after.count("small") / sources_before.count("small")
        > 0.7
        > sources_after.count("hot") / sources_before.count("hot")
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).toPandas()
    assert (
        set(pieces.doc_id) == set(mixed)
        and pieces.groupby("sequence_id").length.sum().max() <= 2048
    )
    assert (pieces.ids.map(zlib.crc32) == pieces.ids_crc32).all()


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path)).count() == 0
