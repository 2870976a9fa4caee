"""Tests for TSV ingestion: directory reads, quoting, job inputs and incremental loads."""

from __future__ import annotations

import csv
import gzip
import io
import random
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col

from tests.helpers import assert_rows, collect_tuples, write_files
from tests.odd_rows import FILES
from textduet.queries import ingestion
from textduet.sources.loader import InferenceFileLoader
from textduet.sources.tables import read_table

INFERENCE_HEADER = "index\tsentence1\tsentence2\tgold_label"


def test_read_quoted_files_preserves_tabs_in_quoted_fields(spark, small_dir):
    lines = {
        (name, line_no): line
        for _, name, line_no, line in collect_tuples(
            read_table(spark, small_dir, "tsv_lines")
        )
    }
    rows = ingestion.read_quoted_files(spark, small_dir).collect()
    assert len(rows) == sum(
        line_no > 1 and line.strip(" \t") != "" for (_, line_no), line in lines.items()
    )
    n_rows_with_tab = 0
    for row in rows:
        line = lines[row.file_name, row.line_no]
        try:
            fields = next(csv.reader([line], delimiter="\t", strict=True))
        except csv.Error:
            continue
        fields_by_name = dict(zip(lines[row.file_name, 1].split("\t"), fields))
        assert all(
            row[name] == (fields_by_name.get(name) or None)
            for name in row.__fields__[2:]
        ), line
        n_rows_with_tab += any("\t" in value for value in fields)
    assert n_rows_with_tab > 0


@pytest.fixture
def deliveries(spark, odd_dir):
    lines_df = read_table(spark, odd_dir, "tsv_lines").filter(
        col("file_name").startswith("inference_train/")
    )
    return lines_df.filter(col("file_name").endswith("4.tsv")), lines_df


def test_incremental_load_adds_only_new_files(spark, odd_dir, deliveries, tmp_path):
    first_file_df, all_files_df = deliveries
    assert [
        InferenceFileLoader(spark, str(tmp_path)).load(lines_df)
        for lines_df in (first_file_df, all_files_df, all_files_df)
    ] == [1, 1, 0]
    loader = InferenceFileLoader(spark, str(tmp_path))
    assert_rows(
        loader.outcomes(),
        collect_tuples(ingestion.load_inference_files(spark, odd_dir)),
    )
    bad_header_df = (
        loader.quarantine().filter(col("reason") == "bad_header").select("line_text")
    )
    assert_rows(bad_header_df, zip(FILES["inference_train/5.tsv"][1:]))


def test_retrying_interrupted_load_does_not_duplicate_rows(
    spark, odd_dir, deliveries, tmp_path, stop_before_publishing
):
    first_file_df, all_files_df = deliveries
    loader = InferenceFileLoader(spark, str(tmp_path))
    loader.load(first_file_df)
    committed_rows = collect_tuples(loader.outcomes())
    with stop_before_publishing():
        loader.load(all_files_df)
    assert_rows(loader.outcomes(), committed_rows)
    assert loader.load(all_files_df) == 1
    assert_rows(
        loader.outcomes(),
        collect_tuples(ingestion.load_inference_files(spark, odd_dir)),
    )


def test_load_folder_reads_only_new_files_in_a_single_scan(spark, tmp_path):
    inbox = tmp_path / "inbox"
    loader = InferenceFileLoader(spark, str(tmp_path / "table"))
    inbox.mkdir()
    assert loader.load_folder(str(inbox)) == 0
    (inbox / "old.tsv.gz").write_bytes(
        gzip.compress(f"{INFERENCE_HEADER}\n1\ta\tb\tneutral\n".encode())
    )
    assert loader.load_folder(str(inbox)) == 1
    # Corrupt the already loaded file so that any attempt to read it again fails.
    (inbox / "old.tsv.gz").write_bytes(b"not gzip")
    write_files(inbox, {"late/new [1].tsv": [INFERENCE_HEADER, "2\tc\td\tneutral"]})
    with patch.object(
        DataFrameReader, "text", autospec=True, side_effect=DataFrameReader.text
    ) as spy_read_text:
        assert [loader.load_folder(str(inbox)) for _ in range(2)] == [1, 0]
    assert spy_read_text.call_count == 1
    assert_rows(
        loader.loaded().select("file_name", "pair_index"),
        [("old.tsv.gz", 1), ("late/new [1].tsv", 2)],
    )
