"""Tests for CLI commands that do not run a full job."""

from __future__ import annotations

import json

import pytest

from tests.helpers import assert_rows, write_files
from tests.odd_rows import FILES, EDGE_CASE_TABLES
from textduet import cli
from textduet.sources.tables import table_path


def test_lists_and_runs_named_queries(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "input_counts: Count the rows" in capsys.readouterr().out
    cli.main(
        ["query", "input_counts", "--data", odd_dir, "--output", f"{tmp_path}/counts"]
    )
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 6


def test_load_is_idempotent(spark, tmp_path, capsys):
    inbox = write_files(tmp_path / "inbox", FILES)
    for new_files in (2, 0):
        cli.main(
            [
                "load",
                "--inbox",
                f"{inbox}/inference_train",
                "--root",
                f"{tmp_path}/table",
            ]
        )
        assert json.loads(capsys.readouterr().out) == {
            "new_files": new_files,
            "lines_in_quarantine": 8,
        }


def test_stream_updates_table(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "stream",
            "daily-predictions",
            "--inbox",
            table_path(odd_dir, "class_scores"),
            "--root",
            str(tmp_path),
        ]
    )
    assert "2025-03-01" in capsys.readouterr().out


@pytest.mark.slow
def test_score_stream_uses_saved_model(spark, learnable_dir, odd_dir, tmp_path):
    model_path = f"{tmp_path}/model"
    inbox = table_path(odd_dir, "question_test")
    cli.main(
        [
            "train",
            "duplicates",
            "--train",
            table_path(learnable_dir, "question_train"),
            "--model",
            model_path,
        ]
    )
    cli.main(
        [
            "score-stream",
            "--model",
            model_path,
            "--inbox",
            inbox,
            "--root",
            f"{tmp_path}/live",
        ]
    )
    scored_df = spark.read.parquet(f"{tmp_path}/live/table")
    assert_rows(
        scored_df.select("id"), [row[:1] for row in EDGE_CASE_TABLES["question_test"]]
    )
