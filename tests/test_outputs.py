"""Tests for versioned outputs, CSV exports and merged tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.helpers import assert_rows, create_dataframe, run_sql, collect_tuples
from tests.odd_rows import TEXTS
from textduet.plans import score_log
from textduet.queries.exports import UPSERT_LATEST_SCORES_SQL
from textduet.sources.csv_files import export_csv
from textduet.sources.merged_table import MergedTable
from textduet.sources.tables import read_table
from textduet.sources.versions import VersionedFolder


def test_folder_has_no_current_version_until_published(
    spark, tmp_path, stop_before_publishing
):
    folder = VersionedFolder(spark, str(tmp_path / "out"))
    with stop_before_publishing(), folder.new_version() as path:
        spark.range(3).write.parquet(path)
    assert folder.read("id bigint").count() == 0
    with pytest.raises(FileNotFoundError):
        folder.current()


def test_version_replay_is_idempotent(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for version in (0, 1, 1):
        with folder.new_version(version, is_delta=True) as path:
            spark.range(version, version + 1).write.parquet(path)
    assert_rows(folder.read("id bigint"), [(0,), (1,)])


def test_csv_export_preserves_edge_case_text_float_precision_and_arrays(
    spark, tmp_path
):
    rows = [
        (text, 0.1 + i * 0.2, [1 / 3, 1e-300] if text else None)
        for i, text in enumerate(TEXTS)
    ]
    assert_rows(
        export_csv(
            create_dataframe(spark, rows, "text string, x double, p array<double>"),
            str(tmp_path),
        ),
        rows,
    )


def test_rerun_replaces_export_atomically(spark, tmp_path, stop_before_publishing):
    export_csv(spark.range(5), str(tmp_path))
    first_version = VersionedFolder(spark, str(tmp_path)).current()
    with stop_before_publishing():
        export_csv(spark.range(3), str(tmp_path))
    assert VersionedFolder(spark, str(tmp_path)).current() == first_version
    assert_rows(export_csv(spark.range(2), str(tmp_path)), [(0,), (1,)])


def test_exported_files_have_headers_and_respect_row_limit(spark, tiny_dir, tmp_path):
    scores_df = read_table(spark, tiny_dir, "binary_scores")
    score_log.export_binary_scores(scores_df, str(tmp_path), rows_per_file=100)
    current_dir = Path(VersionedFolder(spark, str(tmp_path)).current())
    files = [path.read_text().splitlines() for path in current_dir.glob("*.csv")]
    assert all(
        lines[0].startswith("score_id,") and len(lines) <= 101 for lines in files
    )
    assert (
        sum(len(lines) - 1 for lines in files)
        == scores_df.select("score_id").distinct().count()
    )


@pytest.mark.parametrize("small_bytes", [0, 2**20])
def test_latest_scores_upsert_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path, small_bytes
):
    scores_df = read_table(spark, odd_dir, "binary_scores")
    table = MergedTable(
        spark,
        str(tmp_path),
        score_log.LATEST_SCORES_SCHEMA,
        score_log.latest_scores,
        small_bytes,
    )
    for batch in (3, 0, 3, 2, 1, 0):
        table.merge(scores_df.filter(col("score_id") % 4 == batch))
    assert_rows(
        table.read(), collect_tuples(run_sql(UPSERT_LATEST_SCORES_SQL, odd_dir))
    )


def test_interrupted_merge_leaves_previous_version_readable(
    spark, odd_dir, tmp_path, stop_before_publishing
):
    scores_df = read_table(spark, odd_dir, "binary_scores")
    table = score_log.open_latest_scores_table(spark, str(tmp_path))
    table.merge(scores_df.filter("score_id < 9"))
    rows_before = collect_tuples(table.read())
    with stop_before_publishing():
        table.merge(scores_df)
    assert_rows(table.read(), rows_before)


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergedTable(
        spark, str(tmp_path), "id bigint, n bigint", sum_by_id, small_table_bytes=0
    )
    for batch_id, size in [(0, 50_000), (1, 2), (2, 1), (2, 1)]:
        table.merge(spark.range(size).withColumn("n", lit(1)), batch_id)
    assert len(list(tmp_path.glob("*-full-*"))) == 1
    assert_rows(table.read().filter("id < 3"), [(0, 3), (1, 2), (2, 1)])


@pytest.mark.parametrize("small_bytes", [0, 2**20])
def test_compaction_bounds_number_of_version_folders(spark, tmp_path, small_bytes):
    table = MergedTable(
        spark, str(tmp_path), "id bigint", lambda df: df, small_bytes, max_deltas=3
    )
    table.merge(spark.range(-50_000, 0), 0)
    for batch_id in (*range(1, 13), 12):
        table.merge(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert (
            len(VersionedFolder(spark, str(tmp_path)).live_paths()) <= 4
            and len(list(tmp_path.iterdir())) <= 8
        )
    assert_rows(table.read().filter("id >= -1"), zip([-1, *range(1, 13)]))


def test_superseded_versions_from_earlier_runs_are_listed_but_not_removed(
    spark, tmp_path
):
    paths = []
    for size in (1, 2, 3):
        export_csv(spark.range(size), str(tmp_path))
        paths.append(VersionedFolder(spark, str(tmp_path)).current())
    folder = VersionedFolder(spark, str(tmp_path))
    folder.remove_own_superseded()
    assert folder.superseded() == paths[:2] and all(
        Path(path).exists() for path in paths
    )
    assert (
        VersionedFolder(spark, str(tmp_path), may_replay=True).superseded() == paths[:1]
    )
