"""Tests for shared storage and checkpointing."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from textduet import cluster
from textduet.sources import filesystem


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(mock_session_without_checkpoint_dir("yarn"))


def test_local_mode_falls_back_to_temp_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    shared_dir = cluster.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_scratch_paths_are_unique_and_under_shared_dir():
    session = mock_session_without_checkpoint_dir("yarn")
    session.conf.get.return_value = "hdfs:///shared/"
    first_path, second_path = (
        cluster.make_scratch_path(session, "export") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/export-") and first_path != second_path


def test_checkpoint_uses_reliable_storage(spark):
    df = cluster.checkpoint(spark.range(5))
    assert "ReliableCheckpointRDD" in df.rdd.toDebugString().decode()
    assert df.count() == 5


def test_repartitions_only_inputs_with_few_partitions(spark):
    assert (
        cluster.repartition_small_scan(
            spark.range(9, numPartitions=1)
        ).rdd.getNumPartitions()
        > 1
    )
    partitioned_df = spark.range(900, numPartitions=64)
    assert cluster.repartition_small_scan(partitioned_df) is partitioned_df


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert cluster.run_concurrently(
        spark, [spark.range(n).count for n in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        cluster.run_concurrently(spark, [lambda: 1 / 0])


def test_scratch_tables_are_deleted_on_release_or_error(spark):
    def is_stored(df) -> bool:
        return filesystem.exists(spark, df.inputFiles()[0])

    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), cluster.ScratchSpace(spark) as scratch:
        released_df, unreleased_df = (
            scratch.table(spark.range(3), "numbers") for _ in range(2)
        )
        staged_df = cluster.stage_as_parquet(unreleased_df, "result")
        scratch.release(released_df)
        assert not is_stored(released_df) and unreleased_df.count() == 3
        raise ZeroDivisionError
    assert (
        not is_stored(unreleased_df)
        and staged_df.count() == 3
        and spark.conf.getAll == original_conf
    )
