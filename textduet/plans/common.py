"""Shared helpers for the end-to-end jobs: pair keys and result publishing."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from textduet.cluster import run_concurrently
from textduet.sources import filesystem
from textduet.sources.csv_files import read_csv, write_csv
from textduet.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """The result of a job run. ``path`` contains ``report.json`` and a CSV directory for each table.

    ``tables`` are backed by those files. ``model`` is the run's fitted pipeline for scoring raw pairs.
    """

    path: str
    report: dict
    tables: Mapping[str, DataFrame]
    model: PipelineModel


def pair_key(id_column: str, text1_column: str, text2_column: str) -> Column:
    """Build a hash key for sampling and fold assignment. Includes the texts, as source ids may be null or reused."""
    return xxhash64(col(id_column).cast("string"), text1_column, text2_column)


def collect_preview_rows(
    df: DataFrame, columns: Sequence[str], limit: int
) -> list[dict]:
    """Collect up to ``limit`` rows as dicts for manual inspection."""
    return [row.asDict() for row in df.select(*columns).take(limit)]


def publish(
    spark: SparkSession,
    output: str,
    report: dict,
    tables: Mapping[str, DataFrame],
    model: PipelineModel,
) -> JobResult:
    """Write the report and all tables, then commit them together as the current version of ``output``."""
    report_json = json.dumps(report, indent=2, ensure_ascii=False)
    with VersionedFolder(spark, output).new_version() as path:
        run_concurrently(
            spark,
            [partial(write_csv, df, f"{path}/{name}") for name, df in tables.items()],
        )
        filesystem.create_text(spark, f"{path}/report.json", report_json)
    log.info("Wrote %s\n%s", path, report_json)
    published_tables = {
        name: read_csv(spark, f"{path}/{name}", df.schema)
        for name, df in tables.items()
    }
    return JobResult(path, report, published_tables, model)
