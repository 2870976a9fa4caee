"""Incremental ingestion of three-class training files, with a quarantine table for invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, lit, size, when

from textduet.cluster import checkpoint
from textduet.functions.numeric import parse_integer
from textduet.operators.joins import join_lookup
from textduet.sources.delimited import data_lines, field, list_files, read_lines
from textduet.sources.versions import VersionedFolder

_TEXT_COLUMNS = ("sentence1", "sentence2", "gold_label")

LOADED_SCHEMA = "file_name string, line_no bigint, pair_index bigint, sentence1 string, sentence2 string, gold_label string"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line_text string"


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line. ``reason`` is the first failed validation check, or null for a valid line."""
    pair_index = parse_integer(field("index"))
    missing_columns = array_except(lit(["index", *_TEXT_COLUMNS]), "header")
    reason = (
        when(size(missing_columns) > 0, "bad_header")
        .when(size("fields") != size("header"), "bad_shape")
        .when(pair_index.isNull(), "bad_index")
    )
    return data_lines(lines).select(
        "file_name",
        "line_no",
        reason.alias("reason"),
        "line_text",
        pair_index.alias("pair_index"),
        *[field(name).alias(name) for name in _TEXT_COLUMNS],
    )


class InferenceFileLoader:
    """Loads files into a typed table of sentence pairs and a quarantine table under ``root``.

    Each run commits its valid rows, quarantined lines and file names atomically as one version. An
    interrupted run commits nothing, so the next run retries its files without creating duplicates.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folder = VersionedFolder(spark, root)

    def load_folder(self, input_dir: str) -> int:
        """Load the unprocessed files under ``input_dir`` and return the number of files loaded.

        New files are read once. Previously loaded files are listed but not opened.
        """
        spark = self._folder.spark
        new_files = self._new_among(list_files(spark, input_dir))
        # Collecting the names is safe: Spark holds the same file list on the driver to plan the scan.
        file_names = new_files.toArrow()["file_name"].to_pylist()
        if file_names:
            self._publish(read_lines(spark, input_dir, only=file_names), new_files)
        return len(file_names)

    def load(self, lines: DataFrame) -> int:
        """Like :meth:`load_folder`, but take the file contents as a DataFrame of lines."""
        new_files = self._new_among(lines.select("file_name").distinct())
        n_new_files = new_files.count()
        if n_new_files:
            self._publish(
                (
                    join_lookup(lines, new_files, ["file_name"])
                    if self._folder.has_version()
                    else lines
                ),
                new_files,
            )
        return n_new_files

    def _new_among(self, files: DataFrame) -> DataFrame:
        return checkpoint(
            files.join(
                self._folder.read("file_name string", "files"), "file_name", "left_anti"
            )
        )

    def _publish(self, lines: DataFrame, files: DataFrame) -> None:
        parsed_lines = parse_and_validate_lines(lines)
        is_valid = col("reason").isNull()
        with self._folder.new_version(is_delta=True) as path:
            parsed_lines.filter(is_valid).drop("reason", "line_text").write.parquet(
                f"{path}/loaded"
            )
            parsed_lines.filter(~is_valid).drop(
                "pair_index", *_TEXT_COLUMNS
            ).write.parquet(f"{path}/quarantine")
            files.write.parquet(f"{path}/files")

    def loaded(self) -> DataFrame:
        """Return the valid lines from all runs as typed rows."""
        return self._folder.read(LOADED_SCHEMA, "loaded")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines from all runs, with their raw text and rejection reason."""
        return self._folder.read(QUARANTINE_SCHEMA, "quarantine")

    def outcomes(self) -> DataFrame:
        """Return every line's ``status``: 'loaded' with its parsed values, or its rejection reason."""
        key_columns = ["file_name", "line_no"]
        valid_df = self.loaded().select(
            *key_columns, lit("loaded").alias("status"), "pair_index", *_TEXT_COLUMNS
        )
        quarantined_df = self.quarantine().select(
            *key_columns, col("reason").alias("status")
        )
        return valid_df.unionByName(quarantined_df, allowMissingColumns=True)
