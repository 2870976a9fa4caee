"""Probability calibration of binary classifier scores using isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from textduet.operators import curves
from textduet.operators.isotonic import apply_isotonic, fit_isotonic
from textduet.sources.versions import VersionedFolder

_GROUP_KEYS = ["model_name"]
_MAPS_SCHEMA = "model_name string, score double, calibrated double"


@dataclass(frozen=True)
class CalibrationResult:
    """The Parquet outputs of a run: calibration knots (``maps``), calibrated ``scores`` and ``errors``."""

    maps: DataFrame
    scores: DataFrame
    errors: DataFrame


def calibrate_log(score_log: DataFrame, output_path: str) -> CalibrationResult:
    """Fit a calibration map per model on its labelled training rows, and apply it to all rows.

    Rows are deduplicated, and those without a score in [0, 1] are dropped. The errors are Brier scores
    before and after calibration, per model and dataset. All three tables are published atomically.
    """
    spark = score_log.sparkSession
    scored = (
        curves.with_score(score_log)
        .select("score_id", *_GROUP_KEYS, "dataset", "label", "score")
        .distinct()
    )
    with VersionedFolder(spark, output_path).new_version() as path:

        def write_and_reload(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{path}/{name}")
            return spark.read.schema(df.schema).parquet(f"{path}/{name}")

        maps = write_and_reload(
            fit_isotonic(
                scored.filter(col("dataset") == curves.DATASETS[0]), _GROUP_KEYS
            ),
            "maps",
        )
        scores = write_and_reload(apply_isotonic(scored, maps, _GROUP_KEYS), "scores")
        errors = (
            curves.filter_labelled(scores)
            .groupBy(*_GROUP_KEYS, "dataset")
            .agg(
                count("*").alias("n_rows"),
                avg((col("score") - col("label")) ** 2).alias("error_before"),
                avg((col("calibrated") - col("label")) ** 2).alias("error_after"),
            )
        )
        return CalibrationResult(maps, scores, write_and_reload(errors, "errors"))


def calibrate_with_saved_maps(
    spark: SparkSession, output_path: str, score_log: DataFrame
) -> DataFrame:
    """Add ``score`` and ``calibrated`` to new log rows, using only the calibration maps saved in ``output_path``."""
    return apply_isotonic(
        curves.with_score(score_log),
        VersionedFolder(spark, output_path).read(_MAPS_SCHEMA, "maps"),
        _GROUP_KEYS,
    )
