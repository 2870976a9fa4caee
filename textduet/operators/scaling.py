"""Scaling and profiling of numeric feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from textduet.operators.ordering import with_running_totals
from textduet.operators.reshape import stack


def fit_scaling(
    train: DataFrame, features: Sequence[str], with_mean: bool
) -> dict[str, Column]:
    """Fit, in one pass, an expression per feature that scales it to unit sample standard deviation.

    If ``with_mean`` is set, the training mean is subtracted first. A feature whose standard deviation
    is zero or undefined scales to 0. Apply the result to any DataFrame with ``withColumns``.
    """
    moments = train.agg(
        *[array(avg(name), stddev_samp(name)) for name in features]
    ).first()
    return {
        name: (
            (col(name) - (mean if with_mean else 0.0)) / stddev if stddev else lit(0.0)
        )
        for name, (mean, stddev) in zip(features, moments)
    }


def feature_values(
    df: DataFrame,
    keep_cols: Sequence[str],
    features: Sequence[str],
    value_col: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with the value as a double in ``value_col``."""
    return stack(
        df,
        keep_cols,
        [{"feature": name, value_col: col(name).cast("double")} for name in features],
    )


def profile_features(
    df: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return count, mean, sample standard deviation, minimum, exact median and maximum per group and feature.

    Spark's exact ``median`` holds a group's values in one task's memory. To avoid that, the median
    is derived from distributed running totals of the value counts.
    """
    group_cols = [*by, "feature"]
    value_counts = (
        feature_values(df, by, features)
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("n"))
    )
    value = col("value")
    n = col("n")
    n_rows = col("total_n")
    running_n = col("running_n")
    ranked = with_running_totals(
        value_counts.withColumn("mass", value * n),
        group_cols,
        [asc("value")],
        ["n", "mass"],
    )
    mean = col("total_mass") / n_rows
    is_middle = (2 * running_n >= n_rows) & (2 * (running_n - n) <= n_rows)
    return ranked.groupBy(*group_cols).agg(
        F.sum(n).alias("n_rows"),
        F.max(mean).alias("mean_value"),
        sqrt(try_divide(F.sum(n * (value - mean) ** 2), F.sum(n) - 1)).alias(
            "std_value"
        ),
        F.min(value).alias("min_value"),
        avg(when(is_middle, value)).alias("median_value"),
        F.max(value).alias("max_value"),
    )
