"""Logistic regressions on a few engineered features, fitted to convergence for interpretable coefficients."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from textduet.cluster import checkpoint, run_concurrently
from textduet.functions.numeric import safe_divide
from textduet.models.classifiers import LogisticClassifier

# Six-digit coefficients require converging the loss to near machine precision. Once no step can reduce
# the loss further, MLlib may log a failed line search; the result is then the minimum.
_TOLERANCE = 1e-14
_MAX_ITERATIONS = 2000

_RESULT_SCHEMA = pa.schema(
    {
        "penalty": "double",
        "l1_share": "double",
        "label": "int32",
        "term": "string",
        "odds_factor": "double",
    }
)


def compute_odds_ratios(
    df: DataFrame, features: Sequence[str], settings: Sequence[LogisticClassifier]
) -> DataFrame:
    """Compute each class's odds ratio for a one standard deviation increase in each feature.

    The result has one row per setting (``penalty``, ``l1_share``), ``label`` and ``term`` (a feature or
    'intercept'). Binary classifiers report only label 1. The result is empty unless every class is present.

    Duplicate rows are first aggregated into one weighted row, which speeds up the optimizer's many
    iterations when the features have low cardinality.
    """
    spark = df.sparkSession
    counts_df = checkpoint(df.groupBy("label", *features).count())
    records = []
    if counts_df.select("label").distinct().count() == settings[0].n_classes:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        weighted = checkpoint(
            assembler.transform(_standardize(counts_df, features)).select(
                "label", "count", "features"
            )
        )
        for model_records in run_concurrently(
            spark, [partial(_fit, weighted, features, setting) for setting in settings]
        ):
            records.extend(model_records)
    return spark.createDataFrame(pa.Table.from_pylist(records, _RESULT_SCHEMA))


def _standardize(counts_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Standardize features using ``count`` as a frequency weight. Constant features become 0."""
    count, n_rows = col("count"), F.sum("count")
    means = counts_df.agg(
        *[F.sum(count * col(name)) / n_rows for name in features]
    ).first()
    centred = [col(name) - mean for name, mean in zip(features, means)]
    variances = counts_df.agg(
        *[F.sum(count * value * value) / (n_rows - 1) for value in centred]
    ).first()
    scaled = [
        safe_divide(value, lit(variance**0.5))
        for value, variance in zip(centred, variances)
    ]
    return counts_df.withColumns(dict(zip(features, scaled)))


def _fit(
    weighted: DataFrame, features: Sequence[str], setting: LogisticClassifier
) -> list[dict]:
    is_binary = setting.n_classes == 2
    model = LogisticRegression(
        weightCol="count",
        regParam=setting.penalty,
        elasticNetParam=setting.l1_share,
        family="binomial" if is_binary else "multinomial",
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    ).fit(weighted)
    odds_ratios = np.exp(
        np.column_stack(
            [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
        )
    )
    return [
        {
            "penalty": setting.penalty,
            "l1_share": setting.l1_share,
            "label": label,
            "term": term,
            "odds_factor": ratio,
        }
        for label, class_ratios in enumerate(odds_ratios, start=1 if is_binary else 0)
        for term, ratio in zip([*features, "intercept"], class_ratios)
    ]
