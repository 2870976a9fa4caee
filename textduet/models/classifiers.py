"""Classifiers for the three tasks: MLlib logistic regression and random forests with a fixed seed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, size, struct, when

from textduet.cluster import checkpoint, run_concurrently
from textduet.functions.numeric import SEED, hash_to_uniform
from textduet.models.features import FeatureStats
from textduet.models.sparse_forest import (
    SparseForestModel,
    grow_fold_forests,
    grow_forests,
)
from textduet.operators.curves import DEFAULT_THRESHOLD

MAX_FOREST_ROWS = 250_000

# Each optimizer step is a Spark job. A task with less work than this costs more to schedule than to run.
_MIN_PRODUCTS_PER_TASK = 2_000_000
_FOREST_BYTES_PER_TASK = 128 * 2**20
_MAX_DENSE_WIDTH = 2048
_MAX_DENSE_BYTES = 512 * 2**20

ForestModel = RandomForestClassificationModel | SparseForestModel


def _with_label_metadata(
    vectors: DataFrame, stats: FeatureStats, n_classes: int
) -> DataFrame:
    """Add the class count to the label metadata, so MLlib skips a scan and accounts for absent classes."""
    if not stats.n_rows:
        raise ValueError("There are no usable rows to train on.")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    return vectors.select(
        col("label").cast("double").alias("label", metadata=label_metadata), "features"
    )


@dataclass(frozen=True)
class LogisticClassifier:
    """Elastic-net logistic regression with regularization strength ``penalty`` and L1 ratio ``l1_share``."""

    penalty: float
    l1_share: float
    max_iterations: int
    n_classes: int = 2
    threshold: ClassVar[float] = DEFAULT_THRESHOLD

    def cached_bytes(self, stats: FeatureStats) -> int:
        """Estimate the bytes MLlib caches during a fit: an index and a value per non-zero entry."""
        return 12 * int(stats.n_nonzero.sum())

    def fit(self, vectors: DataFrame, stats: FeatureStats) -> LogisticRegressionModel:
        """Train on rows with ``label`` and ``features``."""
        estimator = LogisticRegression(
            regParam=self.penalty,
            elasticNetParam=self.l1_share,
            maxIter=self.max_iterations,
            family="binomial" if self.n_classes == 2 else "multinomial",
        )
        n_products = int(stats.n_nonzero.sum()) * (self.n_classes - 1)
        n_tasks = max(2, math.ceil(n_products / _MIN_PRODUCTS_PER_TASK))
        return estimator.fit(
            _with_label_metadata(vectors, stats, self.n_classes).coalesce(n_tasks)
        )


@dataclass(frozen=True)
class ForestClassifier:
    """A random forest over all features, fitted on at most about ``max_fit_rows`` rows.

    Larger inputs are sampled by a hash of each row's key and label. Rows are partitioned and sorted by the
    same hash, with a partition count based on data size, so the forest is reproducible on any cluster.

    MLlib stores features densely, which takes megabytes per row with a full vocabulary. When that is too
    large, :mod:`textduet.models.sparse_forest` trains the forest on the same rows and features.
    """

    num_trees: int
    max_depth: int
    n_classes: int = 2
    max_fit_rows: int = MAX_FOREST_ROWS
    seed: int = SEED

    def cached_bytes(self, stats: FeatureStats) -> int:
        """Estimate the bytes MLlib caches during a fit: one bin index per feature per row."""
        return 4 * min(stats.n_rows, self.max_fit_rows) * len(stats.n_nonzero)

    def is_too_wide(self, stats: FeatureStats) -> bool:
        """Return whether both the feature count and the cache size exceed the limits for dense storage."""
        return (
            len(stats.n_nonzero) > _MAX_DENSE_WIDTH
            and self.cached_bytes(stats) > _MAX_DENSE_BYTES
        )

    def sample(
        self, vectors: DataFrame, stats: FeatureStats
    ) -> tuple[DataFrame, Column]:
        """Return the sampled rows and the sampling hash, which is keyed on all columns except ``features``."""
        sample_hash = hash_to_uniform(
            struct(*sorted(set(vectors.columns) - {"features"})), "forest", self.seed
        )
        return (
            vectors.filter(sample_hash * stats.n_rows < self.max_fit_rows),
            sample_hash,
        )

    def training_rows(self, vectors: DataFrame, stats: FeatureStats) -> DataFrame:
        """Sample, repartition, sort and checkpoint the training rows for MLlib."""
        sampled, sample_hash = self.sample(vectors, stats)
        n_partitions = max(
            1, math.ceil(self.cached_bytes(stats) / _FOREST_BYTES_PER_TASK)
        )
        partitioned = sampled.repartition(
            n_partitions, sample_hash
        ).sortWithinPartitions(sample_hash)
        return checkpoint(_with_label_metadata(partitioned, stats, self.n_classes))

    def fit_rows(self, rows: DataFrame) -> RandomForestClassificationModel:
        """Train on the result of :meth:`training_rows`, which can be reused for forests of other sizes."""
        return RandomForestClassifier(
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            cacheNodeIds=True,
            seed=self.seed,
        ).fit(rows)

    def fit(self, vectors: DataFrame, stats: FeatureStats) -> ForestModel:
        """Train on rows with a key, ``label`` and ``features``."""
        return fit_forests([self], vectors, stats)[0]


def fit_forests(
    forests: Sequence[ForestClassifier],
    vectors: DataFrame,
    stats: FeatureStats,
    parallelism: int = 1,
) -> list[ForestModel]:
    """Train several forests that differ only in size, preparing the training rows once."""
    base_forest = forests[0]
    if base_forest.is_too_wide(stats):
        sampled, fit_args = _prepare_sparse_input(forests, vectors, stats)
        return grow_forests(sampled, *fit_args)
    rows = base_forest.training_rows(vectors, stats)
    return run_concurrently(
        vectors.sparkSession,
        [partial(forest.fit_rows, rows) for forest in forests],
        parallelism,
    )


def fit_fold_forests(
    forests: Sequence[ForestClassifier],
    vectors: DataFrame,
    stats: FeatureStats,
    fold: Column,
    n_folds: int,
) -> list[list[SparseForestModel]]:
    """Train sparse forests that differ only in size, holding out each ``fold``. All folds share each data pass."""
    sampled, fit_args = _prepare_sparse_input(forests, vectors, stats)
    return grow_fold_forests(sampled, fold, n_folds, *fit_args)


def _prepare_sparse_input(
    forests: Sequence[ForestClassifier], vectors: DataFrame, stats: FeatureStats
) -> tuple[DataFrame, tuple]:
    base_forest = forests[0]
    sampled, _ = base_forest.sample(vectors, stats)
    n_nonzero = stats.n_nonzero * min(1, base_forest.max_fit_rows / stats.n_rows)
    sizes = [(forest.num_trees, forest.max_depth) for forest in forests]
    return sampled, (n_nonzero, base_forest.n_classes, sizes, base_forest.seed)


DUPLICATE_LOGISTIC = LogisticClassifier(penalty=0.01, l1_share=1.0, max_iterations=100)
INFERENCE_LOGISTIC = LogisticClassifier(
    penalty=0.01, l1_share=0.1, max_iterations=150, n_classes=3
)
INFERENCE_FOREST = ForestClassifier(num_trees=50, max_depth=10, n_classes=3)
ENTAIL_FOREST = ForestClassifier(num_trees=100, max_depth=10)


def predicted_class(probability: Column) -> Column:
    """Predict by threshold for binary problems and by argmax otherwise, breaking ties by lowest class index."""
    is_positive = (probability[1] > DEFAULT_THRESHOLD).cast("double")
    most_likely = array_position(probability, array_max(probability)) - 1.0
    return when(size(probability) == 2, is_positive).otherwise(most_likely)


def predict(model: Transformer, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Score rows and return ``keep_cols``, ``prediction`` and a ``probability`` array."""
    scored = model.transform(rows).select(
        *keep_cols, vector_to_array("probability").alias("probability")
    )
    return scored.select(
        *keep_cols,
        predicted_class(col("probability")).alias("prediction"),
        "probability",
    )


def feature_importances(
    spark: SparkSession, forest: ForestModel, names: Sequence[str], top: int = 15
) -> DataFrame:
    """Rank a fitted :class:`ForestClassifier`'s features by Gini importance, breaking ties by feature index."""
    importances = forest.featureImportances.toArray()
    top_indices = np.argsort(-importances, kind="stable")[:top].astype(np.int32)
    columns = {
        "importance_rank": np.arange(1, len(top_indices) + 1, dtype=np.int32),
        "feature_index": top_indices,
        "feature_name": [names[index] for index in top_indices],
        "importance": importances[top_indices],
    }
    return spark.createDataFrame(pa.table(columns))
