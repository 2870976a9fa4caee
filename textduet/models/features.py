"""Feature pipelines for each task, fitted on training pairs only.

A feature spec lists blocks of learned features followed by the engineered scalar features. The blocks are
fitted concurrently from shared term statistics. For a scaled spec, one additional pass over the assembled
counts computes each feature's document frequency, mean and standard deviation. IDF weighting and scaling
are then applied as a single multiplication.

Vectors stay sparse throughout. Centring would make them dense and is skipped for training, because
it only shifts a linear model's intercept and a tree's split points; the means are still reported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    HashingTF,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    inline,
    lit,
    struct,
    var_pop,
)

from textduet.cluster import checkpoint, run_concurrently
from textduet.functions.numeric import safe_divide
from textduet.functions.vectors import nonzero_positions, nonzero_values, stored_entries
from textduet.models.embeddings import fit_word_vectors
from textduet.models.stages import PairPreparer
from textduet.operators.pairs import (
    ENTAIL_SCALARS,
    ENTAIL_VIEWS,
    INFERENCE_SCALARS,
    QUESTION_SCALARS,
)
from textduet.operators.reshape import stack
from textduet.operators.vocabulary import (
    MAX_VOCAB_SIZE,
    MIN_DOC_FREQ,
    compute_term_statistics,
    select_top_terms,
)

QUESTION_HASH_BUCKETS = 1000
INFERENCE_HASH_BUCKETS = 200
INFERENCE_WORD_VOCAB_SIZE = 300
INFERENCE_BIGRAM_VOCAB_SIZE = 200
INFERENCE_EMBEDDING_SIZE = 50
ENTAIL_EMBEDDING_SIZE = 100


@dataclass(frozen=True)
class FittedBlock:
    """Pipeline stages that add the vector column ``output``, along with its feature names.

    If ``idf_from`` is set, features are IDF-weighted, and those with a lower document frequency get weight 0.
    ``n_holding`` is each feature's document frequency in the training set, if computed during fitting.
    """

    stages: list[Transformer]
    output: str
    names: list[str]
    idf_from: int | None = None
    n_holding: list[int] | None = None


@dataclass(frozen=True)
class HashedTfIdf:
    """TF-IDF over a fixed number of hash buckets."""

    column: str
    n_slots: int
    min_rows: int = 0

    def fit(
        self, train_df: DataFrame, term_stats: Mapping[str, DataFrame]
    ) -> FittedBlock:
        """Build the block. Feature hashing does not require a pass over the data."""
        output_col = f"{self.column}_hashed"
        stage = HashingTF(
            inputCol=self.column, outputCol=output_col, numFeatures=self.n_slots
        )
        return FittedBlock(
            [stage],
            output_col,
            [f"{output_col}[{i}]" for i in range(self.n_slots)],
            self.min_rows,
        )


@dataclass(frozen=True)
class TermCounts:
    """Term counts over a learned vocabulary, optionally IDF-weighted."""

    column: str
    max_terms: int
    idf: bool = False

    def fit(
        self, train_df: DataFrame, term_stats: Mapping[str, DataFrame]
    ) -> FittedBlock:
        """Select the vocabulary. At most ``max_terms`` terms are collected to the driver."""
        output_col = f"{self.column}_{'tfidf' if self.idf else 'count'}"
        top_terms = select_top_terms(
            term_stats[self.column].filter(col("n_rows") >= MIN_DOC_FREQ),
            [],
            self.max_terms,
        )
        vocabulary = sorted(
            top_terms.select(-col("n_occurrences"), "term", "n_rows").collect()
        )
        terms = [row.term for row in vocabulary]
        doc_freqs = [row.n_rows for row in vocabulary]
        stages = (
            [CountVectorizerModel.from_vocabulary(terms, self.column, output_col)]
            if terms
            else []
        )
        return FittedBlock(
            stages,
            output_col,
            [f"{output_col}[{term}]" for term in terms],
            0 if self.idf else None,
            doc_freqs,
        )


@dataclass(frozen=True)
class MeanEmbedding:
    """The mean of learned word vectors."""

    column: str
    size: int

    def fit(
        self, train_df: DataFrame, term_stats: Mapping[str, DataFrame]
    ) -> FittedBlock:
        """Train the word vectors. Return an empty block if the vocabulary is empty."""
        word_vectors = fit_word_vectors(
            train_df, self.column, self.size, term_stats[self.column]
        )
        output_col = word_vectors.getOutputCol()
        if word_vectors.table.isEmpty():
            return FittedBlock([], output_col, [])
        return FittedBlock(
            [word_vectors], output_col, [f"{output_col}[{i}]" for i in range(self.size)]
        )


@dataclass(frozen=True)
class FeatureSpec:
    """A task's features, in vector order, and whether they are scaled to unit standard deviation."""

    task: str
    blocks: tuple[HashedTfIdf | TermCounts | MeanEmbedding, ...]
    scalars: tuple[str, ...]
    scaled: bool


DUPLICATE_FEATURE_SPEC = FeatureSpec(
    task="duplicate",
    blocks=tuple(
        HashedTfIdf(column, QUESTION_HASH_BUCKETS)
        for column in ("words1", "words2", "bigrams1", "bigrams2")
    ),
    scalars=QUESTION_SCALARS,
    scaled=True,
)
INFERENCE_FEATURE_SPEC = FeatureSpec(
    task="inference",
    blocks=(
        *(
            HashedTfIdf(column, INFERENCE_HASH_BUCKETS, MIN_DOC_FREQ)
            for column in ("words1", "words2")
        ),
        *(
            TermCounts(column, INFERENCE_WORD_VOCAB_SIZE)
            for column in ("words1", "words2")
        ),
        *(
            TermCounts(column, INFERENCE_BIGRAM_VOCAB_SIZE)
            for column in ("bigrams1", "bigrams2")
        ),
        *(
            MeanEmbedding(column, INFERENCE_EMBEDDING_SIZE)
            for column in ("words1", "words2")
        ),
    ),
    scalars=INFERENCE_SCALARS,
    scaled=True,
)
ENTAIL_FEATURE_SPEC = FeatureSpec(
    task="entail",
    blocks=(
        *(
            TermCounts(column, MAX_VOCAB_SIZE, idf=True)
            for column in ENTAIL_VIEWS.values()
        ),
        *(
            MeanEmbedding(column, ENTAIL_EMBEDDING_SIZE)
            for column in ENTAIL_VIEWS.values()
        ),
    ),
    scalars=ENTAIL_SCALARS,
    scaled=False,
)


@dataclass(frozen=True)
class FeatureStats:
    """Per-feature non-zero count and, if computed, mean and sample standard deviation over ``n_rows`` rows."""

    n_rows: int
    n_nonzero: np.ndarray
    mean: np.ndarray | None = None
    deviation: np.ndarray | None = None


@dataclass(frozen=True)
class FittedFeatures:
    """The result of fitting a feature spec.

    ``model`` adds ``features`` to raw pairs. ``vectors`` holds the features of the pairs passed to
    :func:`fit_features`. ``moments`` summarizes the training values after IDF weighting but before scaling.
    """

    model: PipelineModel
    vectors: DataFrame
    names: list[str]
    idf: np.ndarray
    moments: FeatureStats

    def statistics(self) -> DataFrame:
        """Return per-feature statistics for a scaled spec. A raw value ``x`` standardizes to ``(x - mean) / deviation``."""
        columns = {
            "feature_index": np.arange(len(self.names), dtype=np.int32),
            "feature_name": self.names,
            "n_rows": self.moments.n_nonzero,
            "idf": self.idf,
            "mean": self.moments.mean,
            "deviation": self.moments.deviation,
        }
        return self.vectors.sparkSession.createDataFrame(pa.table(columns))

    def standardize(self, pairs: DataFrame, key_col: str) -> DataFrame:
        """Return the standardized value, ``scaled``, for each pair and ``feature_index`` with a non-zero raw value."""
        entries = inline(stored_entries(col("unweighted"))).alias(
            "feature_index", "value"
        )
        raw_value = col("value") * col("idf")
        # Safe to broadcast: the statistics have one row per feature, and every block has a fixed maximum size.
        return (
            self.model.transform(pairs)
            .select(key_col, entries)
            .join(broadcast(self.statistics()), "feature_index")
            .filter(raw_value != 0)
            .select(
                key_col,
                "feature_index",
                safe_divide(raw_value - col("mean"), col("deviation")).alias("scaled"),
            )
        )

    def as_lists(self) -> DataFrame:
        """Return ``vectors`` as plain SQL types: ``width`` and the non-zero ``feature_indexes`` and ``feature_values``."""
        columns = {
            "width": lit(len(self.names)),
            "feature_indexes": nonzero_positions(col("features")),
            "feature_values": nonzero_values(col("features")),
        }
        return self.vectors.withColumns(columns).drop("features")


def fit_features(
    spec: FeatureSpec,
    pairs: DataFrame,
    keep_cols: Sequence[str],
    fit_on: Column | None = None,
) -> FittedFeatures:
    """Fit ``spec`` on the rows of ``pairs`` that match ``fit_on`` (all rows by default).

    ``keep_cols`` lists the columns, such as key and label, to pass through to ``vectors``; ``fit_on`` may only
    reference those. Unless ``keep_cols`` is empty, the vectors are checkpointed, since training reads them repeatedly.
    """
    fit_on = lit(True) if fit_on is None else fit_on
    preparer = PairPreparer(task=spec.task)
    term_cols = dict.fromkeys(block.column for block in spec.blocks)
    prepared_df = preparer.transform(pairs).select(
        *keep_cols, *term_cols, *spec.scalars
    )
    vocab_cols = dict.fromkeys(
        block.column for block in spec.blocks if not isinstance(block, HashedTfIdf)
    )
    if vocab_cols:
        prepared_df = checkpoint(prepared_df)

    train_df = prepared_df.filter(fit_on)
    term_stats = (
        _compute_term_statistics(train_df, list(vocab_cols)) if vocab_cols else {}
    )
    blocks = run_concurrently(
        pairs.sparkSession,
        [partial(block.fit, train_df, term_stats) for block in spec.blocks],
    )
    feature_names = [*(name for block in blocks for name in block.names), *spec.scalars]
    input_cols = [*(block.output for block in blocks if block.names), *spec.scalars]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="unweighted")
    stages = [*(stage for block in blocks for stage in block.stages), assembler]

    # Drop the assembler's per-feature schema metadata, which would be serialized with every downstream task.
    assembled_df = (
        PipelineModel(stages).transform(prepared_df).select(*keep_cols, "unweighted")
    )
    assembled_df = assembled_df.withMetadata(
        "unweighted", {"ml_attr": {"num_attrs": len(feature_names)}}
    )
    if keep_cols:
        assembled_df = checkpoint(assembled_df)
    if spec.scaled or any(isinstance(block, HashedTfIdf) for block in spec.blocks):
        unweighted = compute_feature_stats(
            assembled_df.filter(fit_on), "unweighted", len(feature_names)
        )
        idf = _compute_idf_weights(blocks, unweighted)
        stats = FeatureStats(
            unweighted.n_rows,
            unweighted.n_nonzero,
            unweighted.mean * idf,
            unweighted.deviation * idf,
        )
    else:
        stats = _derive_stats_from_vocabularies(
            blocks, len(spec.scalars), train_df.count()
        )
        idf = _compute_idf_weights(blocks, stats)
    scale_factors = idf
    if spec.scaled:
        scale_factors = np.divide(
            idf, stats.deviation, out=np.zeros_like(idf), where=stats.deviation > 0
        )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(scale_factors),
        inputCol="unweighted",
        outputCol="features",
    )

    features_df = scaler.transform(assembled_df).drop("unweighted")
    return FittedFeatures(
        PipelineModel([preparer, *stages, scaler]),
        features_df,
        feature_names,
        idf,
        stats,
    )


def _compute_term_statistics(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Compute term statistics for several array columns in a single aggregation."""
    documents = stack(
        train_df, [], [{"column": name, "terms": col(name)} for name in columns]
    )
    term_stats = checkpoint(
        compute_term_statistics(documents, ["column"]).filter(col("n_occurrences") > 1)
    )
    return {
        name: term_stats.filter(col("column") == name).drop("column")
        for name in columns
    }


def _derive_stats_from_vocabularies(
    blocks: Sequence[FittedBlock], n_scalars: int, n_rows: int
) -> FeatureStats:
    """Derive non-zero counts from the vocabularies. Dense features are treated as non-zero in every row."""
    doc_freqs = [
        count
        for block in blocks
        for count in block.n_holding or [n_rows] * len(block.names)
    ]
    return FeatureStats(n_rows, np.array(doc_freqs + [n_rows] * n_scalars))


def compute_feature_stats(df: DataFrame, column: str, n_features: int) -> FeatureStats:
    """Compute per-feature statistics of a vector column, at a cost that depends only on its non-zero entries.

    Aggregation is keyed by feature index, so no single task has to merge a full-width summary from every
    partition. The statistics are adjusted for the zeros afterwards.
    """
    row_count_entry = array(
        struct(lit(n_features).alias("position"), lit(1.0).alias("value"))
    )
    stats_table = (
        df.select(inline(concat(stored_entries(col(column)), row_count_entry)))
        .filter(col("value") != 0)
        .groupBy("position")
        .agg(F.count("*"), avg("value"), var_pop("value"))
        .toArrow()
    )
    indices, *aggregates = (values.to_numpy() for values in stats_table.columns)
    nonzero_stats = np.zeros((3, n_features + 1))
    nonzero_stats[:, indices] = aggregates
    n_rows = int(nonzero_stats[0, n_features])
    count, mean, variance = nonzero_stats[:, :n_features]
    density = count / max(n_rows, 1)
    sum_sq_deviations = count * (variance + (1 - density) * mean**2)
    return FeatureStats(
        n_rows,
        count.astype(np.int64),
        density * mean,
        np.sqrt(sum_sq_deviations / max(n_rows - 1, 1)),
    )


def _compute_idf_weights(
    blocks: Sequence[FittedBlock], stats: FeatureStats
) -> np.ndarray:
    """Return the IDF for features in IDF-weighted blocks, and 1 for all other features."""
    weights = np.ones(len(stats.n_nonzero))
    start = 0
    for block in blocks:
        block_slice = slice(start, start + len(block.names))
        if block.idf_from is not None:
            doc_freqs = stats.n_nonzero[block_slice]
            weights[block_slice] = np.log((stats.n_rows + 1) / (doc_freqs + 1)) * (
                doc_freqs >= block.idf_from
            )
        start = block_slice.stop
    return weights
