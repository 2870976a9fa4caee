"""Word vector tables and a pipeline stage that embeds each text as the mean of its word vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    ifnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from textduet.cluster import checkpoint, release_memory
from textduet.functions.numeric import SEED
from textduet.models.skipgram import (
    PAIRS_PER_BLOCK,
    count_cooccurrences,
    initialize_vectors,
    to_lists,
    to_matrix,
    train_vectors,
)
from textduet.operators.joins import get_broadcast_limit, join_lookup
from textduet.operators.vocabulary import compute_term_statistics

MIN_OCCURRENCES = 2

# Values are quantized to multiples of this, so their sums are exact and independent of word order.
_RESOLUTION = 2.0**-20


class WordVectors(Transformer, HasInputCol, HasOutputCol, MLReadable, MLWritable):
    """Adds a mean embedding: the sum of a text's in-vocabulary word vectors divided by its total token count.

    ``table`` holds each vocabulary ``word`` with its ``n_occurrences`` and ``embedding``. The most frequent
    words are broadcast, up to the broadcast size limit. The rest are joined, which gives the same result.
    """

    size = Param(
        Params._dummy(), "size", "the length of a vector", TypeConverters.toInt
    )

    def __init__(self, table: DataFrame | None = None, **parameters: str | int) -> None:
        super().__init__()
        self.table = table
        self._set(**parameters)

    def embed(self, rows: DataFrame) -> DataFrame:
        """Add an output struct of ``n_known`` (in-vocabulary tokens, counting repeats) and an ``embedding`` array."""
        size = self.getOrDefault(self.size)
        rare_threshold = self._rare_up_to(size)
        words = self.getInputCol()
        is_rare = (
            lit(False)
            if rare_threshold is None
            else col("n_occurrences") <= rare_threshold
        )
        frequent_table = (
            self.table.filter(~is_rare).select("word", "embedding").toArrow()
        )
        frequent_words_bc = rows.sparkSession.sparkContext.broadcast(
            frequent_table["word"].combine_chunks()
        )
        vectors_bc = rows.sparkSession.sparkContext.broadcast(
            to_matrix(frequent_table["embedding"], size).T.copy()
        )

        @arrow_udf("n_known int, embedding array<double>")
        def mean_vector(
            texts: pa.Array, n_rare: pa.Array, rare_sums: pa.Array
        ) -> pa.Array:
            release_memory()
            indices = _places(texts.flatten(), frequent_words_bc.value)
            n_rare = n_rare.to_numpy()
            row_indices = pc.list_parent_indices(texts).to_numpy()[indices >= 0]
            word_indices = indices[indices >= 0]
            sums = np.zeros((len(texts), size))
            sums[n_rare > 0] = to_matrix(rare_sums, size)
            sums += np.array(
                [
                    np.bincount(row_indices, values[word_indices], len(texts))
                    for values in vectors_bc.value
                ]
            ).T
            means = (
                sums
                / np.maximum(texts.value_lengths().fill_null(0).to_numpy(), 1)[:, None]
            )
            n_known = (n_rare + np.bincount(row_indices, minlength=len(texts))).astype(
                np.int32
            )
            return pa.StructArray.from_arrays(
                [n_known, to_lists(means)], ["n_known", "embedding"]
            )

        if rare_threshold is None:
            return rows.withColumn(
                self.getOutputCol(),
                mean_vector(words, lit(0), array().cast("array<double>")),
            )
        joined = _with_rare_word_sums(
            rows, words, frequent_words_bc, self.table.filter(is_rare), size
        )
        mean = mean_vector(words, ifnull("_n_rare", lit(0)), "_rare_sums")
        return joined.withColumn(self.getOutputCol(), mean).drop(
            "_n_rare", "_rare_sums"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        metadata = {"ml_attr": {"num_attrs": self.getOrDefault(self.size)}}
        return (
            self.embed(dataset)
            .withColumn(output_col, array_to_vector(f"{output_col}.embedding"))
            .withMetadata(output_col, metadata)
        )

    def _rare_up_to(self, size: int) -> int | None:
        """Return the highest occurrence count whose words do not fit in the broadcast, or None if all fit."""
        remaining_bytes = get_broadcast_limit(self.table.sparkSession)
        # Safe to collect: n tokens have fewer than sqrt(2 n) distinct occurrence counts.
        bytes_by_count = self.table.groupBy("n_occurrences").agg(
            F.sum(octet_length("word") + 4 * (size + 1))
        )
        for n_occurrences, n_bytes in sorted(bytes_by_count.collect(), reverse=True):
            if (remaining_bytes := remaining_bytes - n_bytes) < 0:
                return n_occurrences
        return None

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the table alongside the stage's parameters."""
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads a stage saved by :meth:`write`."""
        return _Reader(cls)


def _places(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1. The hash table is built from the batch's words only."""
    distinct_words = pc.unique(words)
    matches = pc.index_in(vocabulary, distinct_words)
    indices = np.full(len(distinct_words), -1)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(
        matches.is_valid().to_numpy(zero_copy_only=False)
    )
    return indices[pc.index_in(words, distinct_words).to_numpy()]


def _with_rare_word_sums(
    rows: DataFrame,
    words: str,
    frequent_words_bc: Broadcast,
    rare: DataFrame,
    size: int,
) -> DataFrame:
    """Add the count and vector sum of each text's ``rare`` words. Texts with only frequent words are not shuffled."""

    @arrow_udf("array<string>")
    def drop_frequent_words(texts: pa.Array) -> pa.Array:
        is_unmatched = _places(texts.flatten(), frequent_words_bc.value) < 0
        offsets = np.searchsorted(
            pc.list_parent_indices(texts).filter(is_unmatched).to_numpy(),
            np.arange(len(texts) + 1),
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), texts.flatten().filter(is_unmatched)
        )

    rows = rows.withColumn("_others", drop_frequent_words(words))
    rows = checkpoint(rows.withColumn("_row", monotonically_increasing_id()))
    tokens = join_lookup(
        rows.select("_row", explode("_others").alias("word")), rare, ["word"]
    )
    sums = array(*[F.sum(col("embedding")[dim]) for dim in range(size)])
    rare_totals = tokens.repartition("_row").groupBy("_row")
    rare_totals = rare_totals.agg(
        count("*").cast("int").alias("_n_rare"), sums.alias("_rare_sums")
    )
    has_unmatched = F.size("_others") > 0
    joined = rows.filter(has_unmatched).join(rare_totals.hint("merge"), "_row", "left")
    return (
        rows.filter(~has_unmatched)
        .unionByName(joined, allowMissingColumns=True)
        .drop("_row", "_others")
    )


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> WordVectors:
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(f"{path}/table")
        return stage


def fit_word_vectors(
    texts: DataFrame,
    column: str,
    size: int,
    term_stats: DataFrame | None = None,
    seed: int = SEED,
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> WordVectors:
    """Train a skip-gram vector for every word that occurs at least twice in the token arrays of ``column``.

    Pass ``term_stats`` to reuse the output of :func:`compute_term_statistics`. Words that occur once are
    used only as context. Words with no co-occurrences keep their small random initial vectors.
    """
    if term_stats is None:
        term_stats = compute_term_statistics(texts.select(col(column).alias("terms")))
    vocabulary = term_stats.filter(col("n_occurrences") >= MIN_OCCURRENCES).withColumn(
        "id", xxhash64("term")
    )

    @arrow_udf("array<float>")
    def finalize_vectors(ids: pa.Array, trained: pa.Array) -> pa.Array:
        vectors = initialize_vectors(ids.to_numpy(), size, seed)
        vectors[trained.is_valid().to_numpy(zero_copy_only=False)] = to_matrix(
            trained, size
        )
        return to_lists(np.rint(vectors / _RESOLUTION) * _RESOLUTION)

    vectors = vocabulary.join(
        train_vectors(count_cooccurrences(texts, column), size, seed, pairs_per_block),
        "id",
        "left",
    )
    table = vectors.select(
        col("term").alias("word"),
        "n_occurrences",
        finalize_vectors("id", "vector").alias("embedding"),
    )
    return WordVectors(
        checkpoint(table), inputCol=column, outputCol=f"{column}_embedding", size=size
    )
