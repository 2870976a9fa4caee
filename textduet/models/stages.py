"""Feature engineering pipeline stages that can be saved and loaded with a model."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from textduet.functions import similarity
from textduet.operators.pairs import (
    prepare_entail,
    prepare_inference,
    prepare_questions,
)

PREPARE_BY_TASK = {
    "duplicate": prepare_questions,
    "inference": prepare_inference,
    "entail": prepare_entail,
}

SIMILARITY_MEASURES = {
    "overlap": similarity.overlap,
    "dice": similarity.dice,
    "overlap_ratio": similarity.overlap_ratio,
    "jaccard": similarity.jaccard,
    "edit_distance": similarity.edit_distance,
}


class PairPreparer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a task's cleaned text, token arrays and engineered features to raw pairs."""

    task = Param(
        Params._dummy(),
        "task",
        f"one of {sorted(PREPARE_BY_TASK)}",
        TypeConverters.toString,
    )

    @keyword_only
    def __init__(self, *, task: str | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return PREPARE_BY_TASK[self.getOrDefault(self.task)](dataset)


class PairSimilarity(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Adds a similarity measure between two columns, for use in custom pipelines."""

    measure = Param(
        Params._dummy(),
        "measure",
        f"one of {sorted(SIMILARITY_MEASURES)}",
        TypeConverters.toString,
    )

    @keyword_only
    def __init__(
        self,
        *,
        measure: str | None = None,
        inputCols: list[str] | None = None,
        outputCol: str | None = None,
    ) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        left, right = map(col, self.getInputCols())
        return dataset.withColumn(
            self.getOutputCol(),
            SIMILARITY_MEASURES[self.getOrDefault(self.measure)](left, right),
        )
