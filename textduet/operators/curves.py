"""Binary classification evaluation: ROC and precision-recall curves, AUC, thresholds and histograms.

``scored_df`` has a ``label`` and a numeric ``score``; ``group_cols`` lists the non-null columns to group
the evaluation by. Rows are first aggregated to counts per distinct score, which handles ties, and then
accumulated by :func:`with_running_totals`, so a model's scores are never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from textduet.cluster import checkpoint
from textduet.functions.labels import class_probability, is_valid_class
from textduet.functions.numeric import safe_divide
from textduet.operators.joins import join_lookup
from textduet.operators.ordering import with_running_totals, with_bin_index

DATASETS = ("Training", "Test")
DEFAULT_THRESHOLD = 0.5

# 250 quantiles per label give at most 999 bins, none covering more than 0.43% of either label's rows.
_QUANTILES_PER_LABEL = 250
_QUANTILE_ACCURACY = 10_000


def with_score(predictions: DataFrame) -> DataFrame:
    """Add the class 1 ``probability`` as ``score``, keeping only rows where it is in [0, 1]."""
    return predictions.withColumn(
        "score", class_probability(col("probability"), 1)
    ).filter(col("score").between(0, 1))


def filter_labelled(scored_df: DataFrame) -> DataFrame:
    """Keep the rows labelled 0 or 1."""
    return scored_df.filter(is_valid_class(col("label")))


def _label_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def _count_labels_by_score(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        filter_labelled(scored_df).groupBy(*group_cols, "score").agg(*_label_counts())
    )


def _with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add each label's cumulative count in descending score order, and its total count."""
    return with_running_totals(
        counts_df, group_cols, [desc("score")], ["positives", "negatives"]
    )


def _cumulative_rate(count_col: str) -> Column:
    return try_divide(f"running_{count_col}", f"total_{count_col}")


def _has_both_labels() -> Column:
    return (col("total_positives") > 0) & (col("total_negatives") > 0)


def _build_curve(
    cumulative_df: DataFrame,
    group_cols: Sequence[str],
    metrics: dict[str, Column],
    start: Sequence[float],
) -> DataFrame:
    """Return one curve point per score, prepending ``start`` to each group as point 0."""
    point = struct(
        col("place").alias("point_no"),
        col("score").alias("threshold"),
        *[value.alias(name) for name, value in metrics.items()],
    )
    start_point = struct(
        lit(0).cast("bigint").alias("point_no"),
        lit(None).cast("double").alias("threshold"),
        *[lit(value).alias(name) for name, value in zip(metrics, start)],
    )
    return cumulative_df.select(
        *group_cols,
        inline(
            when(col("place") == 1, array(start_point, point)).otherwise(array(point))
        ),
    )


class RankedScores:
    """Labelled scores, sorted once and reused for the AUC and the ROC and precision-recall curves."""

    def __init__(
        self, scored_df: DataFrame, group_cols: Sequence[str], store: bool = True
    ) -> None:
        cumulative_df = _with_cumulative_counts(
            _count_labels_by_score(scored_df, group_cols), group_cols
        )
        self._running = checkpoint(cumulative_df) if store else cumulative_df
        self._by = group_cols

    def roc_points(self) -> DataFrame:
        """See :func:`roc_points`."""
        rates = {
            "fpr": _cumulative_rate("negatives"),
            "tpr": _cumulative_rate("positives"),
        }
        return _build_curve(
            self._running.filter(_has_both_labels()), self._by, rates, start=(0.0, 0.0)
        )

    def precision_recall_points(self) -> DataFrame:
        """See :func:`precision_recall_points`."""
        tp = col("running_positives")
        metrics = {
            "precision": tp / (tp + col("running_negatives")),
            "recall": _cumulative_rate("positives"),
        }
        return _build_curve(
            self._running.filter(col("total_positives") > 0),
            self._by,
            metrics,
            start=(1.0, 0.0),
        )

    def roc_area(self) -> DataFrame:
        """See :func:`roc_area`."""
        return _compute_auc(self._running, self._by)


def roc_points(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the full ROC curve, one point per distinct score, for each group that has both labels."""
    return RankedScores(scored_df, group_cols, store=False).roc_points()


def precision_recall_points(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the full precision-recall curve for each group with at least one positive row."""
    return RankedScores(scored_df, group_cols, store=False).precision_recall_points()


def _compute_auc(cumulative_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Count pairs as doubles: a 64-bit integer would overflow at a few billion rows.
    concordant_pairs = F.sum(
        col("negatives") * (col("running_positives") - col("positives") / 2)
    )
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    return cumulative_df.groupBy(*group_cols).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        try_divide(concordant_pairs, n_positive.cast("double") * n_negative).alias(
            "auc"
        ),
    )


def roc_area(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC ``auc``: the probability that a positive outscores a negative, with ties counting half."""
    return RankedScores(scored_df, group_cols, store=False).roc_area()


def _compute_binned_cumulative_counts(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute counts like :func:`_with_cumulative_counts`, but over fewer than 1,000 bins and without sorting rows.

    Bin edges are per-label score quantiles, so the minority class gets the same resolution as the majority
    class. A score equal to an edge gets its own bin, so heavily tied scores are not mixed with adjacent ones.
    Each bin's ``score`` is the minimum score in that bin.
    """
    scored_df = filter_labelled(scored_df).select(*group_cols, "label", "score")
    n_intervals = _QUANTILES_PER_LABEL - 1
    probabilities_sql = ", ".join(f"{i} / {n_intervals}" for i in range(1, n_intervals))
    inner_quantiles = percentile_approx(
        "score", expr(f"array({probabilities_sql})"), _QUANTILE_ACCURACY
    )
    bin_edges = (
        scored_df.groupBy(*group_cols, "label")
        .agg(
            concat(inner_quantiles, array(F.min("score"), F.max("score"))).alias(
                "edges"
            )
        )
        .groupBy(*group_cols)
        .agg(sort_array(array_distinct(flatten(collect_list("edges")))).alias("edges"))
    )

    score, bin_index = col("score"), col("at")
    binned_df = with_bin_index(
        join_lookup(scored_df, bin_edges, group_cols),
        "edges",
        score,
        2 * _QUANTILES_PER_LABEL,
    )
    bins = binned_df.groupBy(*group_cols, "at", score == get("edges", bin_index)).agg(
        F.min(score).alias("score"), *_label_counts()
    )

    group_window = Window.partitionBy(*group_cols)
    sums = {}
    for name in ("positives", "negatives"):
        sums[f"running_{name}"] = F.sum(name).over(group_window.orderBy(desc("score")))
        sums[f"total_{name}"] = F.sum(name).over(group_window)
    return bins.withColumns(sums)


def estimate_roc_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC to within 0.0022 from score bins. Only the bins are shuffled."""
    return _compute_auc(
        _compute_binned_cumulative_counts(scored_df, group_cols), group_cols
    ).withColumnRenamed("auc", "auc_estimate")


def downsample_roc_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return fewer than 1,000 exact ROC points. Every omitted point is within 0.005 of a returned one."""
    rates = _cumulative_rate("negatives").alias("fpr"), _cumulative_rate(
        "positives"
    ).alias("tpr")
    cumulative_df = _compute_binned_cumulative_counts(scored_df, group_cols).filter(
        _has_both_labels()
    )
    return cumulative_df.select(*group_cols, col("score").alias("threshold"), *rates)


def find_best_threshold(train_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the ``threshold`` that maximizes class 1 F1 (``training_f1``), breaking ties by highest threshold.

    Rows scoring strictly above a threshold are predicted positive. Candidates are all distinct scores and 0.5.
    """
    counts_df = _count_labels_by_score(train_df, group_cols)
    default_candidates = (
        counts_df.select(*group_cols)
        .distinct()
        .withColumn("score", lit(DEFAULT_THRESHOLD))
    )
    candidates = (
        counts_df.unionByName(default_candidates, allowMissingColumns=True)
        .groupBy(*group_cols, "score")
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("positives", "negatives")
            ]
        )
    )
    tp = col("running_positives") - col("positives")
    fp = col("running_negatives") - col("negatives")
    f1 = safe_divide(2 * tp, tp + fp + col("total_positives"))
    best = F.max(struct(f1.alias("training_f1"), col("score").alias("threshold")))
    return (
        _with_cumulative_counts(candidates, group_cols)
        .groupBy(*group_cols)
        .agg(best.alias("best"))
        .select(*group_cols, "best.threshold", "best.training_f1")
    )


def f1_at_threshold(threshold: Column | float) -> Column:
    """Return an aggregate for class 1 F1 over labelled rows, predicting positive for scores above ``threshold``."""
    is_predicted = col("score") > threshold
    is_positive = col("label") == 1
    return safe_divide(
        2 * count_if(is_predicted & is_positive),
        count_if(is_predicted) + count_if(is_positive),
    )


def compare_thresholds(
    thresholds: DataFrame, test_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the F1 on ``test_df`` at each group's ``threshold`` and at 0.5; null for groups with no test rows."""
    test_metrics = (
        join_lookup(
            filter_labelled(test_df).select(*group_cols, "label", "score"),
            thresholds,
            group_cols,
        )
        .groupBy(*group_cols)
        .agg(
            f1_at_threshold(col("threshold")).alias("test_f1"),
            f1_at_threshold(DEFAULT_THRESHOLD).alias("test_f1_default"),
        )
    )
    return thresholds.join(test_metrics, list(group_cols), "left")


def compute_score_histogram(
    scored_df: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Count scores in equal-width bins between each group's minimum and maximum. Labels are not required.

    If all scores are equal, the bins span a range of width 1 centred on that score.
    """
    min_score = F.min("score")
    max_score = F.max("score")
    padding = when(min_score == max_score, 0.5).otherwise(0.0)
    score_ranges = scored_df.groupBy(*group_cols).agg(
        (min_score - padding).alias("low"),
        (max_score + padding).alias("high"),
        (min_score == max_score).alias("is_constant"),
    )
    low = col("low")
    span = col("high") - col("low")
    bin_no = col("bin_no")
    score_bin = least(floor((col("score") - low) / span * n_bins), lit(n_bins - 1))
    return (
        join_lookup(scored_df.select(*group_cols, "score"), score_ranges, group_cols)
        .withColumn(
            "bin_no", when(col("is_constant"), n_bins // 2).otherwise(score_bin)
        )
        .groupBy(*group_cols, "low", "high")
        .agg(array(*[count_if(bin_no == i) for i in range(n_bins)]).alias("counts"))
        .select(
            *group_cols, "low", "high", posexplode("counts").alias("bin_no", "n_rows")
        )
        .select(
            *group_cols,
            "bin_no",
            (low + span * bin_no / n_bins).alias("bin_low"),
            (low + span * (bin_no + 1) / n_bins).alias("bin_high"),
            "n_rows",
        )
    )
