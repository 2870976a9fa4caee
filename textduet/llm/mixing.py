"""Resample a corpus to target mixture weights using probabilistic domain membership.

A naive Bayes classifier, trained on a labelled table, gives every document a posterior over domains.
A document's tokens are split across domains by that posterior and attributed in full to its source.
Projected gradient descent fits one non-negative sampling rate per document, so that the expected token
counts of all domains and sources meet their targets in the least-squares sense.

Only built-in DataFrame operations are used; no Python runs on the executors. Text is tokenized on
ASCII whitespace.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    from_json,
    greatest,
    ifnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from textduet.cluster import ScratchSpace, checkpoint
from textduet.functions.numeric import hash_to_uniform
from textduet.llm.documents import text_or_empty, join_document_results
from textduet.operators.joins import join_lookup

N_SLOTS = 2**16
MAX_DOMAINS = 64
MAX_STEPS = 60
TOLERANCE = 1e-3
UNKNOWN = "unknown"

_STEPS_PER_CHECKPOINT = 10
_LEAST_PROGRESS = 0.01


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes model. ``weights`` holds per-domain log-likelihoods for each hash bucket (``slot``)."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame
    n_slots: int


@dataclass(frozen=True)
class TokenMix:
    """Token counts by domain and by source. When used as a target, unlisted groups are unconstrained.

    The number of sources is unbounded, so ``sources`` may be a DataFrame of ``source`` and ``tokens``.
    """

    domains: Mapping[str, float]
    sources: Mapping[str, float] | DataFrame


@dataclass(frozen=True)
class DomainMemberships:
    """Per-document domain probabilities.

    ``rows`` has the columns ``doc_id``, ``source``, ``n_tokens`` and ``posterior`` (ordered like ``domains``).
    """

    rows: DataFrame
    domains: list[str]

    def available(self) -> TokenMix:
        """Return the available token counts per domain (as a mapping) and per source (as a DataFrame)."""
        totals_df = checkpoint(
            _totals(self.rows, ["source"], lit(1.0), len(self.domains))
        )
        domain_totals = totals_df.agg(_sum_by_domain(len(self.domains))).first()[0]
        return TokenMix(
            dict(zip(self.domains, domain_totals)), totals_df.select("source", "tokens")
        )


def fit_domain_classifier(
    labelled_df: DataFrame, n_slots: int = N_SLOTS
) -> DomainClassifier:
    """Train on the ``text`` of all rows with a non-null ``domain``. If there are none, the only domain is 'unknown'."""
    labelled_df = labelled_df.select("text", "domain").filter(col("domain").isNotNull())
    doc_counts = dict(
        labelled_df.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect()
    ) or {UNKNOWN: 1}
    if len(doc_counts) > MAX_DOMAINS:
        raise ValueError(f"There are more than {MAX_DOMAINS} domains.")
    domains = sorted(doc_counts)
    domain_counts = array(*[count_if(col("domain") == domain) for domain in domains])
    tokens_df = _explode_hashed_tokens(labelled_df, ["domain"], n_slots).filter(
        col("slot").isNotNull()
    )
    counts_df = checkpoint(tokens_df.groupBy("slot").agg(domain_counts.alias("counts")))
    totals = [
        total or 0
        for total in counts_df.agg(
            *[F.sum(col("counts")[i]) for i in range(len(domains))]
        ).first()
    ]

    # Smooth towards the pooled token distribution so that rare words do not bias predictions to small domains.
    pooled_prob = sum(col("counts")[i] for i in range(len(domains))) / max(
        sum(totals), 1
    )
    smoothing = math.sqrt(sum(totals)) + 1
    weights = [
        log((col("counts")[i] + smoothing * pooled_prob) / (total + smoothing)).alias(
            f"weight{i}"
        )
        for i, total in enumerate(totals)
    ]
    return DomainClassifier(
        domains,
        [math.log(doc_counts[domain]) for domain in domains],
        counts_df.select("slot", *weights),
        n_slots,
    )


def predict_memberships(
    docs_df: DataFrame, classifier: DomainClassifier
) -> DomainMemberships:
    """Predict each document's domain posterior from its full text. Documents with no known tokens get the prior.

    Rows sharing a ``doc_id`` are treated as one document, attributed to the source that sorts first.
    Rows with a null ``doc_id`` are dropped. A null source defaults to 'unknown'.
    """
    n_domains = len(classifier.domains)
    valid_df = docs_df.filter(col("doc_id").isNotNull()).select(
        "doc_id", "text", ifnull("source", lit(UNKNOWN)).alias("source")
    )
    # The weights are small enough to broadcast: at most n_slots rows of MAX_DOMAINS values.
    evidence_df = (
        _explode_hashed_tokens(valid_df, ["doc_id", "source"], classifier.n_slots)
        .join(broadcast(classifier.weights), "slot", "left")
        .groupBy("doc_id", "source")
        .agg(
            count("slot").alias("n_tokens"),
            *[F.sum(f"weight{i}").alias(f"weight{i}") for i in range(n_domains)],
        )
        .groupBy("doc_id")
        .agg(
            F.min("source").alias("source"),
            F.sum("n_tokens").alias("n_tokens"),
            array(
                *[ifnull(F.sum(f"weight{i}"), lit(0.0)) for i in range(n_domains)]
            ).alias("evidence"),
        )
    )
    # Tokens are not independent, so divide the log-likelihood by sqrt(length) to avoid overconfident posteriors.
    logits = zip_with(
        "evidence",
        lit(classifier.log_priors),
        lambda loglik, prior: prior + loglik / sqrt(col("n_tokens") + 1),
    )
    rows = (
        evidence_df.withColumn("logits", logits)
        .withColumn(
            "odds", transform("logits", lambda logit: exp(logit - array_max("logits")))
        )
        .withColumn(
            "posterior",
            transform(
                "odds",
                lambda odds: odds / sum(col("odds")[i] for i in range(n_domains)),
            ),
        )
    )
    return DomainMemberships(
        checkpoint(rows.select("doc_id", "source", "n_tokens", "posterior")),
        classifier.domains,
    )


def fit_sampling_rates(
    memberships: DomainMemberships,
    target: TokenMix,
    max_rate: float = math.inf,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit a sampling ``rate`` between 0 and ``max_rate`` per document and draw its integer number of ``copies``.

    The loss is the sum of (expected - target)^2 / available over all listed domains and sources. Each
    step runs one aggregation over all documents. Fitting stops early when every error, relative to the
    available tokens, is within ``tolerance``, or when the loss plateaus because the targets are infeasible.
    Targets with no available tokens are ignored. Draws use a hash of ``doc_id``, so they are deterministic.
    """
    spark = memberships.rows.sparkSession
    n_domains = len(memberships.domains)
    available = memberships.available()
    targets_df = _to_source_df(spark, target.sources).toDF("source", "wanted")
    budget = max(
        sum(target.domains.values()), targets_df.agg(F.sum("wanted")).first()[0] or 0
    )
    targets_df = checkpoint(
        available.sources.toDF("source", "available").join(targets_df, "source")
    )
    rows = memberships.rows.withColumn(
        "rate", lit(min(max_rate, budget / (sum(available.domains.values()) or 1)))
    )
    # With each document's gradient normalized by its token count, the domain and source terms each have curvature <= 1.
    step_size = 2 / 3 if target.domains and not targets_df.isEmpty() else 1.0
    source_excess = try_divide(col("tokens") - col("wanted"), col("available"))
    agg_exprs = [
        _sum_by_domain(n_domains),
        F.sum(col("available") * source_excess**2),
        F.max(F.abs(source_excess)),
    ]

    # Each step since the last checkpoint of ``rows`` adds one rate update and one column to ``sources``.
    sources = targets_df
    updates = []
    prev_loss = math.inf
    with ScratchSpace(spark) as scratch:
        rates_df = _apply_rate_updates(rows, sources, updates)
        for step in range(1, max_steps + 1):
            totals_df = checkpoint(
                _totals(rates_df, sources.columns, col("rate"), n_domains)
            )
            expected, source_loss, max_source_error = totals_df.agg(*agg_exprs).first()
            domain_excess = _compute_relative_excess(
                dict(zip(memberships.domains, expected)),
                target.domains,
                available.domains,
            )
            loss = _compute_loss(domain_excess, available.domains) + (
                source_loss or 0.0
            )
            max_error = max(
                map(abs, [max_source_error or 0.0, *domain_excess.values()])
            )
            if max_error <= tolerance or loss > (1 - _LEAST_PROGRESS) * prev_loss:
                break
            sources = totals_df.select(
                *sources.columns, source_excess.alias(f"excess{step}")
            )
            gradient = ifnull(f"excess{step}", lit(0.0)) + sum(
                col("posterior")[i] * domain_excess.get(domain, 0.0)
                for i, domain in enumerate(memberships.domains)
            )
            updates.append(
                least(
                    greatest(col("rate") - step_size * gradient, lit(0.0)),
                    lit(float(max_rate)),
                )
            )
            rates_df, prev_loss = _apply_rate_updates(rows, sources, updates), loss
            if step % _STEPS_PER_CHECKPOINT == 0:
                rows, sources, updates = (
                    scratch.table(rates_df.select(*rows.columns), "rates"),
                    targets_df,
                    [],
                )
                rates_df = _apply_rate_updates(rows, sources, updates)
        rows = checkpoint(rates_df.select(*rows.columns))
    if max_error > tolerance:
        logging.getLogger(__name__).info(
            "A target is missed by %.1f%% of the tokens available to it.",
            100 * max_error,
        )
    return rows.withColumn(
        "copies", floor(col("rate") + hash_to_uniform(col("doc_id"), "mix")).cast("int")
    )


def resample(docs_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Repeat each row by the number of ``copies`` for its ``doc_id``, preserving all columns."""
    sampled_df = join_document_results(
        docs_df, rates_df.filter("copies > 0").select("doc_id", "copies")
    )
    return sampled_df.select("doc", explode(sequence(lit(1), "copies"))).select("doc.*")


def allocate_budget(
    budget: float, weights: Mapping[str, float], limits: Mapping[str, float]
) -> dict[str, float]:
    """Allocate ``budget`` in proportion to ``weights``, capping each group at its limit and redistributing the rest."""
    shares = dict.fromkeys(weights, 0.0)
    remaining_weight = sum(weights.values())
    for name in sorted(
        filter(weights.get, weights), key=lambda name: limits[name] / weights[name]
    ):
        shares[name] = min(limits[name], budget * weights[name] / remaining_weight)
        budget = budget - shares[name]
        remaining_weight = remaining_weight - weights[name]
    return shares


def allocate_budget_df(
    budget: float, groups_df: DataFrame, weight: Column, limit: Column
) -> DataFrame:
    """Add a ``share`` column to a DataFrame with one row per group, allocated as in :func:`allocate_budget`."""
    # Water-filling: each group gets min(limit, level * weight). Raise the level until no more groups are capped.
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = limit <= level * weight
        agg_exprs = [
            count_if(is_capped),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ]
        n_capped, capped_total, remaining_weight = groups_df.agg(*agg_exprs).first()
        if n_capped <= prev_n_capped or not remaining_weight:
            return groups_df.withColumn("share", least(limit, level * weight))
        level = (budget - (capped_total or 0)) / remaining_weight
        prev_n_capped = n_capped


def _explode_hashed_tokens(
    docs_df: DataFrame, key_cols: Sequence[str], n_slots: int
) -> DataFrame:
    """Explode text into one row per token with its hash bucket (``slot``). Empty tokens get a null slot."""
    df = docs_df.select(
        *key_cols, explode(split(text_or_empty(), r"\s+")).alias("token")
    )
    return df.select(
        *key_cols,
        when(col("token") != "", pmod(F.hash("token"), lit(n_slots))).alias("slot"),
    )


def _compute_relative_excess(
    expected: Mapping[str, float],
    target: Mapping[str, float],
    available: Mapping[str, float],
) -> dict[str, float]:
    return {
        name: (expected[name] - tokens) / available[name]
        for name, tokens in target.items()
        if available.get(name)
    }


def _compute_loss(excess: Mapping[str, float], available: Mapping[str, float]) -> float:
    return sum(
        available[name] * relative_error**2 for name, relative_error in excess.items()
    )


def _to_source_df(
    spark: SparkSession, sources: Mapping[str, float] | DataFrame
) -> DataFrame:
    if isinstance(sources, DataFrame):
        return sources.select("source", "tokens")
    tokens_by_source = from_json(lit(json.dumps(dict(sources))), "map<string, double>")
    return spark.range(1, numPartitions=1).select(
        explode(tokens_by_source).alias("source", "tokens")
    )


def _totals(
    rows: DataFrame, key_cols: Sequence[str], rate: Column, n_domains: int
) -> DataFrame:
    """Sum each group's expected token count at sampling ``rate``, overall (``tokens``) and ``by_domain``."""
    expected_tokens = col("n_tokens") * rate
    by_domain = array(
        *[F.sum(expected_tokens * col("posterior")[i]) for i in range(n_domains)]
    )
    return rows.groupBy(*key_cols).agg(
        F.sum(expected_tokens).alias("tokens"), by_domain.alias("by_domain")
    )


def _sum_by_domain(n_domains: int) -> Column:
    return array(
        *[ifnull(F.sum(col("by_domain")[i]), lit(0.0)) for i in range(n_domains)]
    )


def _apply_rate_updates(
    rows: DataFrame, sources: DataFrame, updates: Sequence[Column]
) -> DataFrame:
    rows = join_lookup(rows, sources, ["source"], "left")
    for rate in updates:
        rows = rows.withColumn("rate", rate)
    return rows
