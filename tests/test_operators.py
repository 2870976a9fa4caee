"""Test joins, running totals, vocabularies, components and sampling against brute force, including on skewed data."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate
from unittest.mock import patch

import pytest
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    create_dataframe,
    get_physical_plan,
    run_sql,
    collect_tuples,
)
from textduet.operators import components, vocabulary
from textduet.operators.components import find_connected_components
from textduet.operators.joins import join_lookup
from textduet.operators.lemmas import lemmatize
from textduet.operators.ordering import with_running_totals
from textduet.operators.pairs import unpivot_sides, prepare_entail
from textduet.queries import evaluation, ingestion, preparation, sql, terms
from textduet.sources.tables import read_table


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        row[0] for row in collect_tuples(df.select(spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows are duplicates with key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(20_000, numPartitions=32).select(key.alias("key"))


def test_small_lookup_is_broadcast(spark, skewed):
    plan = get_physical_plan(join_lookup(skewed, spark.range(9).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_lookup_join_splits_hot_key_across_partitions(spark, skewed, how):
    lookup_df = spark.range(500).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_rows(joined_df, collect_tuples(skewed.join(lookup_df, "key", how)))
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.usefixtures("as_on_a_cluster")
def test_left_join_preserves_null_keys_without_skew(spark, skewed):
    df = skewed.select(nullif("key", lit(0)).alias("key"))
    joined_df = join_lookup(
        df, spark.range(500).selectExpr("id AS key", "id AS value"), ["key"], "left"
    )
    assert joined_df.filter("key IS NULL").count() == 10_000
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_totals_split_skewed_group_across_partitions(spark):
    rng = random.Random(4)
    group_sizes = {"hot": 3000, "small": 40, "single": 1}
    amounts = {
        group: [rng.randrange(9) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    expected = [
        (group, -i, amount, i + 1, running_total, sum(group_amounts))
        for group, group_amounts in amounts.items()
        for i, (amount, running_total) in enumerate(
            zip(group_amounts, accumulate(group_amounts))
        )
    ]
    df = create_dataframe(
        spark,
        rng.sample([row[:3] for row in expected], len(expected)),
        "name string, key int, n int",
    )
    totals_df = with_running_totals(df, ["name"], [desc("key")], ["n"])
    assert_rows(totals_df, expected)
    assert max_partition_fraction(totals_df) < 0.2


@pytest.mark.parametrize("max_terms", [7, 1500, 10_000])
@pytest.mark.usefixtures("as_on_a_cluster")
def test_top_terms_break_ties_by_code_point(spark, max_terms):
    counts = {f"{letter}{n}": n % 5 for letter in "aZé😀￮" for n in range(400)}
    rows = [(side, *entry) for side in (1, 2) for entry in counts.items()]
    term_stats_df = create_dataframe(
        spark, rows, "side int, term string, n_occurrences bigint"
    )
    ranked = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:max_terms]
    expected = [
        (side, *entry, rank) for side in (1, 2) for rank, entry in enumerate(ranked)
    ]
    assert_rows(
        vocabulary.select_top_terms(term_stats_df, ["side"], max_terms), expected
    )


def test_lemmatize_with_large_lexicon_join_matches_sql(spark, odd_dir):
    texts_df = unpivot_sides(
        prepare_entail(read_table(spark, odd_dir, "entail_train")),
        ["pair_index"],
        tokens="tokens",
    )
    lexicon_df = read_table(spark, odd_dir, "lemma_lexicon")
    lemmatized_df = lemmatize(
        texts_df, ["pair_index", "side"], lexicon_df, small_lexicon_bytes=0
    )
    assert_matches_sql(lemmatized_df, preparation.LEMMATIZE_TOKENS_SQL, odd_dir)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_vocabulary_size_estimates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = run_sql(
        f"SELECT words1, words2, bigrams1, bigrams2 FROM {sql.questions()}", data_dir
    ).to_pydict()
    estimates = collect_tuples(terms.vocabulary_size_estimate(spark, data_dir))
    assert len(estimates) == 4
    for side, kind, n_occurrences, estimate in estimates:
        counts = Counter(
            term for doc_terms in pairs[f"{kind}s{side}"] for term in doc_terms
        )
        assert n_occurrences == counts.total()
        assert estimate == pytest.approx(len(counts), rel=0.03)


def test_vocabulary_size_estimate_is_independent_of_duplicates_and_partitioning(spark):
    docs_df = spark.range(200_000, numPartitions=1).select(
        array(col("id").cast("string")).alias("terms")
    )
    original, duplicated = (
        vocabulary.estimate_vocabulary_size(df, []).first()
        for df in (docs_df, docs_df.union(docs_df))
    )
    assert (
        original.distinct_estimate
        == duplicated.distinct_estimate
        == pytest.approx(200_000, rel=0.03)
    )


def reference_connected_components(nodes, edges):
    neighbours = {node: set() for node in nodes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    while neighbours:
        component, frontier = set(), {min(neighbours)}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        component_id = min(component)
        yield from ((node, component_id, len(component)) for node in component)


@pytest.mark.parametrize("links_per_chunk", [1, 1000])
@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_of_chain_star_and_random_graphs(spark, links_per_chunk):
    rng = random.Random(5)
    nodes = rng.sample([*range(-200, 200), -(2**63), 2**63 - 1], 402)
    chain = nodes[:120]
    star = nodes[120:250]
    rest = nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *(rng.choices(rest, k=2) for _ in range(90)),
    ]
    components_df = find_connected_components(
        create_dataframe(spark, zip(nodes + nodes[:9]), "node bigint"),
        create_dataframe(spark, edges + edges[:30], "a bigint, b bigint"),
        links_per_chunk,
    )
    assert_rows(components_df, reference_connected_components(nodes, edges))


def test_plan_size_estimates_do_not_compound_across_iterations(spark):
    def record_size_estimate(edges_df, step):
        estimates.append(
            edges_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        return merge_step(edges_df, step)

    estimates = []
    merge_step = components._merge_neighbours
    with patch.object(components, "_merge_neighbours", record_size_estimate):
        find_connected_components(
            spark.range(21).toDF("node"),
            spark.range(20).selectExpr("id AS a", "id + 1 AS b"),
            1,
        )
    assert len(estimates) > 2 and max(estimates) < 2**20


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_training_samples_are_unbiased_and_deduplicated(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sample = collect_tuples(ingestion.sample_training_pairs(spark, data_dir))
    for table, fraction in [("inference_train", 0.25), ("question_train", 0.3)]:
        rows = set(
            collect_tuples(read_table(spark, data_dir, table).drop("qid1", "qid2"))
        )
        sampled_rows = [row[1:] for row in sample if row[0] == table]
        assert (
            sampled_rows
            and len(sampled_rows) == len(set(sampled_rows))
            and set(sampled_rows) <= rows
        )
        sampled_counts = Counter(row[-1] for row in sampled_rows)
        for label, n in Counter(row[-1] for row in rows).items():
            assert (
                abs(sampled_counts[label] - n * fraction)
                <= 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
            )


def test_capped_score_sample_keeps_all_rows_of_small_groups(spark, odd_dir):
    expected_sql = f"""
        SELECT *, count(*) OVER (PARTITION BY model_name, dataset) AS group_rows
        FROM (SELECT DISTINCT score_id, model_name, dataset, label, score FROM {sql.LABELLED_SCORES})"""
    assert_matches_sql(
        evaluation.capped_score_sample(spark, odd_dir), expected_sql, odd_dir
    )
