"""Test each generic operator against a brute-force reference, on both its small- and large-input code paths."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    edit_distance,
    get_final_plan,
    sort_rows,
    collect_plan_metrics,
    collect_rows,
)
from vitrine.operators import (
    frames,
    quantiles,
    ranking,
    sequences,
    set_similarity,
    vocabulary,
)
from vitrine.operators.components import connected_components
from vitrine.operators.edit_distance import edit_distance_join
from vitrine.operators.frames import literal_rows
from vitrine.operators.itemsets import find_frequent_itemsets
from vitrine.operators.joins import equi_join, fits_broadcast, lookup_join, salted_join
from vitrine.operators.patterns import with_patterns
from vitrine.storage.scratch import materialize

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def rng() -> random.Random:
    return random.Random(3)


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame in which exact duplicates of one hot key make up half of the rows."""
    return spark.range(4_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 50, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, skewed, how, nulls_match):
    lookup_df = literal_rows(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key long, value string",
    )
    salted_df = salted_join(
        skewed, lookup_df, ["key"], how, nulls_match, rows_per_task=50
    )
    assert collect_rows(salted_df) == collect_rows(
        equi_join(skewed, lookup_df, ["key"], how, nulls_match)
    )


def test_salted_join_handles_too_many_hot_keys_to_broadcast(spark, skewed, monkeypatch):
    monkeypatch.setattr("vitrine.operators.joins.MOST_BROADCAST_KEYS", 2)
    lookup_df = spark.range(50).toDF("key")
    assert collect_rows(
        salted_join(skewed, lookup_df, ["key"], rows_per_task=10)
    ) == collect_rows(skewed.join(lookup_df, "key"))


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, skewed, configure
):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    joined_df = salted_join(
        skewed, spark.range(50).toDF("key"), ["key"], rows_per_task=100
    )
    partitions = {
        partition
        for key, partition in joined_df.withColumn(
            "task", F.spark_partition_id()
        ).collect()
        if key == 0
    }
    assert len(partitions) >= 4


def test_salted_join_splits_hot_key_from_single_partition(spark, configure):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    clustered_df = spark.range(10_000, numPartitions=1).selectExpr(
        "id DIV 10000 AS key"
    )
    joined_df = salted_join(
        clustered_df, spark.range(5).toDF("key"), ["key"], rows_per_task=500
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) <= 3_500


def test_salted_join_partitioning_is_independent_of_row_order(spark, configure):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})

    def get_partition_assignments(value_expr: str) -> list[tuple]:
        df = spark.range(1_000, numPartitions=1).selectExpr(
            "id DIV 1000 AS key", f"{value_expr} AS value"
        )
        joined_df = salted_join(
            df, spark.range(5).toDF("key"), ["key"], rows_per_task=100
        )
        return collect_rows(joined_df.withColumn("task", F.spark_partition_id()))

    assert get_partition_assignments("id") == get_partition_assignments("999 - id")


def test_lookup_join_broadcasts_only_within_threshold(spark, skewed, configure):
    lookup_df = spark.range(1_000).selectExpr("id AS key", "md5(string(id)) AS value")
    assert "SortMergeJoin" not in get_final_plan(
        lookup_join(skewed, lookup_df, ["key"])
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "SortMergeJoin" in get_final_plan(lookup_join(skewed, lookup_df, ["key"]))


def test_broadcast_decision_uses_uncompressed_size(spark):
    lookup_df = materialize(
        spark.range(120_000).selectExpr("id AS key", "repeat('aqua,', 200) AS value")
    )
    assert (
        frames.estimate_plan_bytes(lookup_df) < 1 << 20
        and frames.measure_decoded_bytes(lookup_df) == 120_000 * 1_016
    )
    assert "SortMergeJoin" in get_final_plan(
        lookup_join(spark.range(5).toDF("key"), lookup_df, ["key"])
    )
    assert fits_broadcast(lookup_df.withColumn("value", F.left("value", F.lit(4))))


def test_repartitions_only_small_inputs_with_few_files(spark, monkeypatch):
    df = materialize(
        spark.range(40_000, numPartitions=1).selectExpr("md5(string(id)) AS text")
    )
    assert "RoundRobin" in get_final_plan(frames.repartition_small_input(df))
    monkeypatch.setattr(frames, "SPREAD_BELOW_BYTES", 1_000)
    assert frames.repartition_small_input(df) is df


@pytest.mark.parametrize("most_compiled", [0, 1_000], ids=["joined", "compiled"])
def test_with_patterns_matches_regex_search(spark, rng, most_compiled):
    def make_word(max_length: int, alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    letters = "aaabb .\\(\né\U0001f9f4"
    patterns = {make_word(7, letters + "%_") for _ in range(90)} | {
        "",
        "%",
        "a",
        "ab",
        "aba",
        "abab ab",
        "___",
    }
    texts = [make_word(12, letters) for _ in range(300)] + ["abab ab", None]
    regexes = {
        pattern: re.escape(pattern).replace("%", ".*").replace("_", ".")
        for pattern in patterns
    }
    expected = [
        (
            text,
            sorted(
                p
                for p in patterns
                if text is not None and re.search(regexes[p], text, re.DOTALL)
            ),
        )
        for text in texts
    ]
    patterns_df = literal_rows(spark, zip([*patterns, "a", None]), "pattern string")
    result_df = with_patterns(
        literal_rows(spark, zip(texts), "text string"),
        F.col("text"),
        patterns_df,
        most_compiled,
    )
    assert collect_rows(
        result_df.select("text", F.sort_array("patterns"))
    ) == sort_rows(expected)
    assert ("Join" in get_final_plan(result_df)) == (most_compiled == 0)


def test_bucketed_windows_match_native_windows(spark, rng):
    records = [
        (rng.choice(["a", "a", "b", None]), step, rng.randint(-5, 9))
        for step in rng.sample(range(900), 300)
    ]
    df = literal_rows(spark, records, "key string, step int, value int")
    args = (df, ["key"], F.floor(F.col("step") / 20), ["step"])
    window = Window.partitionBy("key").orderBy("step")
    value = F.col("value")
    sparse = F.when(value > 6, value)
    for input_df in (df, df.union(df)):
        expected_df = input_df.select(
            "*",
            F.sum(sparse).over(window),
            F.sum(sparse).over(Window.partitionBy("key")),
        )
        assert collect_rows(
            sequences.with_running_sum(input_df, *args[1:], sparse)
        ) == collect_rows(expected_df)
    expected_df = df.select("*", F.collect_list(value).over(window.rowsBetween(-4, -1)))
    assert collect_rows(sequences.with_preceding(*args, value, 4)) == collect_rows(
        expected_df
    )


def test_ranks_and_quantiles(spark, rng):
    sizes = {"a": 201, None: 10, "b": 1}
    values = {
        key: [rng.choice([0, 7, rng.randint(-900, 9_000)]) for _ in range(n)]
        for key, n in sizes.items()
    }
    df = literal_rows(
        spark,
        [(key, x) for key, xs in values.items() for x in xs],
        "key string, x long",
    )
    ranked_df = ranking.with_rank(df, ["key"], F.col("x")).select(
        "key", "x", "place", "group_size"
    )
    expected_ranks = [
        (key, x, 1 + sum(y > x for y in xs), len(xs))
        for key, xs in values.items()
        for x in xs
    ]
    assert collect_rows(ranked_df) == sort_rows(expected_ranks)

    histogram_df = quantiles.build_histogram(df, ["key"], "x")
    assert_same_rows(
        collect_rows(
            quantiles.discrete_quantile(histogram_df, ["key"], Fraction(9, 10), "q")
        ),
        [
            (key, len(xs), int(np.quantile(xs, 0.9, method="inverted_cdf")))
            for key, xs in values.items()
        ],
    )
    probabilities = {"low": Fraction(0), "third": Fraction(1, 3), "high": Fraction(1)}
    assert_same_rows(
        collect_rows(
            quantiles.interpolated_quantiles(
                histogram_df, ["key"], probabilities
            ).select("key", *probabilities)
        ),
        [(key, *np.quantile(xs, [0, 1 / 3, 1]).tolist()) for key, xs in values.items()],
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top_df = ranking.top_n_per_group(
        skewed.withColumn("x", F.hash("key")), ["key"], ["x"], 3
    )
    assert re.search(r"WindowGroupLimit.*Partial", get_final_plan(top_df))


@pytest.mark.parametrize("edges_per_task", [60, 10_000], ids=["contracted", "single"])
def test_connected_components_of_chain_star_and_isolated_edges(spark, edges_per_task):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1_000, n) for n in range(1_001, 1_100)]
    edges = [*chain, *star, (-1, -2), (-2, -1), (-5, -5)]
    labels_df = connected_components(
        literal_rows(spark, edges, "a long, b long"), edges_per_task
    )
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(nodes for _, nodes in components_df.collect()) == [
        [-5],
        [-2, -1],
        [*range(201)],
        [*range(1_000, 1_100)],
    ]


@pytest.fixture
def sets(rng) -> list[frozenset]:
    """Chains of near-duplicate sets, from one item to several hundred, on both sides of each size class boundary."""
    generated = set()
    for size in (1, 2, 4, 5, 9, 20, 30, 60, 66, 120, 135, 250, 520):
        pool = [f"item {n}" for n in range(3 * size + 2)]
        items = set(rng.sample(pool, size))
        for _ in range(25):
            num_changes = rng.randint(1, 1 + size // 8)
            superset = items | set(rng.sample(pool, num_changes))
            subset = set(rng.sample(sorted(items), max(1, len(items) - num_changes)))
            items = superset if rng.random() < 0.6 else subset
            generated.add(frozenset(items))
    return sorted(generated, key=sorted)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(3, 5), Fraction(4, 5)], ids=str
)
@pytest.mark.parametrize("sets_per_task", [3, 1_000], ids=["split", "whole"])
def test_similar_pairs_match_brute_force_jaccard(
    spark, sets, monkeypatch, threshold, sets_per_task
):
    monkeypatch.setattr(set_similarity, "SETS_PER_TASK", sets_per_task)
    sets_df = materialize(
        literal_rows(
            spark, enumerate(map(sorted, sets)), "set_id long, items array<string>"
        )
    )
    pairs_df = set_similarity.find_similar_pairs(sets_df, threshold)
    result_df = pairs_df.selectExpr(
        "least(a.set_id, b.set_id)", "greatest(a.set_id, b.set_id)", "similarity"
    )
    all_pairs = combinations(enumerate(sets), 2)
    expected = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in all_pairs
        if len(a & b) >= threshold * len(a | b)
    ]
    assert collect_rows(result_df) == sort_rows(expected) and len(expected) > 100


def test_similar_pairs_count_full_overlap_of_large_sets(spark):
    sets_df = spark.range(2).selectExpr(
        "id AS set_id", "sequence(id * 10000, 99999 + id * 10000) AS items"
    )
    pairs_df = set_similarity.find_similar_pairs(materialize(sets_df), Fraction(4, 5))
    assert collect_rows(pairs_df.select("shared")) == [(90_000,)]


@pytest.mark.parametrize("most_edits", [1, 2])
def test_edit_distance_join(spark, rng, most_edits):
    def make_words() -> set[str]:
        return {
            "".join(rng.choices("abéè\U0001f9f4", k=rng.randint(0, 8)))
            for _ in range(250)
        }

    texts, names = make_words(), make_words()
    joined_df = edit_distance_join(
        literal_rows(spark, zip(texts), "text string"),
        literal_rows(spark, zip(names), "name string"),
        most_edits,
    )
    all_pairs = [
        (text, name, edit_distance(text, name)) for text in texts for name in names
    ]
    assert collect_rows(joined_df) == sort_rows(
        pair for pair in all_pairs if pair[2] <= most_edits
    )


def test_frequent_itemsets(spark, rng):
    baskets = [sorted(rng.sample("abcdefghij", rng.randint(0, 7))) for _ in range(120)]
    counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(basket, size)
    )
    itemsets_df = find_frequent_itemsets(
        literal_rows(spark, enumerate(baskets), "set_id int, items array<string>"), 6, 4
    )
    assert collect_rows(itemsets_df.select("members.item", "count")) == sort_rows(
        ([*s], n) for s, n in counts.items() if n >= 6
    )


def test_large_vocabulary_shuffles_only_rare_item_occurrences(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    monkeypatch.setattr(vocabulary, "COMMONEST_ITEMS", 40)
    items_expr = "array_append(transform(sequence(1, 30), n -> string(n)), md5(string(id))) AS items"
    vocab_df, encoded_df = vocabulary.encode_by_rarity(
        materialize(spark.range(3_000).selectExpr("id AS set_id", items_expr))
    )
    assert sum(collect_plan_metrics(encoded_df, "shuffleRecordsWritten")) < 3_000 * 10
    code_counts_df = (
        encoded_df.select(F.explode("codes").alias("code")).groupBy("code").count()
    )
    assert collect_rows(code_counts_df) == collect_rows(
        vocab_df.select("code", "count")
    )
