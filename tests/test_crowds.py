"""Tests for tiled edge aggregation over dense clusters of similar sets, checked against brute-force comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.support import sort_rows, collect_plan_metrics, collect_rows
from vitrine.operators import coded_sets, crowds, set_similarity
from vitrine.operators.frames import literal_rows
from vitrine.storage.scratch import materialize

THRESHOLD = Fraction(3, 5)


def materialize_sets(spark, sets: list[set[int]]) -> DataFrame:
    rows = [
        (set_id, sorted(items), set_id % 3 + 1, f"{-set_id % 1000:03}")
        for set_id, items in enumerate(sets)
    ]
    return materialize(
        literal_rows(
            spark, rows, "set_id long, items array<long>, copies long, name string"
        )
    )


def find_connected_components(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    components: dict[int, frozenset[int]] = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize(
    ("sets_per_task", "sets_per_block"), [(3, 25), (12, 1_000), (1_000, 1_000)]
)
def test_totals_components_and_nearest_sets_match_brute_force(
    spark, monkeypatch, sets_per_task, sets_per_block
):
    monkeypatch.setattr(set_similarity, "SETS_PER_TASK", sets_per_task)
    monkeypatch.setattr(crowds, "SETS_PER_BLOCK", sets_per_block)
    rng = random.Random(3)
    bases = [rng.sample(range(100), size) for size in (4, 6, 9, 9, 20, 70)]
    sets = [
        {*rng.sample(base, len(base) - rng.randrange(3)), *rng.sample(range(30), 2)}
        for base in bases * 50
    ]
    similarities = {
        i: {
            j: len(a & b) / len(a | b)
            for j, b in enumerate(sets)
            if i != j and len(a & b) >= THRESHOLD * len(a | b)
        }
        for i, a in enumerate(sets)
    }
    sets_df = materialize_sets(spark, sets)

    edges = set_similarity.build_connectivity_edges(
        sets_df, THRESHOLD, "copies"
    ).collect()
    totals = Counter()
    for a, _, weight in edges:
        totals[a] += weight
    assert totals == Counter(
        {i: sum(j % 3 + 1 for j in neighbors) for i, neighbors in similarities.items()}
    )
    assert find_connected_components(
        [edge[:2] for edge in edges]
    ) == find_connected_components(
        [(i, j) for i in similarities for j in similarities[i]]
    )

    nearest_edges = set_similarity.find_nearest_sets(
        sets_df, THRESHOLD, 3, "name"
    ).collect()
    actual_pairs = {edge[:2] for edge in nearest_edges}
    assert len(actual_pairs) == len(nearest_edges) and all(
        similarities[a][b] == similarity for a, b, similarity in nearest_edges
    )
    for i, neighbors in similarities.items():
        expected_nearest = sorted(
            (-similarity, -j % 1000, j) for j, similarity in neighbors.items()
        )[:3]
        assert {(i, j) for *_, j in expected_nearest} <= actual_pairs


def test_dense_cluster_output_is_linear_in_set_count(spark):
    sets_df = materialize_sets(spark, [{*range(-20, 0), i, i + 1} for i in range(900)])
    edges = set_similarity.build_connectivity_edges(
        sets_df, THRESHOLD, "copies"
    ).collect()
    assert len(edges) == 900 and sum(edge.linked for edge in edges) == 899 * 1_800
    assert (
        set_similarity.find_nearest_sets(sets_df, THRESHOLD, 5, "name").count()
        == 5 * 900
    )


def test_false_positive_candidate_pairs_are_not_shuffled(spark, monkeypatch):
    rng, captured_dfs = random.Random(4), []
    sets_df = materialize_sets(
        spark, [set(rng.sample(range(80), 20)) for _ in range(1_500)]
    )
    monkeypatch.setattr(
        set_similarity,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    captured_dfs.append(set_similarity.find_nearest_sets(sets_df, THRESHOLD, 5, "name"))
    assert (
        sum(
            sum(collect_plan_metrics(df, "shuffleRecordsWritten"))
            for df in captured_dfs
        )
        < 20 * 1_500
    )


def test_splitting_buckets_into_tiles_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(set_similarity, "SETS_PER_BUCKET", 500)
    monkeypatch.setattr(set_similarity, "CODES_PER_BLOCK", 2_000)
    rng = random.Random(5)
    bases = [rng.sample(range(300), size) for size in (3, 6, 20, 62, 70, 130)]
    sets = [
        set(rng.sample(base, rng.randint(len(base) * 2 // 3, len(base))))
        for base in bases * 30
    ]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= THRESHOLD * len(a | b)
    ]
    pairs = set_similarity.find_similar_pairs(materialize_sets(spark, sets), THRESHOLD)
    actual = pairs.selectExpr(
        "least(a.set_id, b.set_id)",
        "greatest(a.set_id, b.set_id)",
        "shared",
        "similarity",
    )
    assert collect_rows(actual) == sort_rows(expected)


def test_packed_sets_round_trip_codes_of_any_bit_width():
    sets = [[300], [0, 127, 255, 2**33, 2**63 - 1], [5, 2**14 + 5]]
    codes = coded_sets.unpack(coded_sets.pack(pa.array(sets)), np.array([1, 5, 2]))
    assert codes.tolist() == [code for items in sets for code in items]
