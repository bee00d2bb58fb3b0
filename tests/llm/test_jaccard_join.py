import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    corpus,
    ascii_lower,
    generate_text,
    run_reference_query,
    words_of,
)
from tests.support import assert_same_rows, sort_rows, collect_rows
from vitrine.llm import queries, signature_tree
from vitrine.llm.jaccard_join import JaccardJoin
from vitrine.llm.shingles import SIZE_CLASSES, ShingleConfig


def build_shingles(text: str | None, n: int) -> set[tuple]:
    words = words_of(ascii_lower(text))
    return {
        tuple(words[i : i + n])
        for i in range(max(len(words) - n + 1, min(len(words), 1)))
    }


def brute_force_similar_pairs(
    texts: list[str], n: int, threshold: Fraction
) -> dict[tuple[int, int], Fraction]:
    sets = [build_shingles(text, n) for text in texts]
    pairs = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def generate_near_duplicates(count: int) -> list[str]:
    """Generate texts by slightly mutating earlier ones, producing chains and pairs on both sides of any threshold."""
    rng = random.Random(2)
    texts = [
        generate_text(seed, n_words).split()
        for seed, n_words in enumerate([1, 4, 11, 18, 33, 66, 130, 260])
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        pos = rng.choice([0, len(words), rng.randrange(len(words))])
        words[pos : pos + rng.randint(0, 1)] = [f"new{len(texts)}"]
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("n", "threshold"), [(3, Fraction(9, 10)), (5, Fraction(4, 5)), (1, Fraction(1, 3))]
)
def test_blocking_keys_and_signature_trees_find_all_similar_pairs(n, threshold):
    texts = generate_near_duplicates(300)
    config = ShingleConfig(n, threshold)
    expected = brute_force_similar_pairs(texts, n, threshold)
    sets = config.sets(pa.array(texts))
    keys, offsets = config.keys(*sets)
    keys = [set(doc_keys.tolist()) for doc_keys in np.split(keys, offsets[1:-1])]
    for a, b in expected:
        shared_key_counts = Counter(key % SIZE_CLASSES for key in keys[a] & keys[b])
        assert any(
            count > config.spare_keys(size_class)
            for size_class, count in shared_key_counts.items()
        )

    def find_pairs(right_mask: np.ndarray | None) -> list[tuple]:
        batches = signature_tree.find_similar_sets(*sets, threshold, right_mask)
        return sorted(
            tuple(sorted(pair))
            for a, b, _ in batches
            for pair in zip(a.tolist(), b.tolist())
        )

    assert threshold in expected.values() and find_pairs(None) == list(expected)
    assert find_pairs(np.arange(300) % 9 == 0) == [
        (a, b) for a, b in expected if (a % 9 == 0) != (b % 9 == 0)
    ]


def test_tree_traversal_prunes_most_cross_cluster_pairs(monkeypatch):
    texts = [
        f"{generate_text(cluster, 100)} {member}"
        for cluster in range(100)
        for member in range(4)
    ]
    candidate_counts = []
    original_prune = signature_tree._prune
    monkeypatch.setattr(
        signature_tree,
        "_prune",
        lambda *args: candidate_counts.append(len(args[2])) or original_prune(*args),
    )
    batches = signature_tree.find_similar_sets(
        *ShingleConfig(3, Fraction(9, 10)).sets(pa.array(texts)), Fraction(9, 10)
    )
    assert (
        sum(len(a) for a, _, _ in batches) == 600
        and sum(candidate_counts) < 400 * 399 / 2 / 10
    )


def test_pairs_and_classes_match_brute_force_when_groups_span_many_blocks(spark):
    texts = generate_near_duplicates(250)
    edges, component_ids = brute_force_similar_pairs(texts, 3, Fraction(9, 10)), list(
        range(250)
    )
    for a, b in edges:
        merged_ids = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            merged_ids[0] if label == merged_ids[1] else label
            for label in component_ids
        ]
    join = JaccardJoin(
        corpus(spark, enumerate(texts)), n_words=3, threshold=0.9, block_shingles=1_500
    )
    assert_same_rows(
        collect_rows(join.pairs()),
        [(*pair, float(similarity)) for pair, similarity in edges.items()],
    )
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    assert collect_rows(join.link_counts()) == [
        (doc_id, degrees[doc_id]) for doc_id in range(250)
    ]
    assert collect_rows(join.classes().select("doc_id", "component_id")) == list(
        enumerate(component_ids)
    )


def test_connects_large_near_duplicate_cluster_with_bounded_tiles_and_linear_work(
    spark, monkeypatch
):
    base_text = generate_text(3, 100)
    tile_sizes = []
    original_join_tiles = JaccardJoin._join_tiles

    def spy_join_tiles(join: JaccardJoin, tiles, *args):
        tile_sizes.extend(
            row[-1] for row in tiles.groupBy("group", "low", "high").count().collect()
        )
        return original_join_tiles(join, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_join_tiles", spy_join_tiles)
    docs = corpus(
        spark,
        [(doc_id, f"{base_text} {min(doc_id, 10_000)}") for doc_id in range(15_000)],
    )
    assert collect_rows(
        JaccardJoin(docs).classes().select("component_id", "component_size").distinct()
    ) == [(0, 15_000)]
    assert max(tile_sizes) < 400 and sum(tile_sizes) < 10 * 10_000


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, "two words"),
        (31, "A text without an ID"),
        (32, EDGE_CASE_ROWS[-1][1] + " more"),
    ]
    docs = corpus(spark, rows)
    join = JaccardJoin(docs)
    duplicate_to_component = {
        (30, "two words"): 5,
        (None, "a text without an id"): 31,
        EDGE_CASE_ROWS[-1]: 32,
    }
    expected = [
        (
            doc_id,
            len(build_shingles(text, 5)),
            duplicate_to_component.get((doc_id, text), doc_id),
        )
        for doc_id, text in rows
    ]
    assert collect_rows(join.classes().drop("component_size")) == sort_rows(expected)
    assert (30, 1, 5) in collect_rows(join.membership())
    deduped_df = join.one_per_class()
    assert deduped_df.columns == docs.columns and collect_rows(
        deduped_df.select("doc_id", "text")
    ) == sort_rows(set(rows) - set(duplicate_to_component))


def test_empty_table_produces_no_classes(spark):
    assert JaccardJoin(corpus(spark, [])).classes().isEmpty()


def test_classes_match_reference_sql(spark, medium_dir):
    expected = run_reference_query("near_duplicate_classes", medium_dir)
    assert collect_rows(
        queries.near_duplicate_classes(spark, medium_dir)
    ) == collect_rows(expected)
