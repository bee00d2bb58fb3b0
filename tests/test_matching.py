import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    edit_distance,
    get_ingredients_by_product,
    frame,
    parse_ingredients,
    sort_rows,
    collect_plan_metrics,
    collect_rows,
)
from vitrine.matching import formulas, queries, substitutes
from vitrine.operators import set_similarity
from vitrine.operators.frames import literal_rows
from vitrine.plans.inputs import load, load_products
from vitrine.storage.scratch import materialize


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_spelling_suggestions_match_brute_force_search(spark, data_dir):
    inventory_rows = (
        load(spark, data_dir, "ingredient_inventory")
        .select("inci_name")
        .dropna()
        .collect()
    )
    names = {
        re.sub(r"[\[\]'*.]", "", name).strip(string.whitespace).lower()
        for (name,) in inventory_rows
    } - {""}
    usage_counts = Counter(
        item
        for row in load_products(spark, data_dir).collect()
        for item in parse_ingredients(row.ingredients_list)
    )
    expected = []
    for item in (item for item in usage_counts if len(item) >= 5 and item not in names):
        chars = set(item)
        candidates = (
            name
            for name in names
            if abs(len(name) - len(item)) <= 2 and len(chars.difference(name)) <= 2
        )
        matches = sorted(
            (distance, name)
            for name in candidates
            if (distance := edit_distance(item, name)) <= 2
        )
        distance, name = matches[0] if matches else (None, None)
        expected.append(
            (
                item,
                usage_counts[item],
                name,
                distance,
                sum(other == distance for other, _ in matches),
            )
        )
    assert collect_rows(
        queries.ingredient_spelling_match(spark, data_dir)
    ) == sort_rows(expected)


def test_alternatives_match_brute_force_jaccard_ranking(spark, data_dir):
    ingredient_sets = {
        name: items
        for name, items in get_ingredients_by_product(
            load_products(spark, data_dir)
        ).items()
        if len(items) >= 5
    }
    expected = []
    for name, items in ingredient_sets.items():
        ranked = sorted(
            (-len(items & other_items) / len(items | other_items), other)
            for other, other_items in ingredient_sets.items()
            if other != name
        )
        expected += [
            (name, other, -neg_jaccard, rank)
            for rank, (neg_jaccard, other) in enumerate(ranked[:5], 1)
            if -neg_jaccard >= 0.6
        ]
    assert expected and collect_rows(
        queries.approx_similar_products(spark, data_dir)
    ) == sort_rows(expected)


def test_matching_handles_heavily_duplicated_formulas(spark):
    ingredient_lists = (
        ["a,b,c,d,e"] * 30
        + ["E,d,c,b,a,f"] * 9
        + ["a,b,c,d,e,f,g", "v,w,x,y,z", "a,b,c,d"]
    )
    product_rows = [(f"p{i:02}", items) for i, items in enumerate(ingredient_lists)]
    products_df = literal_rows(
        spark, product_rows, "product_name string, ingredients_list string"
    )
    pairs = (
        formulas.find_near_duplicates(products_df, names_per_block=2)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row[:2] for row in pairs}) == len(pairs) == 39 * 38 // 2 + 9
    assert max(Counter(row.task for row in pairs).values()) < len(pairs) / 2
    families = Counter(
        row[1:] for row in formulas.group_into_families(products_df).collect()
    )
    assert families == {
        ("p00", 40, 38): 30,
        ("p00", 40, 39): 9,
        ("p00", 40, 9): 1,
        ("p40", 1, 0): 1,
    }
    alternatives_df = (
        formulas.find_alternatives(products_df)
        .filter("product_name = 'p02'")
        .orderBy("place")
    )
    assert [row.neighbour for row in alternatives_df.collect()] == [
        "p00",
        "p01",
        "p03",
        "p04",
        "p05",
    ]


def test_single_ingredient_variants_are_compared_as_one_formula(spark, monkeypatch):
    set_counts = []
    original_encode = set_similarity.encode_by_rarity
    monkeypatch.setattr(
        set_similarity,
        "encode_by_rarity",
        lambda df: set_counts.append(df.count()) or original_encode(df),
    )
    variant_rows = [(f"p{i:04}", f"a,b,c,d,e,f,g,h,own{i}") for i in range(2_000)]
    other_rows = [
        ("base", "a,b,c,d,e,f,g,h"),
        ("q1", "a,b,q1,r1,s1"),
        ("q2", "a,b,q2,r2,s2"),
    ]
    products_df = literal_rows(
        spark, variant_rows + other_rows, "product_name string, ingredients_list string"
    )
    families = Counter(
        row[1:] for row in formulas.group_into_families(products_df).collect()
    )
    assert families == {("base", 2_001, 2_000): 2_001, ("q1", 1, 0): 1, ("q2", 1, 0): 1}
    alternatives = (
        formulas.find_alternatives(products_df)
        .filter("product_name = 'p0001'")
        .orderBy("place")
        .collect()
    )
    assert [row[1:3] for row in alternatives] == [
        ("base", 8 / 9),
        *((f"p000{i}", 0.8) for i in (0, 2, 3, 4)),
    ]
    assert set_counts == [3, 3]


def test_family_grouping_does_not_shuffle_ingredient_name_lists(spark, monkeypatch):
    rng, intermediate_dfs = random.Random(6), []
    ingredient_lists = [
        ",".join(f"{item:0500}" for item in rng.sample(range(60), 20))
        for _ in range(1_000)
    ]
    product_rows = [(f"p{i}", items) for i, items in enumerate(ingredient_lists)]
    products_df = literal_rows(
        spark, product_rows, "product_name string, ingredients_list string"
    )
    monkeypatch.setattr(
        formulas,
        "materialize",
        lambda df: intermediate_dfs.append(df) or materialize(df),
    )
    assert formulas.group_into_families(materialize(products_df)).count() == 1_000
    assert (
        sum(
            sum(collect_plan_metrics(df, "shuffleBytesWritten"))
            for df in intermediate_dfs
        )
        < 1_000 * 600
    )


@pytest.mark.parametrize("in_pieces", [False, True])
def test_substitutes_are_exact_without_materializing_ingredient_pairs(
    spark, monkeypatch, in_pieces
):
    if in_pieces:
        monkeypatch.setattr("vitrine.matching.profiles.PROFILES_PER_BLOCK", 4)
    incidence = np.random.default_rng(1).random((100, 60)) < 0.4
    names = np.array([f"i{i:02}" for i in range(60)])
    product_rows = [
        (f"p{i}", ",".join(names[mask])) for i, mask in enumerate(incidence)
    ]
    products_df = literal_rows(
        spark, product_rows, "product_name string, ingredients_list string"
    )
    intermediate_dfs = []
    inventory_df = frame(
        spark,
        "ingredient_inventory",
        [{"inci_name": name, "functions": "A, B"} for name in names],
    )
    annexes_df = frame(
        spark,
        "ingredient_annexes",
        [{"inci_name": name, "annex": "II"} for name in names[:6]],
    )
    monkeypatch.setattr(
        substitutes,
        "materialize",
        lambda df: intermediate_dfs.append(materialize(df)) or intermediate_dfs[-1],
    )
    actual = collect_rows(
        substitutes.find_substitutes(products_df, inventory_df, annexes_df)
    )

    cooccurrence = incidence.T.astype(int) @ incidence
    weights = np.log(
        np.maximum(100 * cooccurrence / np.outer(*[cooccurrence.diagonal()] * 2), 1)
    ) * (1 - np.eye(60))
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    expected = [
        (name, rank, names[6 + candidate_idx], similarities[candidate_idx])
        for name, similarities in zip(names, weights[:6] @ weights[6:].T)
        for rank, candidate_idx in enumerate(np.argsort(-similarities)[:5], 1)
    ]
    assert_same_rows(actual, expected)
    assert max(df.count() for df in intermediate_dfs) <= 2 * 60
