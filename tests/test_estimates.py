"""Test approximate queries against exact results or expected invariants."""

import math
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import frame, parse_ingredients, collect_rows
from vitrine.analytics import queries
from vitrine.analytics.concentration import estimate_concentrations
from vitrine.analytics.sketches import (
    QUANTILES,
    estimate_assortment_breadth,
    assortment_summaries,
)
from vitrine.operators.frames import literal_rows
from vitrine.plans.inputs import load_products, load_sales


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_assortment_breadth_approximates_exact_counts(spark, data_dir):
    count_exprs = (
        F.count("*"),
        F.count_distinct("product"),
        F.count_distinct("sales_person"),
    )
    exact_df = (
        load_sales(spark, data_dir)
        .rollup("country", F.trunc("sale_date", "month"))
        .agg(*count_exprs)
    )
    expected = {row[:2]: row[2:] for row in exact_df.collect()}
    estimates = {
        row[1:3]: row[3:]
        for row in queries.approx_assortment_breadth(spark, data_dir).collect()
    }
    assert estimates.keys() == expected.keys()
    for group, (sale_count, *distinct_counts) in estimates.items():
        assert sale_count == expected[group][0] and distinct_counts == pytest.approx(
            expected[group][1:], rel=0.05
        )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    sales_df = spark.range(30_000, numPartitions=1).selectExpr(
        "'UK' AS country",
        "date '2023-01-01' AS sale_date",
        "string(id) AS product",
        "string(NULL) AS sales_person",
    )
    original, duplicated = (
        collect_rows(
            estimate_assortment_breadth(assortment_summaries(df))
            .select("products", "sellers")
            .distinct()
        )
        for df in (sales_df, sales_df.union(sales_df).repartition(7))
    )
    assert original == duplicated == [(pytest.approx(30_000, rel=0.05), 0)]


def test_box_price_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    prices = defaultdict(list)
    for row in load_sales(spark, data_dir).filter("boxes_shipped > 0").collect():
        for group in (row.country, None):
            prices[group].append(float(row.amount) / row.boxes_shipped)
    result = queries.approx_box_price_quantiles(spark, data_dir).collect()
    assert {row.country: row.sale_count for row in result} == {
        group: len(values) for group, values in prices.items()
    }
    for row in result:
        values, n = sorted(prices[row.country]), row.sale_count
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_concentrations_sum_to_100_and_respect_order_and_limits(spark, data_dir):
    rows_by_formula = defaultdict(list)
    for row in (
        queries.ingredient_concentration_estimate(spark, data_dir)
        .orderBy("position")
        .collect()
    ):
        rows_by_formula[row.formula_key].append(row)
    products_df = (
        load_products(spark, data_dir)
        .select("ingredients_list", "source", "brand", "product_name")
        .distinct()
    )
    assert sum(map(len, rows_by_formula.values())) == sum(
        len(parse_ingredients(row[0])) for row in products_df.collect()
    )
    for rows in rows_by_formula.values():
        estimates, order_estimates = [row.estimated_percent for row in rows], [
            row.order_percent for row in rows
        ]
        assert sum(estimates) == pytest.approx(100) and sum(
            order_estimates
        ) == pytest.approx(100)
        assert all(
            current <= max(previous, 1) + 1e-9
            for previous, current in pairwise(estimates)
        )
        within_limits = all(
            row.limit_percent is None or row.estimated_percent <= row.limit_percent
            for row in rows
        )
        assert within_limits or estimates == order_estimates


def test_concentration_limit_caps_subsequent_ingredients(spark):
    schema = "source string, brand string, product_name string, ingredients_list string"
    products_df = frame(
        spark,
        schema,
        [
            {
                "product_name": "Aloe Gel",
                "ingredients_list": "water,oil,keeper,aloe,lead",
            }
        ],
    )
    rules = [("V", "Keeper", 0.5), ("III", "Aloe", 0.2), ("II", "LEAD", None)]
    annexes_df = literal_rows(
        spark, rules, "annex string, inci_name string, max_percent double"
    )
    rows = (
        estimate_concentrations(products_df, annexes_df, decay=1)
        .orderBy("position")
        .collect()
    )
    assert [row.estimated_percent for row in rows] == pytest.approx(
        [98.3 * 2 / 3, 98.3 / 3, 0.5, 0.2, 1]
    )
    assert [row.ingredient for row in rows if row.token_claim] == ["aloe"]
    assert [row.ingredient for row in rows if row.prohibited] == ["lead"]
    assert [row.limit_breach for row in rows] == [
        None,
        None,
        "possible",
        "possible",
        None,
    ]


def test_position_bounds_confirm_or_exclude_limit_breach(spark):
    schema = "source string, brand string, product_name string, ingredients_list string"
    rules = [
        ("III", name, limit) for name, limit in zip("abcd", [24.0, 50.0, 33.0, 0.0])
    ]
    annexes_df = literal_rows(
        spark, rules, "annex string, inci_name string, max_percent double"
    )
    estimates_df = estimate_concentrations(
        frame(spark, schema, [{"ingredients_list": "a,b,c,d"}]), annexes_df
    )
    assert collect_rows(
        estimates_df.select("position", "min_percent", "max_percent", "limit_breach")
    ) == [
        (1, 25.0, 100.0, "certain"),
        (2, 0.0, 50.0, "excluded"),
        (3, 0.0, 100 / 3, "possible"),
        (4, 0.0, 25.0, "certain"),
    ]
