"""Boundary tests for the analytics reports, using small synthetic inputs and hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    assert_same_rows,
    frame,
    max_partition_rows,
    collect_plan_metrics,
    collect_rows,
    sale,
    utc,
)
from vitrine.analytics import (
    claims,
    launches,
    pricing,
    queries,
    regulation,
    sales,
    skin,
)
from vitrine.analytics.concentration import estimate_concentrations
from vitrine.incremental.history import detect_reformulations
from vitrine.models.sales import filter_valid_sales
from vitrine.plans.inputs import load_sales

MART = (
    "source string, brand string, product_name string, product_type string, label_mapped string, "
    "ingredients_list string, price decimal(10,2), rank double, dry long, oily long, sensitive long"
)


def make_sales(spark, *records: dict) -> DataFrame:
    return filter_valid_sales(frame(spark, "sales_data", records))


def make_products(spark, *products: dict) -> DataFrame:
    return frame(
        spark,
        MART,
        ({"source": "cosmetics", "brand": "Acme", **product} for product in products),
    )


def make_listings(spark, *listings: tuple[str, str, str]) -> DataFrame:
    rows = (
        {
            "brand": "Acme",
            "name": name,
            "loaded_at": utc(loaded_at),
            "ingredients": ingredients,
        }
        for name, loaded_at, ingredients in listings
    )
    return frame(spark, "cosmetics_products", rows)


def make_priced_products(spark, *products: tuple[int, str]) -> DataFrame:
    return make_products(
        spark,
        *(
            {"price": price, "ingredients_list": ingredients}
            for price, ingredients in products
        ),
    )


def test_ingredients_tied_on_mean_price_share_rank(spark):
    products = make_priced_products(
        spark,
        (30, "gold,silk,water"),
        (10, "gold,silk,water,water"),
        (2, "water,mud"),
        (0, "gold,mud"),
    )
    ranked = pricing.rank_by_price(products, min_products=2).select(
        "ingredient", "mean_price", "price_rank", "premium"
    )
    assert collect_rows(ranked) == [
        ("gold", 20, 1, True),
        ("silk", 20, 1, True),
        ("water", 14, 3, False),
    ]
    price_summary = pricing.summarize_price_by_premium_count(products, min_products=2)
    assert collect_rows(
        price_summary.select("premium_count", "products", "median_price")
    ) == [(0, 1, 2), (2, 2, 20)]


@pytest.mark.parametrize(
    ("others", "expected"),
    [(49, [("gold", 1.0), ("water", 1.0)]), (50, [("water", 1.0)])],
)
def test_high_price_ingredient_two_percent_threshold_is_inclusive(
    spark, others, expected
):
    high_price_ingredients = pricing.find_high_price_ingredients(
        make_priced_products(spark, (9, "water,gold"), *[(9, "water,")] * others)
    )
    assert collect_rows(high_price_ingredients.select("ingredient", "lift")) == expected


def test_price_bands_interpolate_and_brand_index_uses_geometric_mean(spark):
    brand_prices = zip("aabb", [5, 10, 20, 80])
    products = make_products(
        spark,
        *(
            {"brand": brand, "price": price, "label_mapped": "gel"}
            for brand, price in brand_prices
        ),
    )
    assert collect_rows(
        pricing.compute_price_bands(products).select(*pricing.PRICE_BANDS)
    ) == [(8.75, 15, 35, 62)]
    assert_same_rows(
        collect_rows(pricing.compute_brand_price_index(products).drop("source")),
        [("a", 2, 0.5**0.5), ("b", 2, 4.0)],
    )


def test_launch_candidates_allow_20_percent_share_but_require_price_above_type_mean(
    spark,
):
    priced_products = (
        [(30, "fifth,common")] * 2
        + [(14, "common,average"), (14, "average,"), (2, "")]
        + [(10, "")] * 5
    )
    rows = (
        {
            "price": price,
            "ingredients_list": ingredients,
            "label_mapped": "gel",
            "rank": 4.0,
        }
        for price, ingredients in priced_products
    )
    candidates = pricing.find_launch_candidates(
        make_products(spark, *rows), min_products=2
    )
    assert collect_rows(candidates.select("ingredient", "price_ratio", "score")) == [
        ("fifth", 30 / 14, 4.0)
    ]


def test_skin_reports_distinguish_rated_from_unrated_products(spark):
    rows = [
        ("Gel", 4.5, 1, 0, "b,a"),
        ("Oil", 5.0, 1, 1, "c,b"),
        ("Mud", 4.4, 0, 1, "d,a"),
        ("New", 0.0, 1, 1, "a,b"),
    ]
    columns = ("product_name", "rank", "sensitive", "oily", "ingredients_list")
    cosmetics = make_products(spark, *(dict(zip(columns, row)) for row in rows))
    assert collect_rows(skin.compare_top_ingredients(cosmetics, top=2)) == [
        ("a", 1, 0, 0.5, 0.0, 2, None),
        ("b", 2, 1, 1.0, 1.0, 1, 1),
        ("c", 1, 1, 0.5, 1.0, 3, 2),
    ]
    sensitive_filter = "skin_type = 'sensitive' AND suits"
    ranks = skin.rank_by_skin_type(cosmetics).filter(sensitive_filter)
    assert collect_rows(ranks.select("products", "rated", "mean_rank")) == [
        (3, 2, 4.75)
    ]
    skin_type_sales = skin.sales_by_skin_type(
        make_sales(spark, sale(), sale(product="gel "), sale(product="New")), cosmetics
    )
    assert collect_rows(
        skin_type_sales.filter(sensitive_filter).select(
            "rank_band", "products_sold", "boxes"
        )
    ) == [(0, 1, 2), (4, 1, 4)]


def test_ingredient_at_list_midpoint_is_not_low_concentration(spark):
    products = make_products(
        spark,
        {
            "product_name": "Aloe Rose Oil with Honey",
            "ingredients_list": "oil,aloe,rose,honey extract",
        },
        {"product_name": "Plain", "ingredients_list": "water,aloe"},
    )
    advertised = claims.get_advertised_positions(products).select(
        "ingredient", "relative_position", "low_concentration"
    )
    assert collect_rows(advertised) == [("aloe", 0.5, False), ("rose", 0.75, True)]
    assert collect_rows(claims.compute_mean_positions(products))[0] == (
        "aloe",
        2,
        1,
        0,
        0.75,
        0.5,
        1.0,
    )
    inventory = frame(
        spark,
        "ingredient_inventory",
        [{"inci_name": name} for name in ("HONEY", "ALOE", "LAIN")],
    )
    assert collect_rows(
        claims.find_missing_ingredients(products, inventory).drop("product_name")
    ) == [("honey", True)]


def test_sales_rollup_and_monthly_growth(spark):
    sales_df = make_sales(
        spark,
        sale(date="2022-01-31"),
        sale(amount=30.0),
        sale(country="AT", date="2022-12-01"),
    )
    assert collect_rows(
        sales.rollup(sales_df)
        .filter("product IS NULL")
        .select("country", "revenue", "price_per_box")
    ) == [
        (None, 50, 50 / 6),
        ("AT", 10, 5),
        ("UK", 40, 10),
    ]
    growth = sales.compute_monthly_growth(sales_df)
    assert growth.count() == 26
    latest = growth.filter("month = '2023-01-01'").drop("month")
    assert collect_rows(latest) == [("AT", 0, 0, 0, None), ("UK", 30, 30, None, 3)]


def test_sales_rankings_handle_ties_and_abc_class_boundaries(spark):
    rows = [
        ("Ann", "a", 80.0, 1),
        ("Bob", "b", 7.5, 1),
        ("Cy", "c", 7.5, 2),
        ("Di", "d", 5.0, 1),
    ]
    columns = ("sales_person", "product", "amount", "boxes_shipped")
    sales_df = make_sales(spark, *(sale(**dict(zip(columns, row))) for row in rows))
    assert collect_rows(
        sales.get_top_products(sales_df, top=2).select("product", "revenue_share")
    ) == [("a", 0.8), ("c", 0.075)]
    assert collect_rows(
        sales.classify_by_revenue(sales_df).select("product", "revenue_class")
    ) == list(zip("abcd", "ABBC"))
    assert collect_rows(sales.rank_sellers(sales_df).select("place")) == [
        (1,),
        (2,),
        (2,),
        (4,),
    ]


def test_elasticity_requires_more_than_one_percent_price_variation(spark):
    varying_price_sales = [sale(amount=8.0, boxes_shipped=boxes) for boxes in (1, 2, 4)]
    stable_price_sales = [
        sale(product="Oil", amount=100.0, boxes_shipped=1),
        sale(product="Oil", amount=202.0),
    ]
    elasticities = sales.elasticity(
        make_sales(spark, *varying_price_sales, *stable_price_sales), min_sales=2
    )
    assert_same_rows(
        collect_rows(elasticities.select("product", "elasticity", "r_squared")),
        [("Gel", -1.0, 1.0)],
    )


def test_annex_lookups_match_whole_names_and_count_each_sale_once(spark):
    products = make_products(
        spark,
        *[{"product_name": "Gel", "ingredients_list": "Lead,Tar,leaded,dye,paraben"}]
        * 2,
    )
    entries = [
        ("II", "1", "LEAD*", None),
        ("II", "2", "tar", None),
        ("V", "3", "Dye", 2.0),
        ("V", "4", "dye", 0.5),
    ]
    columns = ("annex", "entry_no", "inci_name", "max_percent")
    annexes = frame(
        spark, "ingredient_annexes", (dict(zip(columns, entry)) for entry in entries)
    )
    regulated = regulation.find_regulated_ingredients(products, annexes).select(
        "ingredient", "entries", "strictest_percent"
    )
    assert collect_rows(regulated) == [
        ("dye", 2, 0.5),
        ("lead", 1, None),
        ("tar", 1, None),
    ]
    recall = regulation.compute_recall_size(
        make_sales(spark, sale(), sale(product="GEL")), products, annexes
    )
    assert collect_rows(recall.select("substances", "boxes")) == [("lead,tar", 4)]
    inventory = frame(
        spark,
        "ingredient_inventory",
        [{"inci_name": "DYE", "functions": "COLORANT, PRESERVATIVE"}],
    )
    assert collect_rows(
        regulation.find_unlisted_additives(products, inventory, annexes)
    ) == [("dye", "colorant", 1, 1)]
    assert collect_rows(
        regulation.compute_risk_flags(products).drop(*regulation.PRODUCT_KEY_COLUMNS)
    ) == [(1, "paraben", "Alto")]


def test_country_revenue_includes_sales_of_unmatched_products(spark):
    products = make_products(
        spark,
        {"product_name": "Gel", "ingredients_list": "Linalool,Methylparaben"},
        {"product_name": "Oil", "ingredients_list": "oil,water"},
    )
    sales_df = make_sales(
        spark,
        sale(product="GEL "),
        sale(product="Oil"),
        sale(product="Mystery", amount=20.0),
    )
    shares = regulation.compute_revenue_at_risk(sales_df, products).select(
        "highest_risk", "revenue_share"
    )
    assert collect_rows(shares) == [(None, 0.25), ("Alto", 0.25), ("unlinked", 0.5)]


def test_revenue_by_risk_level_sums_to_country_revenue(spark, small_dir):
    country_totals = (
        queries.sales_by_risk_level(spark, small_dir).groupBy("country").sum("revenue")
    )
    assert collect_rows(country_totals) == collect_rows(
        load_sales(spark, small_dir).groupBy("country").sum("amount")
    )


def test_trends_compare_only_new_products_in_consecutive_half_years(spark):
    cosmetics = make_listings(
        spark,
        ("old", "2022-01-01", "x,y"),
        ("p", "2022-06-30 23:59", "a,b"),
        ("p", "2022-08-01", "x,y"),
        ("q", "2022-07-01", "A*"),
        ("q", "2022-07-01", "c"),
        ("single", "2023-02-01", "a,a"),
        ("r", "2023-07-01", "a,b"),
    )
    trends = launches.compute_ingredient_trends(
        cosmetics, frame(spark, "skincare_products", [])
    )
    assert collect_rows(
        trends.selectExpr("string(half_year)", "ingredient", "share_change", "trend")
    ) == [
        ("2022-01-01", "a", None, None),
        ("2022-01-01", "b", None, None),
        ("2022-07-01", "a", 0.0, "steady"),
        ("2022-07-01", "b", -1.0, "losing"),
        ("2022-07-01", "c", 1.0, "gaining"),
        ("2023-07-01", "a", None, None),
        ("2023-07-01", "b", None, None),
    ]


def test_cohort_counts_sales_on_or_after_launch_date(spark):
    cosmetics = make_listings(
        spark,
        ("Old", "2022-01-01", ""),
        ("Gel", "2022-11-15", ""),
        ("Flop", "2022-11-30", ""),
    )
    sales_df = make_sales(
        spark,
        sale(date="2022-11-14"),
        sale(date="2022-11-15", product=" gel"),
        sale(product="Old"),
    )
    assert collect_rows(
        launches.compute_cohort_sales(
            cosmetics, frame(spark, "skincare_products", []), sales_df
        )
    ) == [
        (date(2022, 11, 1), 0, 2, 1, 2, Decimal(10), 5.0),
        (date(2022, 11, 1), 1, 2, 0, 0, Decimal(0), 5.0),
        (date(2022, 11, 1), 2, 2, 0, 0, Decimal(0), 5.0),
    ]


def test_reformulation_windows_exclude_change_date(spark):
    changes = detect_reformulations(
        make_listings(
            spark, ("Gel", "2022-12-01", "a,b"), ("Gel", "2023-01-04", "a,c,d")
        )
    )
    product_sales = [
        sale(date=f"2023-01-0{day}", boxes_shipped=boxes)
        for day, boxes in {1: 50, 2: 1, 4: 70, 6: 6}.items()
    ]
    market_sales = [sale(product="Oil", date=f"2023-01-0{day}") for day in (3, 5, 6)]
    impact = launches.compute_reformulation_impact(
        changes, make_sales(spark, *product_sales, *market_sales), days=2
    )
    assert collect_rows(impact.drop("brand", "name", "loaded_at")) == [
        (2, 1, 1, 6, 2, 4, True, 3.0)
    ]


def test_reformulations_are_not_exploded_per_day_before_broadcast(spark):
    days = [str(date(2022, 1, 1) + timedelta(offset)) for offset in range(240)]
    versions = [("Gel", day, f"a,b{i}") for i, day in enumerate(days[55:180])]
    sales_df = make_sales(spark, *(sale(date=day) for day in days))
    impact = launches.compute_reformulation_impact(
        detect_reformulations(make_listings(spark, *versions)), sales_df
    )
    assert (
        max(collect_plan_metrics(impact, "numOutputRows", "BroadcastExchange"))
        <= 2 * 124
    )
    assert not collect_plan_metrics(impact, "numOutputRows", "Generate")
    assert [(row.boxes_before, row.boxes_after) for row in impact.collect()] == [
        (112, 112)
    ] * 124


def test_concentration_estimates_have_bounded_partition_size(spark, small_tasks):
    ingredients = ",".join(f"item{i}" for i in range(20))
    products = make_products(
        spark,
        *(
            {"product_name": f"p{i % 200}", "ingredients_list": ingredients}
            for i in range(210)
        ),
    )
    annexes = frame(
        spark,
        "ingredient_annexes",
        [{"annex": "III", "inci_name": "item3", "max_percent": 2.0}],
    )
    estimates = estimate_concentrations(products, annexes)
    assert (
        estimates.count() == 4_000 and max_partition_rows(estimates) < 2 * small_tasks
    )
