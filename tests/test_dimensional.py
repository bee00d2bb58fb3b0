from datetime import date

import pytest

from tests.support import (
    get_final_plan,
    frame,
    max_partition_rows,
    collect_plan_metrics,
    collect_rows,
    sale,
)
from tests.test_analytics import make_products, make_sales
from vitrine.dimensional.integrity import IntegrityError, check_keys
from vitrine.dimensional.links import build_linked_star, revenue_by_ingredient
from vitrine.dimensional.products import (
    build_ingredient_bridge,
    store_product_dimension,
)
from vitrine.dimensional.star import build_star, read_star
from vitrine.models.sales import filter_valid_sales
from vitrine.operators.frames import literal_rows
from vitrine.plans.inputs import load_products
from vitrine.storage.warehouse import Table


def test_star_keys_are_stable_when_sales_are_added(spark, warehouse):
    initial_sales = [sale(date="2023-01-30")]
    build_star(filter_valid_sales(frame(spark, "sales_data", initial_sales)), warehouse)
    rows_before = collect_rows(read_star(warehouse))
    all_sales = [
        *initial_sales,
        sale(date="2023-02-01", country="AT", sales_person=None),
    ]
    build_star(filter_valid_sales(frame(spark, "sales_data", all_sales)), warehouse)

    assert set(rows_before) < set(collect_rows(read_star(warehouse)))
    assert collect_rows(
        warehouse.table("marts", "dim_date").read().drop("date_key")
    ) == [
        (date(2023, 1, 30), 2023, 1, 1),
        (date(2023, 1, 31), 2023, 1, 2),
        (date(2023, 2, 1), 2023, 2, 3),
    ]
    assert collect_rows(
        warehouse.table("marts", "dim_sales_person").read().select("sales_person")
    ) == [(None,), ("Ann",)]
    assert {"country", "product"}.isdisjoint(
        warehouse.table("marts", "fact_sales").read().columns
    )


@pytest.mark.parametrize(
    ("members", "facts"),
    [("aa", "a"), ("a", "ab"), ([None], "")],
    ids=["twice", "dangling", "null"],
)
def test_invalid_keys_raise_integrity_error(spark, members, facts):
    with pytest.raises(IntegrityError):
        check_keys(
            {"k": literal_rows(spark, zip(members), "k string")},
            literal_rows(spark, zip(facts), "k string"),
        )


def test_every_mart_row_is_in_dimension_or_quarantine(spark, odd_dir, warehouse):
    mart = load_products(spark, odd_dir)
    valid_count = sum(
        row.mart_rows for row in store_product_dimension(mart, warehouse).collect()
    )
    assert (
        0
        < warehouse.table("quarantine", "products").read().count()
        == mart.count() - valid_count
    )


def test_sale_matching_multiple_products_counts_once_per_ingredient(spark, warehouse):
    mart = make_products(
        spark,
        {"product_name": "Gel", "ingredients_list": "water,aloe"},
        {"product_name": "GEL ", "brand": "Other", "ingredients_list": "Water,mint"},
        {"product_name": "Oil", "ingredients_list": "mint,mint"},
    )
    sales_df = make_sales(
        spark,
        sale(),
        sale(),
        sale(product="oil", amount=5.0),
        sale(product="Mystery", amount=25.0),
    )
    build_linked_star(sales_df, mart, warehouse)
    assert collect_rows(revenue_by_ingredient(warehouse)) == [
        (2023, None, 1, 1, 2, 25, 0.5),
        (2023, "aloe", 1, 2, 4, 20, 0.4),
        (2023, "mint", 2, 3, 6, 25, 0.5),
        (2023, "water", 1, 2, 4, 20, 0.4),
    ]
    unresolved_links = warehouse.table("quality", "unclear_product_links").read()
    assert collect_rows(unresolved_links.select("product", "links")) == [
        ("Gel", 2),
        ("Mystery", 0),
    ]


def make_many_products(spark, count: int):
    ingredients = ",".join(f"item{i}" for i in range(20))
    return make_products(
        spark,
        *(
            {"product_name": f"p{i}", "ingredients_list": ingredients}
            for i in range(count)
        ),
    )


def test_bridge_explodes_ingredients_with_bounded_partition_size(spark, small_tasks):
    bridge = build_ingredient_bridge(make_many_products(spark, 200))
    assert sum(collect_plan_metrics(bridge, "shuffleRecordsWritten")) == 200
    assert bridge.count() == 4_000 and max_partition_rows(bridge) < 2 * small_tasks


def test_bridge_rows_are_correct_for_skewed_product(spark, monkeypatch):
    monkeypatch.setattr("vitrine.dimensional.products.MOST_ROWS_TOGETHER", 2)
    rows = [("Gel", "a,b"), ("Gel", "a,b"), ("Gel", "b"), ("Oil", "c,a"), ("Oil", "a")]
    mart = make_products(
        spark,
        *(
            {"product_name": name, "ingredients_list": ingredients}
            for name, ingredients in rows
        ),
    )
    assert collect_rows(build_ingredient_bridge(mart).drop("brand")) == [
        ("Gel", "a", 1, 2, False),
        ("Gel", "b", 1, 3, True),
        ("Oil", "a", 1, 2, True),
        ("Oil", "c", 1, 1, False),
    ]


def test_revenue_bridge_join_has_bounded_partition_size(spark, warehouse, small_tasks):
    sales_df = make_sales(spark, *(sale(product=f"p{i}") for i in range(300)))
    build_linked_star(sales_df, make_many_products(spark, 300), warehouse)
    revenue = revenue_by_ingredient(warehouse)
    row_counts, partition_counts = (
        collect_plan_metrics(revenue, metric, "Exchange")
        for metric in ("shuffleRecordsWritten", "numPartitions")
    )
    assert max(row_counts) == 6_000 and all(
        num_rows <= num_partitions * small_tasks
        for num_rows, num_partitions in zip(row_counts, partition_counts, strict=True)
    )
    assert [row[2:] for row in revenue.collect()] == [(300, 300, 600, 3_000, 1.0)] * 20


def test_fact_table_is_partitioned_by_month_without_shuffling_surrogate_keys(
    spark, warehouse, monkeypatch, small_tasks
):
    captured_writes, original_write = {}, Table._write

    def capture_write(table: Table, df, *partition_by):
        captured_writes[table.folder.path.rpartition("/")[2]] = get_final_plan(
            df
        ), max_partition_rows(df)
        return original_write(table, df, *partition_by)

    monkeypatch.setattr(Table, "_write", capture_write)
    sales = [
        sale(date=f"2023-0{i % 2 + 1}-01", sales_person=f"s{i % 2_000}")
        for i in range(3_000)
    ]
    build_star(make_sales(spark, *sales), warehouse)
    plan, max_rows = captured_writes["fact_sales"]
    assert "Exchange" not in plan.partition("md5(")[0] and max_rows < 2 * small_tasks
    totals = (
        warehouse.table("marts", "fact_sales")
        .read()
        .groupBy("month_key")
        .sum("sale_count")
    )
    assert (
        collect_rows(totals) == [(202301, 1_500), (202302, 1_500)]
        and read_star(warehouse).count() == 2_000
    )
