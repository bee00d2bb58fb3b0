"""Link table from sold products to catalog products, and revenue attribution by ingredient.

Sales have a product name but no brand, so a sold product may match zero, one or many catalog products.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.dimensional.integrity import check_keys
from vitrine.dimensional.products import (
    BRIDGE_TABLE,
    CATALOG_KEY,
    store_ingredient_bridge,
    store_product_dimension,
)
from vitrine.dimensional.star import FACT_TABLE, LAYER, build_star, join_dimension
from vitrine.functions.text import normalize_join_key
from vitrine.models.sales import rollup_sales_totals
from vitrine.operators.frames import repartition_by_keys
from vitrine.operators.joins import lookup_join
from vitrine.session import run_concurrently
from vitrine.storage.scratch import materialize
from vitrine.storage.warehouse import Warehouse

LINK_TABLE = "link_sold_catalog_product"


def build_linked_star(sales: DataFrame, mart: DataFrame, warehouse: Warehouse) -> None:
    """Write the sales star schema, catalog product dimension, ingredient bridge and link table, and validate their keys.

    Sold products with no match or multiple matches are reported in `quality.unclear_product_links`.
    """
    mart = materialize(mart)
    steps = [
        (build_star, sales),
        (store_product_dimension, mart),
        (store_ingredient_bridge, mart),
    ]
    _, catalog_df, bridge_df = run_concurrently(
        warehouse.spark, [partial(*step, warehouse) for step in steps]
    )
    sold_products_df = (
        warehouse.table(LAYER, "dim_product")
        .read()
        .withColumn("link", normalize_join_key("product"))
    )
    catalog_df = catalog_df.select(
        F.col("product_key").alias(CATALOG_KEY),
        normalize_join_key("product_name").alias("link"),
    )
    link_df = warehouse.table(LAYER, LINK_TABLE).replace(
        lookup_join(catalog_df, sold_products_df, ["link"]).select(
            "product_key", CATALOG_KEY
        )
    )

    link_counts_df = link_df.groupBy("product_key").agg(F.count("*").alias("links"))
    unresolved_df = (
        sold_products_df.drop("link", "fact_rows")
        .join(link_counts_df, "product_key", "left")
        .fillna(0)
        .filter("links <> 1")
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(
                check_keys,
                {"product_key": sold_products_df, CATALOG_KEY: catalog_df},
                link_df,
            ),
            partial(check_keys, {CATALOG_KEY: catalog_df}, bridge_df),
            partial(
                warehouse.table("quality", "unclear_product_links").replace,
                unresolved_df,
            ),
        ],
    )


def revenue_by_ingredient(warehouse: Warehouse) -> DataFrame:
    """Aggregate product sales by year and ingredient from the stored tables.

    Each sale is attributed in full, once, to each of its ingredients, so a year's shares can sum to more than 1.
    Sales of products with no catalog match or no ingredients are grouped under a null ingredient.
    """
    fact_df, link_df, bridge_df = (
        warehouse.table(LAYER, name).read()
        for name in (FACT_TABLE, LINK_TABLE, BRIDGE_TABLE)
    )
    fact_with_year_df = join_dimension(fact_df, warehouse, "date", "year")
    yearly_sales_df = materialize(
        fact_with_year_df.groupBy("year", "product_key").agg(*rollup_sales_totals())
    )
    # The bridge is far larger in memory than on disk, so size the partitions by row count rather than bytes.
    row_count = bridge_df.count()
    linked_df = repartition_by_keys(
        bridge_df.select(CATALOG_KEY, "ingredient"), [CATALOG_KEY], row_count
    ).join(link_df.hint("merge"), CATALOG_KEY)
    product_ingredients_df = repartition_by_keys(
        linked_df.select("product_key", "ingredient"), ["product_key"], row_count
    ).distinct()
    totals_df = (
        yearly_sales_df.join(
            product_ingredients_df.hint("merge"), "product_key", "left"
        )
        .groupBy("year", "ingredient")
        .agg(F.count("*").alias("products_sold"), *rollup_sales_totals())
    )
    yearly_revenue_df = yearly_sales_df.groupBy("year").agg(
        F.sum("revenue").alias("in_year")
    )
    revenue_share = F.try_divide(F.col("revenue").cast("double"), "in_year").alias(
        "revenue_share"
    )
    return lookup_join(totals_df, yearly_revenue_df, ["year"]).select(
        *totals_df.columns, revenue_share
    )
