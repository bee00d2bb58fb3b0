"""Queries that build dimensional tables from a source directory, write them to a scratch warehouse and read them back."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.dimensional import links, products
from vitrine.dimensional.star import LAYER, build_star, read_star
from vitrine.plans.inputs import load, load_products, load_sales
from vitrine.storage.warehouse import Warehouse


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table and its date, country, product and salesperson dimensions, and return them joined."""
    warehouse = Warehouse.scratch(spark)
    build_star(load_sales(spark, data_dir), warehouse)
    return read_star(warehouse)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the product mart by name and brand, and assign surrogate keys."""
    return products.store_product_dimension(
        load_products(spark, data_dir), Warehouse.scratch(spark)
    )


def product_ingredient_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the mart's ingredient lists into a bridge table that the dashboard can join and filter."""
    bridge_df = products.store_ingredient_bridge(
        load_products(spark, data_dir), Warehouse.scratch(spark)
    )
    return bridge_df.drop(products.CATALOG_KEY)


def ingredient_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ingredient in use with its product and brand counts and its latest inventory entry."""
    inventory_df = load(spark, data_dir, "ingredient_inventory")
    dim_df = products.build_ingredient_dimension(
        load_products(spark, data_dir), inventory_df
    )
    return Warehouse.scratch(spark).table(LAYER, "dim_ingredient").replace(dim_df)


def ingredient_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sales facts to the catalog on stored keys, and report yearly revenue by ingredient."""
    warehouse = Warehouse.scratch(spark)
    links.build_linked_star(
        load_sales(spark, data_dir), load_products(spark, data_dir), warehouse
    )
    return links.revenue_by_ingredient(warehouse)
