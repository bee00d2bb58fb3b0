"""Change history queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.incremental import history
from vitrine.plans.inputs import load, load_sales
from vitrine.storage.warehouse import Warehouse


def cosmetics_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 price history of cosmetics products. The table is overwritten, so reruns are idempotent."""
    history_df = history.build_price_history(
        load(spark, data_dir, "cosmetics_products")
    )
    return (
        Warehouse.scratch(spark)
        .table("marts", "cosmetics_price_history")
        .replace(history_df)
    )


def reformulation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ingredients added to or removed from cosmetics products between loads."""
    return history.detect_reformulations(load(spark, data_dir, "cosmetics_products"))


def sales_list_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual revenue with the value at catalog list price as of each sale date."""
    return history.compute_sales_at_list_price(
        load_sales(spark, data_dir), load(spark, data_dir, "cosmetics_products")
    )
