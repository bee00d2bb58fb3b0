"""Run individual models on a directory of source tables. Tables are written to a scratch warehouse and read back."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.registry import register_sql_functions
from vitrine.models.brands import select_best_brand
from vitrine.models.sales import split_sales
from vitrine.models.staging import stage_skincare
from vitrine.plans.build import Project
from vitrine.plans.graph import MODELS, select
from vitrine.plans.inputs import load
from vitrine.plans.product_mart import build_product_mart
from vitrine.storage.warehouse import Warehouse

CLEANER_EFFECTS_SQL = """
    SELECT 'price' AS cleaner, price AS input_text, clean_price(price) AS price_value,
           string(NULL) AS list_value, boolean(NULL) AS is_list
    FROM (SELECT DISTINCT price FROM {skincare} WHERE price IS NOT NULL)
    UNION ALL
    SELECT 'list', ingredients, NULL, cleaned, is_list(cleaned)
    FROM (
        SELECT ingredients, clean_list(ingredients) AS cleaned
        FROM (SELECT ingredients FROM {cosmetics} UNION SELECT clean_ingreds FROM {skincare})
        WHERE ingredients IS NOT NULL
    )
"""


def cosmetics_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cosmetics with cleaned ingredient text, excluding rows without a valid ingredient list."""
    return load(spark, data_dir, "stg_cosmetics_products")


def skincare_staged(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return skincare with cleaned lists and numeric prices. If `strict`, an unparseable price fails the job."""
    return stage_skincare(load(spark, data_dir, "skincare_products"), strict)


def sales_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales without lineage columns, with `amount` renamed to `price`."""
    return load(spark, data_dir, "stg_sales_data")


def cosmetics_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cosmetics and their manual additions in the common product schema."""
    return _store(spark, data_dir, "int_cosmetics_enrichment")


def skincare_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skincare with brands inferred from titles, plus manual additions, in the common product schema."""
    return _store(spark, data_dir, "int_skincare_enrichment")


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of staged sales and manual additions."""
    return _store(spark, data_dir, "int_sales_enrichment")


def cosmetics_label_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cosmetics with their standardised product type."""
    return _store(spark, data_dir, "int_cosmetics_pre_mart")


def skincare_label_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skincare products with their standardised product type, once per matching lookup row."""
    return _store(spark, data_dir, "int_skincare_pre_mart")


def unified_products_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart directly from both raw catalogs, and log the number of unparseable prices."""
    mart, _ = build_product_mart(
        partial(load, spark, data_dir), Warehouse.scratch(spark)
    )
    return mart


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's sales mart from its staging view."""
    project = Project(partial(load, spark, data_dir), Warehouse.scratch(spark))
    project.build(select("+mart_sales"))
    return project.read("mart_sales")


def skincare_best_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one brand per skincare title using whole-word matching."""
    return select_best_brand(
        load(spark, data_dir, "skincare_products"),
        load(spark, data_dir, "brand_mapping"),
    )


def sales_typed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw sales into typed and quarantine tables, and return their union with `reject_reason`."""
    return split_sales(load(spark, data_dir, "sales_data"), Warehouse.scratch(spark))


def cleaning_functions_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL cleaning functions and apply them to every distinct raw price and ingredient list."""
    register_sql_functions(spark)
    load_table = partial(load, spark, data_dir)
    return spark.sql(
        CLEANER_EFFECTS_SQL,
        cosmetics=load_table("cosmetics_products"),
        skincare=load_table("skincare_products"),
    )


def _store(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return (
        Warehouse.scratch(spark)
        .table(MODELS[model].layer.name, model)
        .replace(load(spark, data_dir, model))
    )
