"""Product and ingredient dimensions, and the bridge table between them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.dimensional.integrity import check_keys
from vitrine.dimensional.star import LAYER
from vitrine.functions.dates import parse_day_first
from vitrine.functions.keys import nulls_last, surrogate_key
from vitrine.models.ingredients import (
    with_ingredient_key,
    explode_ingredients,
    estimate_max_ingredient_rows,
    explode_ingredients_with_position,
)
from vitrine.operators.frames import repartition_by_keys
from vitrine.operators.joins import lookup_join
from vitrine.session import run_concurrently
from vitrine.storage.scratch import materialize
from vitrine.storage.warehouse import Warehouse

PRODUCT_KEY_COLUMNS = ["product_name", "brand"]
BRIDGE_TABLE = "bridge_product_ingredient"
# Foreign key to `dim_catalog_product`. In the sales star schema, `product_key` already identifies a sold product.
CATALOG_KEY = "catalog_product_key"
MOST_ROWS_TOGETHER = 10_000


def build_product_dimension(mart: DataFrame) -> DataFrame:
    """Deduplicate by name and brand, and add a surrogate key. Prefer cosmetics over skincare, then the highest price."""
    sort_key = F.struct(
        "source",
        F.isnull("price"),
        -F.col("price"),
        *nulls_last("product_type"),
        *nulls_last("ingredients_list"),
        "price",
    )
    product_groups = mart.dropna(subset=PRODUCT_KEY_COLUMNS).groupBy(
        *PRODUCT_KEY_COLUMNS
    )
    return product_groups.agg(
        F.min(sort_key).alias("best"), F.count("*").alias("mart_rows")
    ).select(
        surrogate_key(*PRODUCT_KEY_COLUMNS).alias("product_key"),
        *PRODUCT_KEY_COLUMNS,
        "best.source",
        "best.product_type",
        "best.price",
        "best.ingredients_list",
        "mart_rows",
    )


def store_product_dimension(mart: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite `dim_catalog_product`, quarantine rows with a null name or brand, and validate the stored keys."""
    null_key_df = mart.filter("product_name IS NULL OR brand IS NULL")
    dim_df, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table(LAYER, "dim_catalog_product").replace(
                build_product_dimension(mart)
            ),
            lambda: warehouse.table("quarantine", "products").replace(null_key_df),
        ],
    )
    check_keys({"product_key": dim_df})
    return dim_df


def build_ingredient_bridge(mart: DataFrame) -> DataFrame:
    """Return one row per product and ingredient, with its minimum position and the number of mart rows listing it.

    Rows are repartitioned by product before their ingredient lists are exploded. Skewed products skip the
    repartition and are partially aggregated in their existing partitions to avoid overloading a single task.
    """
    products_df = materialize(
        mart.dropna(subset=PRODUCT_KEY_COLUMNS).select(
            *PRODUCT_KEY_COLUMNS, "ingredients_list"
        )
    )
    row_counts_df = products_df.groupBy(*PRODUCT_KEY_COLUMNS).agg(
        F.count("*").alias("mart_rows")
    )
    hot_keys_df = materialize(
        row_counts_df.filter(F.col("mart_rows") > MOST_ROWS_TOGETHER)
    )
    non_skewed_df = repartition_by_keys(
        lookup_join(products_df, hot_keys_df, PRODUCT_KEY_COLUMNS, "left_anti"),
        PRODUCT_KEY_COLUMNS,
        estimate_max_ingredient_rows(products_df),
    )
    non_skewed_df = non_skewed_df.withColumn(
        "mart_rows", F.count("*").over(Window.partitionBy(*PRODUCT_KEY_COLUMNS))
    )
    return _build_bridge_rows(non_skewed_df).union(
        _build_bridge_rows(lookup_join(products_df, hot_keys_df, PRODUCT_KEY_COLUMNS))
    )


def _build_bridge_rows(products_with_counts: DataFrame) -> DataFrame:
    exploded_df = explode_ingredients_with_position(
        products_with_counts, *PRODUCT_KEY_COLUMNS, "mart_rows"
    )
    return exploded_df.groupBy(*PRODUCT_KEY_COLUMNS, "ingredient").agg(
        F.min("position").alias("position"),
        F.count("*").alias("listed_in"),
        (F.count("*") == F.max("mart_rows")).alias("in_all_rows"),
    )


def store_ingredient_bridge(mart: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the bridge table, adding the product's surrogate key to each row."""
    bridge_df = build_ingredient_bridge(mart).withColumn(
        CATALOG_KEY, surrogate_key(*PRODUCT_KEY_COLUMNS)
    )
    return warehouse.table(LAYER, BRIDGE_TABLE).replace(bridge_df)


def build_ingredient_dimension(mart: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each ingredient in the mart with its product and brand counts and its latest inventory entry."""
    usage_counts_df = (
        explode_ingredients(mart, "brand")
        .groupBy("ingredient")
        .agg(F.count("*").alias("products"), F.count_distinct("brand").alias("brands"))
    )
    sort_keys = [
        key
        for column in ("age", "ref_no", "functions", "restriction")
        for key in nulls_last(column)
    ]
    latest_entries_df = (
        with_ingredient_key(inventory)
        .withColumn("age", -F.unix_date(parse_day_first(F.col("update_date"))))
        .groupBy("ingredient")
        .agg(F.min(F.struct(*sort_keys)).alias("entry"))
    )
    return usage_counts_df.join(latest_entries_df, "ingredient", "left").select(
        *usage_counts_df.columns,
        F.isnotnull("entry").alias("registered"),
        "entry.ref_no",
        "entry.functions",
        "entry.restriction",
    )
