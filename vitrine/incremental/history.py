"""Price and formulation history across loads, and point-in-time price lookups.

Rows are reduced to one per product and load, or per product and day, before any window function runs. Window
partition size is therefore bounded by the number of loads or days, regardless of a product's row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_day
from vitrine.functions.lists import parse_raw_ingredients
from vitrine.functions.numbers import AMOUNT_TYPE, to_price
from vitrine.models.sales import money_sum, sale_month, sales_totals
from vitrine.operators.frames import repartition_small_input
from vitrine.operators.joins import lookup_join
from vitrine.storage.scratch import materialize

PRODUCT_KEY_COLUMNS = ["brand", "name"]
PRICE_LIMIT = 1e7


def build_price_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with contiguous validity periods, using each product's highest price per load."""
    product_window = Window.partitionBy(*PRODUCT_KEY_COLUMNS).orderBy("valid_from")
    prices_df = (
        listings.dropna(subset=PRODUCT_KEY_COLUMNS)
        .filter((F.col("price") >= 0) & (F.col("price") < PRICE_LIMIT))
        .groupBy(*PRODUCT_KEY_COLUMNS, F.col("loaded_at").alias("valid_from"))
        .agg(to_price(F.max("price")).alias("price"))
    )
    periods_df = (
        prices_df.withColumn(
            "changed", ~F.col("price").eqNullSafe(F.lag("price").over(product_window))
        )
        .withColumn("version", F.count_if("changed").over(product_window).cast("int"))
        .groupBy(*PRODUCT_KEY_COLUMNS, "version", "price")
        .agg(
            F.min("valid_from").alias("valid_from"), F.count("*").alias("observations")
        )
        .withColumn("valid_to", F.lead("valid_from").over(product_window))
    )
    return periods_df.select(
        *PRODUCT_KEY_COLUMNS,
        "version",
        "price",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        "observations",
    )


def detect_reformulations(listings: DataFrame) -> DataFrame:
    """Return the ingredients added to or removed from each product between its consecutive loads."""
    version_keys = [*PRODUCT_KEY_COLUMNS, "loaded_at"]
    parsed_df = repartition_small_input(
        listings.dropna(subset=PRODUCT_KEY_COLUMNS)
    ).select(*version_keys, parse_raw_ingredients("ingredients").alias("items"))
    ingredient_lists_df = materialize(parsed_df).filter(F.size("items") >= 2)
    product_window = Window.partitionBy(*PRODUCT_KEY_COLUMNS).orderBy("loaded_at")
    adjacent_versions_df = (
        ingredient_lists_df.select(*version_keys)
        .distinct()
        .withColumns(
            {
                "before": F.lag("loaded_at").over(product_window),
                "after": F.lead("loaded_at").over(product_window),
            }
        )
        .filter("before IS NOT NULL OR after IS NOT NULL")
    )
    # Each version is in up to two comparisons: as new against the previous version, and as old against the next.
    comparisons_df = (
        lookup_join(ingredient_lists_df, adjacent_versions_df, version_keys)
        .selectExpr(
            "*",
            "stack(2, before, loaded_at, true, loaded_at, after, false) AS (old, new, is_new)",
        )
        .dropna(subset=["old", "new"])
        .withColumn("ingredient", F.explode("items"))
    )
    return (
        comparisons_df.groupBy(*PRODUCT_KEY_COLUMNS, "old", "new", "ingredient")
        .agg(
            F.bool_and("is_new").alias("only_new"), F.bool_or("is_new").alias("in_new")
        )
        .filter("only_new OR NOT in_new")
        .selectExpr(
            *PRODUCT_KEY_COLUMNS,
            "new AS loaded_at",
            "ingredient",
            "if(only_new, 'added', 'removed') AS change",
            "old AS previous_loaded_at",
        )
    )


def compute_sales_at_list_price(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate actual revenue and list-price value by month and brand, using prices as of the sale date.

    Each sale uses the latest listing with its product name, with ties broken by highest price, then brand ascending.
    The as-of join unions listings with daily totals and forward-fills per product, so a sale matches at most one listing.
    """
    price = F.col("price").try_cast(AMOUNT_TYPE)
    sort_key = F.struct(
        -F.unix_micros("loaded_at"), -price, "brand", price.alias("price")
    )
    daily_listings_df = (
        listings.dropna(subset=PRODUCT_KEY_COLUMNS)
        .filter((F.col("price") > 0) & (F.col("price") < PRICE_LIMIT))
        .groupBy(
            F.col("name").alias("product"), utc_day("loaded_at").alias("sale_date")
        )
        .agg(F.min(sort_key).alias("listing"))
    )
    daily_sales_df = sales.groupBy("product", "sale_date").agg(*sales_totals())
    asof_window = Window.partitionBy("product").orderBy("sale_date")
    return (
        daily_sales_df.unionByName(daily_listings_df, allowMissingColumns=True)
        .withColumn("listing", F.last("listing", ignorenulls=True).over(asof_window))
        .filter("sale_count IS NOT NULL")
        .groupBy(sale_month(), F.col("listing.brand").alias("brand"))
        .agg(
            F.sum("sale_count").alias("sale_count"),
            money_sum("revenue").alias("revenue"),
            F.sum(F.col("boxes") * F.col("listing.price"))
            .cast("decimal(38,2)")
            .alias("list_value"),
        )
    )
