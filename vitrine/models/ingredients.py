"""Explode product ingredient lists, and normalise regulatory substance names to the same join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.lists import distinct_items, list_items, normalize_substance_name

PROHIBITED_ANNEX, RESTRICTED_ANNEX = "II", "III"


def explode_ingredients(products: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per product row and distinct `ingredient`, retaining `keep_cols`."""
    return products.select(
        *keep_cols, F.explode(distinct_items("ingredients_list")).alias("ingredient")
    )


def explode_ingredients_with_position(
    products: DataFrame, *keep_cols: str
) -> DataFrame:
    """Like `explode_ingredients`, but add the first `position` and the `list_length`, both counting duplicates."""
    parsed = products.select(*keep_cols, list_items("ingredients_list").alias("_items"))
    return parsed.select(
        "*", F.explode(F.array_distinct("_items")).alias("ingredient")
    ).select(
        *keep_cols,
        "ingredient",
        F.array_position("_items", F.col("ingredient")).cast("int").alias("position"),
        F.size("_items").alias("list_length"),
    )


def estimate_max_ingredient_rows(products: DataFrame) -> int:
    """Return an upper bound on the row count of `explode_ingredients` by counting commas."""
    comma_count = F.octet_length("ingredients_list") - F.octet_length(
        F.replace("ingredients_list", F.lit(","))
    )
    return products.select(F.sum(F.zeroifnull(comma_count) + 1)).first()[0] or 0


def count_ingredient_usage(products: DataFrame) -> DataFrame:
    """Count the product rows that list each `ingredient`."""
    return (
        explode_ingredients(products)
        .groupBy("ingredient")
        .agg(F.count("*").alias("products"))
    )


def build_product_formulas(products: DataFrame) -> DataFrame:
    """Collect the sorted, possibly empty set of `ingredients` across all rows of each non-null `product_name`.

    Sets are partially aggregated before the shuffle, so their size depends on distinct ingredients, not row count.
    """
    ingredient = F.explode_outer(list_items("ingredients_list")).alias("ingredient")
    exploded = products.filter("product_name IS NOT NULL").select(
        "product_name", ingredient
    )
    return exploded.groupBy("product_name").agg(
        F.sort_array(F.collect_set("ingredient")).alias("ingredients")
    )


def with_ingredient_key(substances: DataFrame) -> DataFrame:
    """Add the normalised `ingredient` join key to inventory or annex rows, dropping rows where it is null or empty."""
    return substances.withColumn(
        "ingredient", normalize_substance_name("inci_name")
    ).filter("ingredient <> ''")


def get_prohibited_substances(annexes: DataFrame) -> DataFrame:
    """Return the distinct prohibited `ingredient` values."""
    return (
        with_ingredient_key(annexes.filter(F.col("annex") == PROHIBITED_ANNEX))
        .select("ingredient")
        .distinct()
    )
