"""Check whether ingredients advertised in a product's name appear in its ingredient list, and at what position.

Ingredients are listed in descending order of concentration, so position is used as a proxy for concentration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.lists import list_items
from vitrine.models.ingredients import (
    with_ingredient_key,
    explode_ingredients_with_position,
)
from vitrine.operators.patterns import phrase_join

MIN_CLAIM_LENGTH = 4
LOW_CONCENTRATION_POSITION = 0.5


def is_advertised(title: Column | str) -> Column:
    """Return whether `ingredient` has at least `MIN_CLAIM_LENGTH` characters and is a substring of the lowercase `title`."""
    return F.coalesce(
        F.contains(title, "ingredient") & (F.length("ingredient") >= MIN_CLAIM_LENGTH),
        F.lit(False),
    )


def get_advertised_positions(products_df: DataFrame) -> DataFrame:
    """Return one row per product row and ingredient advertised in its name, with the ingredient's list position."""
    return (
        _compute_relative_positions(products_df, "source", "brand", "product_name")
        .filter("advertised")
        .drop("advertised")
    )


def compute_mean_positions(products_df: DataFrame) -> DataFrame:
    """Compute each advertised ingredient's mean relative position, overall and by whether the product advertises it."""
    advertised = F.col("advertised")
    position = F.col("relative_position")
    means_df = (
        _compute_relative_positions(products_df)
        .groupBy("ingredient")
        .agg(
            F.count("*").alias("products"),
            F.count_if(advertised).alias("advertised"),
            F.count_if(advertised & F.col("low_concentration")).alias("advertised_low"),
            F.avg(position).alias("mean_position"),
            F.avg(F.when(advertised, position)).alias("mean_advertised"),
            F.avg(F.when(~advertised, position)).alias("mean_unadvertised"),
        )
    )
    return means_df.filter("advertised > 0")


def find_missing_ingredients(
    products_df: DataFrame, inventory_df: DataFrame
) -> DataFrame:
    """Find registered substances that appear as whole words in a product's name but in none of its ingredient lists."""
    substances_df = (
        with_ingredient_key(inventory_df)
        .filter(
            (F.length("ingredient") >= MIN_CLAIM_LENGTH)
            & ~F.col("ingredient").contains(",")
        )
        .select(F.col("ingredient").alias("substance"))
        .distinct()
        .withColumn("phrase", F.split("substance", " "))
    )
    tokenized_df = products_df.select(
        "product_name",
        "ingredients_list",
        F.split(F.lower("product_name"), " ").alias("words"),
    )
    # Substance names contain no commas, so a substring match on the whole list is equivalent to one on each ingredient.
    mentions_df = (
        phrase_join(tokenized_df, substances_df)
        .groupBy("product_name", "substance")
        .agg(
            F.bool_or(
                F.array_contains(list_items("ingredients_list"), F.col("substance"))
            ).alias("listed"),
            F.bool_or(F.contains(F.lower("ingredients_list"), "substance")).alias(
                "inside_other"
            ),
        )
    )
    return mentions_df.filter("NOT listed").drop("listed")


def _compute_relative_positions(products_df: DataFrame, *keep_cols: str) -> DataFrame:
    relative_position = F.col("position") / F.col("list_length")
    exploded_df = explode_ingredients_with_position(
        products_df.withColumn("title", F.lower("product_name")), *keep_cols, "title"
    )
    return (
        exploded_df.withColumns(
            {
                "relative_position": relative_position,
                "low_concentration": relative_position > LOW_CONCENTRATION_POSITION,
            }
        )
        .withColumn("advertised", is_advertised("title"))
        .drop("title")
    )
