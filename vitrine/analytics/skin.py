"""Compare ingredients, ratings (the `rank` column) and sales of cosmetics by target skin type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import normalize_join_key
from vitrine.models.ingredients import explode_ingredients
from vitrine.models.intermediate import SKIN_TYPES
from vitrine.models.sales import money_sum, sales_totals
from vitrine.operators.sequences import with_running_sum
from vitrine.storage.scratch import materialize

COMPARED_SKIN_TYPES = ("sensitive", "oily")
VALID_RANK_EXPR = "CASE WHEN rank BETWEEN 1 AND 5 THEN rank END"


def compare_top_ingredients(
    cosmetics: DataFrame, top: int = 20, min_rating: float = 4.5
) -> DataFrame:
    """Compare the most frequent ingredients in top-rated products for sensitive and oily skin.

    An ingredient in one group's top N also gets its exact position in the other group, even outside the top N.
    """
    top_rated = cosmetics.filter(F.col("rank").between(min_rating, 5))
    count_exprs = [
        F.count_if(F.col(skin) == 1).alias(skin) for skin in COMPARED_SKIN_TYPES
    ]
    counts = (
        explode_ingredients(top_rated, *COMPARED_SKIN_TYPES)
        .groupBy("ingredient")
        .agg(*count_exprs)
    )
    counts = materialize(
        counts.unpivot(
            "ingredient", list(COMPARED_SKIN_TYPES), "skin", "products"
        ).filter("products > 0")
    )
    # Many ingredients tie on low counts, so also bucket by first letter to avoid skew.
    bucket = F.struct(
        (-F.col("products")).alias("rarity"),
        F.left("ingredient", F.lit(1)).alias("initial"),
    )
    ranked = with_running_sum(counts, ["skin"], bucket, ["ingredient"], F.lit(1))
    pivoted = ranked.groupBy("ingredient").agg(
        *(
            F.expr(f"max(if(skin = '{skin}', products, 0)) AS {skin}_count")
            for skin in COMPARED_SKIN_TYPES
        ),
        *(
            F.expr(f"int(max(running) FILTER (WHERE skin = '{skin}')) AS {skin}_place")
            for skin in COMPARED_SKIN_TYPES
        ),
    )
    position_columns = [f"{skin}_place" for skin in COMPARED_SKIN_TYPES]
    group_sizes = top_rated.select(F.struct(*count_exprs)).scalar()
    return pivoted.filter(F.least(*position_columns) <= top).select(
        "ingredient",
        *(f"{skin}_count" for skin in COMPARED_SKIN_TYPES),
        *(
            F.try_divide(f"{skin}_count", group_sizes[skin]).alias(f"{skin}_share")
            for skin in COMPARED_SKIN_TYPES
        ),
        *position_columns,
    )


def rank_by_skin_type(cosmetics: DataFrame) -> DataFrame:
    """Compare ratings and prices of suitable and unsuitable products for each skin type."""
    flags = cosmetics.unpivot(
        ["rank", "price"], list(SKIN_TYPES), "skin_type", "flag"
    ).filter("flag IN (0, 1)")
    rating = F.expr(VALID_RANK_EXPR)
    return flags.groupBy("skin_type", (F.col("flag") == 1).alias("suits")).agg(
        F.count("*").alias("products"),
        F.count(rating).alias("rated"),
        F.avg(rating).alias("mean_rank"),
        F.stddev_samp(rating).alias("stddev_rank"),
        F.expr("avg(double(price)) FILTER (WHERE price > 0) AS mean_price"),
    )


def sales_by_skin_type(sales: DataFrame, cosmetics: DataFrame) -> DataFrame:
    """Aggregate boxes and revenue by skin type, suitability and rating band.

    Both sides are pre-aggregated to one row per product name, so the join is one-to-one.
    """
    product_attributes = cosmetics.groupBy(
        normalize_join_key("product_name").alias("name")
    ).agg(
        F.expr(f"int(zeroifnull(max({VALID_RANK_EXPR}))) AS rank_band"),
        *(F.bool_or(F.col(skin).eqNullSafe(1)).alias(skin) for skin in SKIN_TYPES),
    )
    product_sales = sales.groupBy(normalize_join_key("product").alias("name")).agg(
        *sales_totals()
    )
    return (
        product_sales.join(product_attributes, "name")
        .unpivot(
            ["rank_band", "boxes", "revenue"], list(SKIN_TYPES), "skin_type", "suits"
        )
        .groupBy("skin_type", "suits", "rank_band")
        .agg(
            F.count("*").alias("products_sold"),
            F.sum("boxes").alias("boxes"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn("boxes_per_product", F.col("boxes") / F.col("products_sold"))
    )
