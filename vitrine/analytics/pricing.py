"""Price analysis by ingredient and category. Sources use different currencies, so they are never mixed."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.lists import distinct_items
from vitrine.functions.numbers import quotient_sort_key
from vitrine.models.ingredients import explode_ingredients
from vitrine.operators.joins import lookup_join
from vitrine.operators.quantiles import (
    discrete_quantile,
    build_histogram,
    interpolated_quantiles,
)
from vitrine.operators.ranking import top_n_per_group, with_rank

PRICE_BANDS = {
    "p25": Fraction(1, 4),
    "p50": Fraction(1, 2),
    "p75": Fraction(3, 4),
    "p90": Fraction(9, 10),
}


def rank_by_price(products: DataFrame, min_products: int = 10) -> DataFrame:
    """Rank each source's ingredients by exact mean product price and flag the top decile as `premium`."""
    stats = (
        explode_ingredients(_filter_positive_prices(products), "source", "price")
        .groupBy("source", "ingredient")
        .agg(
            F.count("*").alias("products"),
            F.sum("price").alias("total"),
            F.max("price").alias("max_price"),
        )
        .filter(F.col("products") >= min_products)
        .withColumn(
            "mean_cents", quotient_sort_key(F.col("total") * 100, F.col("products"))
        )
    )
    return with_rank(
        stats, ["source"], F.col("mean_cents")[0], F.col("mean_cents")
    ).selectExpr(
        "source",
        "ingredient",
        "products",
        "double(total) / products AS mean_price",
        "max_price",
        "place AS price_rank",
        "place <= (group_size + 9) div 10 AS premium",
    )


def summarize_price_by_premium_count(
    products: DataFrame, min_products: int = 10
) -> DataFrame:
    """Compute mean and exact median price by premium ingredient count, plus the count-price correlation per source."""
    join_keys = ["source", "ingredient"]
    premium_ingredients = (
        rank_by_price(products, min_products)
        .filter("premium")
        .select(*join_keys, "premium")
    )
    ingredients = (
        _filter_positive_prices(products)
        .withColumn("formula", F.md5("ingredients_list"))
        .select(
            "*",
            F.posexplode_outer(distinct_items("ingredients_list")).alias(
                "offset", "ingredient"
            ),
        )
    )
    # Rows have no ID, so duplicates fall into the same group. Count them by their first ingredient (offset 0).
    premium_counts = (
        lookup_join(
            ingredients.select(*join_keys, "price", "formula", "offset"),
            premium_ingredients,
            join_keys,
            "left",
        )
        .groupBy("source", "price", "formula")
        .agg(
            F.count("premium").alias("hits"),
            F.count_if(F.zeroifnull("offset") == 0).alias("copies"),
        )
        .withColumn("premium_count", F.expr("int(hits div copies)"))
    )
    group_keys = ["source", "premium_count"]
    histogram = build_histogram(premium_counts, group_keys, "price", weight="copies")
    medians = interpolated_quantiles(
        histogram, group_keys, {"median_price": Fraction(1, 2)}
    )
    return medians.join(_compute_correlation(histogram), "source").selectExpr(
        *group_keys,
        "n AS products",
        "double(total) / n AS mean_price",
        "median_price",
        "correlation",
    )


def find_high_price_ingredients(
    products: DataFrame, cutoff: Fraction = Fraction(9, 10), min_percent: int = 2
) -> DataFrame:
    """Return ingredients of products priced at or above the `cutoff` quantile, with their lift over all products."""
    histogram = build_histogram(_filter_positive_prices(products), ["source"], "price")
    source_stats = (
        lookup_join(
            histogram,
            discrete_quantile(histogram, ["source"], cutoff, "cutoff_price"),
            ["source"],
        )
        .filter("value >= cutoff_price")
        .groupBy("source", "cutoff_price", "n")
        .agg(F.sum("frequency").alias("dear"))
    )
    source_columns = ["source", "cutoff_price", "n", "dear"]
    return (
        explode_ingredients(
            lookup_join(_filter_positive_prices(products), source_stats, ["source"]),
            *source_columns,
            "price",
        )
        .groupBy(*source_columns, "ingredient")
        .agg(
            F.expr("count_if(price >= cutoff_price) AS dear_products"),
            F.count("*").alias("all_products"),
        )
        .filter(F.col("dear_products") * 100 >= F.col("dear") * min_percent)
        .withColumn("lift", F.expr("(dear_products / dear) / (all_products / n)"))
        .select(
            "source",
            "ingredient",
            "cutoff_price",
            "dear_products",
            "all_products",
            "lift",
        )
    )


def compute_price_bands(products: DataFrame) -> DataFrame:
    """Compute exact price quantiles per source and harmonised product type."""
    group_keys = ["source", "label_mapped"]
    bands = interpolated_quantiles(
        build_histogram(_filter_positive_prices(products), group_keys, "price"),
        group_keys,
        PRICE_BANDS,
    )
    return bands.selectExpr(
        *group_keys,
        "n AS products",
        "lowest AS min_price",
        *PRICE_BANDS,
        "highest AS max_price",
    )


def compute_brand_price_index(products: DataFrame) -> DataFrame:
    """Compute the geometric mean of price divided by the exact product type median, per source and brand.

    An index of 1.2 means 20% more expensive than comparable products, regardless of the brand's product mix.
    """
    group_keys = ["source", "label_mapped"]
    labelled_products = _filter_positive_prices(products).filter(
        "label_mapped IS NOT NULL"
    )
    medians = discrete_quantile(
        build_histogram(labelled_products, group_keys, "price"),
        group_keys,
        Fraction(1, 2),
        "usual_price",
    )
    return (
        lookup_join(labelled_products.filter("brand IS NOT NULL"), medians, group_keys)
        .groupBy("source", "brand")
        .agg(
            F.count("*").alias("products"),
            F.expr("exp(avg(ln(price) - ln(usual_price))) AS price_index"),
        )
    )


def find_launch_candidates(
    products: DataFrame, top: int = 10, prior_weight: int = 20, min_products: int = 3
) -> DataFrame:
    """Return each product type's top-scoring ingredients with above-average prices and at most 20% prevalence.

    The score is a Bayesian average: it shrinks an ingredient's mean `rank` towards the product type mean,
    as if `prior_weight` average products also contained it.
    """
    rated_products = _filter_positive_prices(products).filter(
        "label_mapped IS NOT NULL AND rank BETWEEN 1 AND 5"
    )
    rated_products = rated_products.withColumn(
        "tenths", F.expr("bigint(try_cast(rank AS decimal(2,1)) * 10)")
    )
    label_totals = rated_products.groupBy("label_mapped").agg(
        F.count("*").alias("all_products"),
        F.sum("tenths").alias("all_tenths"),
        F.sum("price").alias("all_price"),
    )
    ingredient_totals = (
        explode_ingredients(rated_products, "label_mapped", "tenths", "price")
        .groupBy("label_mapped", "ingredient")
        .agg(
            F.count("*").alias("products"),
            F.sum("tenths").alias("tenths"),
            F.sum("price").alias("price"),
        )
        .filter(F.col("products") >= min_products)
    )
    # Express 10 * score * the type's product count as a ratio of integers so that it sorts exactly.
    numerator = F.expr(
        f"cast(tenths AS decimal(18,0)) * all_products + all_tenths * {prior_weight}"
    )
    denominator = F.col("products") + prior_weight
    candidates = (
        lookup_join(ingredient_totals, label_totals, ["label_mapped"])
        .filter(
            "products * 5 <= all_products AND price * all_products > all_price * products"
        )
        .withColumn("exact_score", quotient_sort_key(numerator, denominator))
    )
    return top_n_per_group(
        candidates, ["label_mapped"], [F.desc("exact_score"), "ingredient"], top
    ).select(
        "label_mapped",
        "place",
        "ingredient",
        "products",
        F.expr("tenths / (10 * products) AS mean_rank"),
        F.expr(
            "(double(price) / products) / (double(all_price) / all_products) AS price_ratio"
        ),
        (numerator.cast("double") / F.col("all_products") / denominator / 10).alias(
            "score"
        ),
    )


def _filter_positive_prices(products: DataFrame) -> DataFrame:
    return products.filter("price > 0")


def _compute_correlation(histogram: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of `premium_count` and price per source, using exact sums over the histogram."""
    weighted = histogram.selectExpr(
        "source",
        "premium_count AS x",
        "bigint(value * 100) AS y",
        "cast(frequency AS decimal(38,0)) AS w",
    )
    sums = weighted.groupBy("source").agg(
        F.expr("double(sum(w) * sum(w * x * y) - sum(w * x) * sum(w * y)) AS xy"),
        F.expr("double(sum(w) * sum(w * x * x) - sum(w * x) * sum(w * x)) AS xx"),
        F.expr("double(sum(w) * sum(w * y * y) - sum(w * y) * sum(w * y)) AS yy"),
    )
    return sums.selectExpr("source", "try_divide(xy, sqrt(xx * yy)) AS correlation")
