"""Infer brands from product listing titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import words
from vitrine.operators.patterns import pattern_join, phrase_join

UNKNOWN_BRAND = "unknown"


def with_matching_brands(listings: DataFrame, brand_mapping: DataFrame) -> DataFrame:
    """Add `brand`, repeating a listing for each mapping row whose pattern occurs anywhere in its lower-cased title."""
    matched = pattern_join(
        listings, F.lower("product_name"), brand_mapping.select("pattern", "brand")
    )
    return matched.drop("pattern").fillna({"brand": UNKNOWN_BRAND})


def select_best_brand(listings: DataFrame, brand_mapping: DataFrame) -> DataFrame:
    """Select exactly one brand per title, matching whole words so that false positives do not duplicate products.

    Matches are ranked by earliest position, then by most words, then by brand name in ascending order.
    """
    titles = listings.select("product_name").dropna().distinct()
    phrases = brand_mapping.select(words("pattern").alias("phrase"), "brand").dropna()
    best_matches = (
        phrase_join(titles.withColumn("words", words("product_name")), phrases)
        .groupBy("product_name")
        .agg(
            F.min(F.struct("start", -F.size("phrase"), "brand"))["brand"].alias(
                "brand"
            ),
            F.count_distinct("brand").cast("int").alias("matched_brands"),
        )
    )
    return titles.join(best_matches, "product_name", "left").fillna(
        {"brand": UNKNOWN_BRAND, "matched_brands": 0}
    )
