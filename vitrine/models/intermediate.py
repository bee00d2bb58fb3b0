"""Intermediate models: append manually maintained rows, infer brands and standardise product types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.lists import clean_list, is_list
from vitrine.functions.numbers import to_price
from vitrine.models.brands import with_matching_brands
from vitrine.models.staging import stage_cosmetics, stage_sales
from vitrine.operators.joins import lookup_join

SKIN_TYPES = ("dry", "oily", "sensitive")


def enrich_cosmetics(staged: DataFrame, additions: DataFrame) -> DataFrame:
    """Union staged cosmetics with manual additions, conformed to the common product schema."""
    return staged.unionByName(stage_cosmetics(additions)).select(
        F.col("name").alias("product_name"),
        "brand",
        F.col("label").alias("product_type"),
        "ingredients_list",
        to_price(F.col("price")).alias("price"),
        "rank",
        *SKIN_TYPES,
        F.lit("cosmetics").alias("source"),
    )


def enrich_skincare(
    staged: DataFrame, additions: DataFrame, brand_mapping: DataFrame
) -> DataFrame:
    """Union staged skincare listings with manual additions, conformed to the common product schema.

    A listing appears once per brand pattern in its title; additions already have a brand. The source provides
    neither rank nor skin types, so those columns are null.
    """
    listings = with_matching_brands(staged, brand_mapping).selectExpr(
        "product_name",
        "brand",
        "product_type",
        "ingredients_skc_list AS ingredients_list",
        "price_numeric AS price",
    )
    cleaned_additions = additions.filter(is_list("clean_ingreds")).select(
        "product_name",
        "brand",
        "product_type",
        clean_list("clean_ingreds").alias("ingredients_list"),
        to_price(F.col("price")).alias("price"),
    )
    null_cols = dict.fromkeys(("rank", *SKIN_TYPES), F.lit(None).cast("string"))
    return listings.unionByName(cleaned_additions).withColumns(
        {**null_cols, "source": F.lit("skincare")}
    )


def enrich_sales(staged: DataFrame, additions: DataFrame) -> DataFrame:
    """Union staged sales with manual additions, without deduplicating sales that appear in both."""
    return staged.unionByName(stage_sales(additions))


def map_labels(
    products: DataFrame,
    label_mapping: DataFrame,
    source: str,
    one_per_label: bool = False,
) -> DataFrame:
    """Add `label_mapped`, the lower-cased standard type from the source's lookup, falling back to `product_type`.

    A product appears once per matching lookup row. With `one_per_label`, the lookup is deduplicated by label,
    keeping the standard type that sorts first.
    """
    lookup = label_mapping.filter(F.col("source") == source).select(
        F.lower("raw").alias("label"), F.lower("standard").alias("standard")
    )
    if one_per_label:
        lookup = lookup.groupBy("label").agg(F.min("standard").alias("standard"))
    labelled = lookup_join(
        products.withColumn("label", F.lower("product_type")), lookup, ["label"], "left"
    )
    return labelled.select(
        *products.columns, F.coalesce("standard", "label").alias("label_mapped")
    )
