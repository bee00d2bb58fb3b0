"""Name matching: ingredient spelling correction, inventory synonyms, and cross-catalog product matching."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrine.functions.text import LETTER_OR_DIGIT, trim
from vitrine.models.ingredients import (
    with_ingredient_key,
    count_ingredient_usage,
    get_prohibited_substances,
)
from vitrine.operators.components import connected_components
from vitrine.operators.edit_distance import edit_distance_join
from vitrine.operators.joins import equi_join, lookup_join
from vitrine.storage.scratch import materialize

PACK_SIZE_PATTERN = r" [0-9]+(\.[0-9]+)? ?(?i:ml|g)\z"


def suggest_spellings(
    products: DataFrame, inventory: DataFrame, max_edits: int = 2, min_length: int = 5
) -> DataFrame:
    """For each unregistered ingredient, return the closest registered name within `max_edits` and the tie count."""
    registered = with_ingredient_key(inventory).select("ingredient").distinct()
    unregistered = materialize(
        count_ingredient_usage(products)
        .filter(F.length("ingredient") >= min_length)
        .join(registered, "ingredient", "left_anti")
    )
    best_matches = (
        edit_distance_join(
            unregistered.selectExpr("ingredient AS text"),
            registered.toDF("name"),
            max_edits,
        )
        .groupBy(F.col("text").alias("ingredient"), "distance")
        .agg(F.min("name").alias("suggestion"), F.count("*").cast("int").alias("tied"))
        .groupBy("ingredient")
        .agg(F.min(F.struct("distance", "suggestion", "tied")).alias("best"))
    )
    return unregistered.join(best_matches, "ingredient", "left").selectExpr(
        "ingredient",
        "products",
        "best.suggestion",
        "best.distance",
        "zeroifnull(best.tied) AS tied",
    )


def build_synonym_groups(inventory: DataFrame, annexes: DataFrame) -> DataFrame:
    """Assign each registered `name` to a group of names transitively linked by shared registry numbers.

    A group is `prohibited` if any of its names is, which catches banned substances listed under a synonym.
    """
    registered = with_ingredient_key(inventory)
    registry_numbers = (
        registered.select(
            "ingredient", F.explode(F.split("registry_no", "/")).alias("number")
        )
        .withColumn("number", trim("number"))
        .filter("number NOT IN ('', '-')")
    )
    # Use a bipartite name-number graph so that a widely shared number adds one edge per name, not one per pair.
    components = connected_components(
        registry_numbers.selectExpr(
            "'name:' || ingredient AS a", "'number:' || number AS b"
        )
    )
    members = materialize(
        registered.selectExpr("ingredient", "'name:' || ingredient AS node")
        .distinct()
        .join(components, "node", "left")
        .join(
            get_prohibited_substances(annexes).withColumn("banned", F.lit(True)),
            "ingredient",
            "left",
        )
        .selectExpr(
            "ingredient AS name",
            "coalesce(component, node) AS component",
            "banned IS NOT NULL AS banned",
        )
    )
    groups = members.groupBy("component").agg(
        F.min("name").alias("group_name"),
        F.count("*").alias("group_size"),
        F.bool_or("banned").alias("prohibited"),
    )
    return lookup_join(members, groups, ["component"]).drop("component", "banned")


def with_product_counts(names: DataFrame, products: DataFrame) -> DataFrame:
    """Add `products`, the number of product rows that list each `name`."""
    return names.join(
        count_ingredient_usage(products).toDF("name", "products"), "name", "left"
    ).fillna({"products": 0})


def match_catalogs(cosmetics: DataFrame, skincare: DataFrame) -> DataFrame:
    """Match cosmetics products to shop titles, ignoring case, accents, punctuation and pack size."""
    products = _with_match_key(
        cosmetics.select("brand", "name"), F.concat("brand", "name")
    )
    titles = _with_match_key(
        skincare.select("product_name"),
        F.regexp_replace("product_name", PACK_SIZE_PATTERN, ""),
    )
    # Keys are never null, but a null-safe join stops Spark from adding a null filter that normalizes each text again.
    matches = equi_join(products, titles, ["match_key"], nulls_match=True)
    return matches.select("brand", "name", "product_name", "match_key")


def _with_match_key(df: DataFrame, text: Column) -> DataFrame:
    """Keep distinct rows whose `text` has letters or digits, and add those as a lowercase, unaccented `match_key`."""
    decomposed = F.arrow_udf(_decompose_unicode, StringType())(text)
    match_key = F.regexp_replace(F.lower(decomposed), f"[^{LETTER_OR_DIGIT}]+", "")
    return (
        df.filter(text.rlike(f"[{LETTER_OR_DIGIT}]"))
        .distinct()
        .withColumn("match_key", match_key)
    )


def _decompose_unicode(texts: pa.Array) -> pa.Array:
    """Apply NFD normalization to separate accents from base letters. Spark has no built-in equivalent."""
    return pc.utf8_normalize(texts, "NFD")
