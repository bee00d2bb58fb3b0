"""Matching jobs that read source tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.matching import formulas, names, substitutes
from vitrine.plans.inputs import load, load_named_lists, load_products


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four ingredients."""
    return formulas.find_frequent_combinations(load_named_lists(spark, data_dir))


def formula_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of products with nearly the same ingredients."""
    return formulas.find_near_duplicates(load_named_lists(spark, data_dir))


def formula_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families of transitively linked near duplicates."""
    return formulas.group_into_families(load_named_lists(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five alternatives to each product by ingredient similarity."""
    return formulas.find_alternatives(load_named_lists(spark, data_dir))


def ingredient_spelling_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the registered name for misspelt ingredients."""
    return names.suggest_spellings(
        load_products(spark, data_dir), load(spark, data_dir, "ingredient_inventory")
    )


def ingredient_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group inventory names by substance and count the product rows that list each name."""
    inventory = load(spark, data_dir, "ingredient_inventory")
    annexes = load(spark, data_dir, "ingredient_annexes")
    return names.with_product_counts(
        names.build_synonym_groups(inventory, annexes), load_products(spark, data_dir)
    )


def cross_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link shop titles to the same product in the cosmetics catalog."""
    cosmetics = load(spark, data_dir, "cosmetics_products")
    skincare = load(spark, data_dir, "skincare_products")
    return names.match_catalogs(cosmetics, skincare)


def ingredient_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest unregulated replacements for each prohibited or restricted ingredient."""
    inventory = load(spark, data_dir, "ingredient_inventory")
    annexes = load(spark, data_dir, "ingredient_annexes")
    return substitutes.find_substitutes(
        load_named_lists(spark, data_dir), inventory, annexes
    )
