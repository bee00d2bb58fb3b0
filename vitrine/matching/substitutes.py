"""Find substitutes for regulated ingredients by shared function and co-occurrence similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.lists import list_items
from vitrine.matching.formulas import MIN_INGREDIENTS
from vitrine.matching.profiles import (
    build_cooccurrence_profiles,
    compute_profile_similarities,
)
from vitrine.models.ingredients import (
    PROHIBITED_ANNEX,
    RESTRICTED_ANNEX,
    with_ingredient_key,
    build_product_formulas,
)
from vitrine.operators.joins import lookup_join
from vitrine.operators.ranking import top_n_per_group
from vitrine.operators.vocabulary import encode_by_rarity
from vitrine.storage.scratch import materialize


def find_substitutes(
    products: DataFrame,
    inventory: DataFrame,
    annexes: DataFrame,
    top: int = 5,
    min_products: int = 5,
) -> DataFrame:
    """For each prohibited or restricted ingredient, return the `top` unregulated ones that share a function with it.

    Candidates are ranked by the cosine similarity of their co-occurrence profiles. Only registered substances are
    profiled, and only those sharing a function are compared, so the number of comparisons is bounded by the size of
    the inventory rather than the catalog.
    """
    item_sets = build_product_formulas(products).filter(
        F.size("ingredients") >= MIN_INGREDIENTS
    )
    item_sets = materialize(item_sets.toDF("set_id", "items"))
    vocabulary, encoded_sets = encode_by_rarity(item_sets, min_products)
    name_lookup = vocabulary.selectExpr("code", "item AS ingredient")
    registered = with_ingredient_key(inventory).select(
        "ingredient", F.explode(list_items("functions")).alias("function")
    )
    regulated = with_ingredient_key(
        annexes.filter(F.col("annex").isin(PROHIBITED_ANNEX, RESTRICTED_ANNEX))
    )
    regulated_flags = regulated.select("ingredient", F.lit(True).alias("regulated"))
    ingredient_functions = materialize(
        registered.join(name_lookup, "ingredient")
        .join(regulated_flags, "ingredient", "left")
        .distinct()
    )

    profiles = build_cooccurrence_profiles(
        encoded_sets, vocabulary, ingredient_functions.select("code"), item_sets.count()
    )
    profiles_by_function = materialize(
        lookup_join(profiles, ingredient_functions.drop("ingredient"), ["code"])
    )
    similarities = compute_profile_similarities(
        profiles_by_function.filter("regulated"),
        profiles_by_function.filter("regulated IS NULL"),
        "function",
    )
    candidates = similarities.join(
        name_lookup.toDF("other", "substitute"), "other"
    ).join(name_lookup, "code")
    ranked = top_n_per_group(
        candidates, ["ingredient"], [F.round("similarity", 9).desc(), "substitute"], top
    )
    return ranked.select("ingredient", "place", "substitute", "similarity")
