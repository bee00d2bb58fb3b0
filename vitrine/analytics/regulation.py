"""Screen products against the built-in risk terms and the regulatory annexes."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.lists import list_items
from vitrine.functions.text import normalize_join_key
from vitrine.ingest.catalog import RISK_LEVELS, RISKS
from vitrine.models.ingredients import (
    PROHIBITED_ANNEX,
    with_ingredient_key,
    explode_ingredients,
    get_prohibited_substances,
)
from vitrine.models.sales import sales_totals, rollup_sales_totals
from vitrine.operators.joins import lookup_join

PRODUCT_KEY_COLUMNS = ("source", "brand", "product_name")
UNLINKED = "unlinked"
PERMITTING_ANNEX = {"colorant": "IV", "preservative": "V"}


def compute_risk_flags(products: DataFrame) -> DataFrame:
    """Return every product with its risky ingredient count, matched risk terms and highest risk level."""
    terms = sorted(risk.term for risk in RISKS)
    risky_ingredients = F.filter(
        list_items("ingredients_list"),
        lambda item: reduce(operator.or_, map(item.contains, terms)),
    )
    ingredient = F.col("ingredient")
    flagged = (
        products.select(
            *PRODUCT_KEY_COLUMNS, F.explode_outer(risky_ingredients).alias("ingredient")
        )
        .distinct()
        .groupBy(*PRODUCT_KEY_COLUMNS)
        .agg(
            F.count(ingredient).alias("risky"),
            *(F.bool_or(ingredient.contains(term)).alias(term) for term in terms),
        )
    )
    risks_by_severity = sorted(
        RISKS, key=lambda risk: RISK_LEVELS.index(risk.level), reverse=True
    )
    return flagged.select(
        *PRODUCT_KEY_COLUMNS,
        F.col("risky").cast("int").alias("risky_ingredients"),
        F.concat_ws(",", *(F.when(F.col(term), term) for term in terms)).alias(
            "risk_terms"
        ),
        F.coalesce(
            *(F.when(F.col(risk.term), risk.level) for risk in risks_by_severity)
        ).alias("highest_risk"),
    )


def compute_revenue_at_risk(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate all sales by country and highest risk level, with each level's share of the country's revenue.

    The level is null for products without a risk term, and `UNLINKED` for those with no catalog match.
    """
    ingredients_text = F.lower("ingredients_list")
    severities = (
        F.when(ingredients_text.contains(risk.term), RISK_LEVELS.index(risk.level))
        for risk in RISKS
    )
    product_risks = products.groupBy(
        normalize_join_key("product_name").alias("product")
    ).agg(
        F.get(F.lit(list(RISK_LEVELS)), F.max(F.greatest(*severities))).alias(
            "highest_risk"
        )
    )
    product_sales = sales.groupBy(
        normalize_join_key("product").alias("product"), "country"
    ).agg(*sales_totals())
    country_revenue = F.sum("revenue").over(Window.partitionBy("country"))
    risk_level = (
        F.when(F.col("linked"), F.col("highest_risk"))
        .otherwise(UNLINKED)
        .alias("highest_risk")
    )
    sales_with_risk = product_sales.join(
        product_risks.withColumn("linked", F.lit(True)), "product", "left"
    )
    totals = sales_with_risk.groupBy("country", risk_level).agg(*rollup_sales_totals())
    return totals.withColumn(
        "revenue_share", F.try_divide(F.col("revenue").cast("double"), country_revenue)
    )


def find_regulated_ingredients(products: DataFrame, annexes: DataFrame) -> DataFrame:
    """Return one row per product, ingredient and matching annex, with the annex's strictest limit."""
    rules = (
        with_ingredient_key(annexes)
        .groupBy("ingredient", "annex")
        .agg(
            F.count_distinct("entry_no").cast("int").alias("entries"),
            F.min("max_percent").alias("strictest_percent"),
        )
        .withColumn("prohibited", F.col("annex") == PROHIBITED_ANNEX)
    )
    matches = lookup_join(
        explode_ingredients(products, *PRODUCT_KEY_COLUMNS), rules, ["ingredient"]
    )
    return matches.select(*PRODUCT_KEY_COLUMNS, *rules.columns).distinct()


def compute_recall_size(
    sales: DataFrame, products: DataFrame, annexes: DataFrame
) -> DataFrame:
    """Aggregate sales by country for each product that lists a prohibited substance."""
    ingredients = explode_ingredients(
        products, normalize_join_key("product_name").alias("product")
    )
    recalled_products = (
        lookup_join(ingredients, get_prohibited_substances(annexes), ["ingredient"])
        .groupBy("product")
        .agg(
            F.array_join(F.sort_array(F.collect_set("ingredient")), ",").alias(
                "substances"
            )
        )
    )
    product_sales = sales.groupBy(
        normalize_join_key("product").alias("product"), "country"
    ).agg(*sales_totals(), F.max("sale_date").alias("last_sale"))
    return product_sales.join(recalled_products, "product").select(
        "product", "country", "substances", "boxes", "revenue", "last_sale"
    )


def find_unlisted_additives(
    products: DataFrame, inventory: DataFrame, annexes: DataFrame
) -> DataFrame:
    """Find colorants and preservatives in use that are missing from the annex of permitted substances for their role."""
    required_annex = F.coalesce(
        *(
            F.when(F.col("role") == role, annex)
            for role, annex in PERMITTING_ANNEX.items()
        )
    )
    roles = (
        with_ingredient_key(inventory)
        .select("ingredient", F.explode(list_items("functions")).alias("role"))
        .filter(F.col("role").isin(*PERMITTING_ANNEX))
        .withColumn("annex", required_annex)
    )
    unlisted = roles.join(
        with_ingredient_key(annexes), ["ingredient", "annex"], "left_anti"
    ).distinct()
    return (
        lookup_join(
            explode_ingredients(products, "product_name", "brand"),
            unlisted,
            ["ingredient"],
        )
        .groupBy("ingredient", "role")
        .agg(
            F.count_distinct("product_name").alias("products"),
            F.count_distinct("brand").alias("brands"),
        )
    )
