"""Analytics queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.analytics import (
    claims,
    concentration,
    launches,
    pricing,
    regulation,
    sales,
    sketches,
    skin,
)
from vitrine.incremental.history import detect_reformulations
from vitrine.operators.frames import union_by_name
from vitrine.plans.inputs import load, load_named_lists, load_products, load_sales
from vitrine.storage.warehouse import Warehouse


def premium_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ingredients by mean product price and flag the top decile."""
    return pricing.rank_by_price(load_products(spark, data_dir))


def premium_count_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how product price correlates with the number of premium ingredients."""
    return pricing.summarize_price_by_premium_count(load_products(spark, data_dir))


def high_price_product_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingredients of products in the top price decile."""
    return pricing.find_high_price_ingredients(load_products(spark, data_dir))


def category_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price quantiles for each harmonised category."""
    return pricing.compute_price_bands(_load_labelled_prices(spark, data_dir))


def brand_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's price index relative to comparable products."""
    return pricing.compute_brand_price_index(_load_labelled_prices(spark, data_dir))


def launch_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist ingredients for the next launch: highly rated, priced above the category mean and still uncommon."""
    return pricing.find_launch_candidates(
        load(spark, data_dir, "int_cosmetics_pre_mart")
    )


def top_ranked_ingredients_by_skin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ingredients of top-rated products for sensitive skin with those for oily skin."""
    return skin.compare_top_ingredients(
        load(spark, data_dir, "int_cosmetics_enrichment")
    )


def skin_type_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product ratings and prices by target skin type."""
    return skin.rank_by_skin_type(load(spark, data_dir, "int_cosmetics_enrichment"))


def skin_type_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales by target skin type and rating band."""
    return skin.sales_by_skin_type(
        load_sales(spark, data_dir), load(spark, data_dir, "int_cosmetics_enrichment")
    )


def advertised_ingredient_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the list position of each ingredient advertised in a product name."""
    return claims.get_advertised_positions(load_products(spark, data_dir))


def ingredient_mean_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean list position of advertised ingredients."""
    return claims.compute_mean_positions(load_products(spark, data_dir))


def advertised_ingredient_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose name mentions a registered substance that they do not contain."""
    return claims.find_missing_ingredients(
        load_named_lists(spark, data_dir), load(spark, data_dir, "ingredient_inventory")
    )


def ingredient_concentration_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingredient concentrations to assess advertising claims and likely regulatory limit breaches."""
    annexes = load(spark, data_dir, "ingredient_annexes")
    return concentration.estimate_concentrations(
        load_products(spark, data_dir), annexes
    )


def product_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products that contain ingredients of concern, with their highest risk level."""
    return regulation.compute_risk_flags(load_products(spark, data_dir))


def sales_by_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's share of revenue from products with ingredients of concern."""
    return regulation.compute_revenue_at_risk(
        load_sales(spark, data_dir), load_named_lists(spark, data_dir)
    )


def regulated_ingredient_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every product's ingredients in the four regulatory annexes."""
    return regulation.find_regulated_ingredients(
        load_products(spark, data_dir), load(spark, data_dir, "ingredient_annexes")
    )


def prohibited_product_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall size for products that list a prohibited substance."""
    annexes = load(spark, data_dir, "ingredient_annexes")
    return regulation.compute_recall_size(
        load_sales(spark, data_dir), load_named_lists(spark, data_dir), annexes
    )


def unlisted_colorants_preservatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find colorants and preservatives in use that are not listed as permitted."""
    inventory = load(spark, data_dir, "ingredient_inventory")
    annexes = load(spark, data_dir, "ingredient_annexes")
    return regulation.find_unlisted_additives(
        load_products(spark, data_dir), inventory, annexes
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by country, product and month, with all subtotals."""
    return sales.rollup(load_sales(spark, data_dir))


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's monthly revenue month over month and year over year."""
    return sales.compute_monthly_growth(load_sales(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each country's ten best-selling products per year."""
    return sales.get_top_products(load_sales(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue share."""
    return sales.classify_by_revenue(load_sales(spark, data_dir))


def sales_person_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers in each quarter."""
    return sales.rank_sellers(load_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate for each product how order size responds to the price per box."""
    return sales.elasticity(load_sales(spark, data_dir))


def approx_assortment_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per country and month, and use them to estimate distinct product and seller counts."""
    table = Warehouse.scratch(spark).table("marts", "assortment_summaries")
    return sketches.estimate_assortment_breadth(
        table.replace(sketches.assortment_summaries(load_sales(spark, data_dir)))
    )


def approx_box_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the price paid per box, by country and overall."""
    return sketches.estimate_box_price_quantiles(load_sales(spark, data_dir))


def _load_labelled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    catalogs = (
        load(spark, data_dir, model)
        for model in ("int_cosmetics_pre_mart", "int_skincare_pre_mart")
    )
    return union_by_name(
        catalog.select("source", "brand", "label_mapped", "price")
        for catalog in catalogs
    )


def ingredient_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which ingredients gain or lose share among newly listed products from half-year to half-year."""
    return launches.compute_ingredient_trends(*_load_catalogs(spark, data_dir))


def launch_cohort_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly sales for each cohort of products launched in the same month."""
    return launches.compute_cohort_sales(
        *_load_catalogs(spark, data_dir), load_sales(spark, data_dir)
    )


def reformulation_sales_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's sales lift after reformulation, relative to the rest of the market."""
    changes = detect_reformulations(load(spark, data_dir, "cosmetics_products"))
    return launches.compute_reformulation_impact(changes, load_sales(spark, data_dir))


def _load_catalogs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "cosmetics_products"), load(
        spark, data_dir, "skincare_products"
    )
