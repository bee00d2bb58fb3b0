"""Audits for sales that pass validation but may still be incorrect."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_day
from vitrine.functions.numbers import AMOUNT_TYPE
from vitrine.functions.text import normalize_join_key
from vitrine.models.sales import money_sum
from vitrine.operators.frames import repartition_by_keys
from vitrine.operators.joins import lookup_join
from vitrine.operators.quantiles import (
    discrete_quantile,
    build_histogram,
    interpolated_quantiles,
)
from vitrine.storage.scratch import materialize

DELAY_QUANTILES = {
    "p50_days": Fraction(1, 2),
    "p95_days": Fraction(19, 20),
    "p99_days": Fraction(99, 100),
}


def find_orphan_products(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Find sold products with no exact catalog match; `fixable` if only case or surrounding whitespace differs."""
    product_sales_df = sales_df.groupBy("product").agg(
        F.count("*").alias("sale_count"),
        money_sum("amount").alias("revenue"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    catalog_names_df = materialize(
        products_df.select(F.col("product_name").alias("product")).dropna().distinct()
    )
    join_keys_df = catalog_names_df.select(
        normalize_join_key("product").alias("link")
    ).distinct()
    return (
        product_sales_df.join(catalog_names_df, "product", "left_anti")
        .join(join_keys_df, normalize_join_key("product") == F.col("link"), "left")
        .select(*product_sales_df.columns, F.isnotnull("link").alias("fixable"))
    )


def find_box_price_outliers(
    sales_df: DataFrame, factor: int = 5, min_sales: int = 10
) -> DataFrame:
    """Find sales whose price per box is more than `factor` times above or below their product's exact median."""
    # Round half up in integer cents, because decimal division followed by a cast to cents would round twice.
    cents = F.expr("(bigint(amount * 200) div boxes_shipped + 1) div 2")
    box_prices_df = sales_df.filter("boxes_shipped > 0").select(
        "product",
        "country",
        "sale_date",
        "amount",
        "boxes_shipped",
        (cents * F.expr("0.01")).cast(AMOUNT_TYPE).alias("box_price"),
    )
    histogram_df = build_histogram(box_prices_df, ["product"], "box_price")
    medians_df = materialize(
        discrete_quantile(histogram_df, ["product"], Fraction(1, 2), "usual_price")
    )
    eligible_medians_df = medians_df.filter(F.col("n") >= min_sales).drop("n")
    price = F.col("box_price")
    median_price = F.col("usual_price")
    return lookup_join(
        box_prices_df,
        eligible_medians_df,
        ["product"],
        counts=medians_df.select("product", "n"),
    ).filter((price > median_price * factor) | (price * factor < median_price))


def find_double_counted_sales(feed_df: DataFrame, manual_df: DataFrame) -> DataFrame:
    """Find manually entered sales also in the feed, and so duplicated in enriched sales, with counts per source."""
    sale_columns = manual_df.columns
    tagged_df = manual_df.withColumn("by_hand", F.lit(True)).union(
        feed_df.select(*sale_columns, F.lit(False))
    )
    count_exprs = F.count_if("by_hand").alias("hand_kept_rows"), F.count_if(
        ~F.col("by_hand")
    ).alias("delivered_rows")
    partitioned_df = repartition_by_keys(
        tagged_df.withColumn("_hash", F.hash(*sale_columns)),
        ["_hash"],
        tagged_df.count(),
    )
    return (
        partitioned_df.groupBy("_hash", *sale_columns)
        .agg(*count_exprs)
        .filter("hand_kept_rows > 0 AND delivered_rows > 0")
        .drop("_hash")
    )


def compute_arrival_delays(sales_df: DataFrame) -> DataFrame:
    """Compute per-country quantiles of the days from sale to load, used to set the cutoff for late-arriving data."""
    delays_df = sales_df.withColumn(
        "days", F.datediff(utc_day("loaded_at"), "sale_date")
    )
    quantiles_df = interpolated_quantiles(
        build_histogram(delays_df, ["country"], "days"), ["country"], DELAY_QUANTILES
    )
    return quantiles_df.selectExpr(
        "country", "n AS sale_count", *DELAY_QUANTILES, "highest AS max_days"
    )
