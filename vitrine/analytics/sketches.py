"""Approximate aggregations using mergeable, bounded-size sketches, where exact results would need a full shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.models.sales import sale_month

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
# A quantile's relative rank error is at most 1/2000.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def assortment_summaries(sales: DataFrame) -> DataFrame:
    """Count sales and build HyperLogLog sketches of products and sellers per country and month."""
    return sales.groupBy("country", sale_month()).agg(
        F.count("*").alias("sale_count"),
        _build_hll_sketch("product").alias("products"),
        _build_hll_sketch("sales_person").alias("sellers"),
    )


def estimate_assortment_breadth(summaries: DataFrame) -> DataFrame:
    """Estimate distinct product and seller counts at month, country and total level, using only the summaries."""
    return (
        summaries.rollup("country", "month")
        .agg(
            F.expr("decode(grouping_id(), 0, 'month', 1, 'country', 'total') AS level"),
            F.sum("sale_count").alias("sale_count"),
            *(
                _estimate_distinct_count(F.hll_union_agg(column)).alias(column)
                for column in ("products", "sellers")
            ),
        )
        .select("level", *summaries.columns)
    )


def estimate_box_price_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate quantiles of the price per box by country, plus an overall row with a null country."""
    estimates = F.percentile_approx(
        F.expr("double(amount) / boxes_shipped"),
        [*QUANTILES.values()],
        QUANTILE_ACCURACY,
    )
    return (
        sales.filter("boxes_shipped > 0")
        .rollup("country")
        .agg(F.count("*").alias("sale_count"), estimates.alias("estimates"))
        .select(
            "country",
            "sale_count",
            *(F.col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def _build_hll_sketch(column: str) -> Column:
    # The sketch ignores empty strings, so prefix each value with a character. Nulls stay null.
    return F.hll_sketch_agg(F.concat(F.lit("="), column), SKETCH_PRECISION)


def _estimate_distinct_count(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. Union it with itself to make it order-independent.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
