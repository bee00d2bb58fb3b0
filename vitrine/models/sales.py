"""Validation rules for raw sales, and the typed sales used by all downstream sales analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import parse_day, utc_day
from vitrine.functions.numbers import AMOUNT_TYPE, REVENUE_TYPE
from vitrine.session import run_concurrently
from vitrine.storage.warehouse import Warehouse

AMOUNT_LIMIT = 1e10


def reject_reason() -> Column:
    """Return the first validation rule that a raw sale fails, or null if it is valid."""
    has_missing_field = "country IS NULL OR product IS NULL OR date IS NULL OR amount IS NULL OR boxes_shipped IS NULL"
    sale_date = parse_day(F.col("date"))
    return (
        F.when(F.expr(has_missing_field), "missing_field")
        .when(sale_date.isNull(), "bad_date")
        .when(sale_date > utc_day("loaded_at"), "future_date")
        .when(~_amount_in_range(), "bad_amount")
        .when(F.col("boxes_shipped") < 0, "negative_boxes")
    )


def filter_valid_sales(raw: DataFrame) -> DataFrame:
    """Return sales with no `reject_reason`, with a typed `sale_date` and the amount rounded to cents.

    The rules are repeated here as simple predicates so that they can be pushed down to the Parquet scan.
    """
    return (
        raw.filter("country IS NOT NULL AND product IS NOT NULL AND boxes_shipped >= 0")
        .filter(_amount_in_range() & (parse_day(F.col("date")) <= utc_day("loaded_at")))
        .withColumns(
            {
                "date": F.col("date").try_cast("date"),
                "amount": F.col("amount").try_cast(AMOUNT_TYPE),
            }
        )
        .withColumnRenamed("date", "sale_date")
    )


def sale_month() -> Column:
    """Truncate `sale_date` to the first day of its month."""
    return F.trunc("sale_date", "month").alias("month")


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of cent-precision amounts."""
    return F.sum(amount).cast(REVENUE_TYPE)


def sales_totals() -> list[Column]:
    """Return the additive measures of typed sales: sale count, boxes and revenue."""
    return [
        F.count("*").alias("sale_count"),
        F.sum("boxes_shipped").alias("boxes"),
        money_sum("amount").alias("revenue"),
    ]


def rollup_sales_totals() -> list[Column]:
    """Return aggregations that roll up partial `sales_totals` into the same measures."""
    return [
        F.sum("sale_count").alias("sale_count"),
        F.sum("boxes").alias("boxes"),
        money_sum("revenue").alias("revenue"),
    ]


def split_sales(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid sales partitioned by month and quarantine the rest as is; return their union, cast where possible."""
    valid = filter_valid_sales(raw).withColumn("month", sale_month())
    rejected = raw.withColumn("reject_reason", reject_reason()).filter(
        "reject_reason IS NOT NULL"
    )
    stored, quarantined = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table("intermediate", "sales_typed").replace(
                valid, partition_by="month"
            ),
            lambda: warehouse.table("quarantine", "sales").replace(rejected),
        ],
    )
    amount = F.col("amount")
    typed_rejects = quarantined.withColumns(
        {
            "sale_date": parse_day(F.col("date")),
            "amount": F.when(
                F.abs(amount) < AMOUNT_LIMIT, amount.try_cast(AMOUNT_TYPE)
            ),
        }
    )
    return stored.unionByName(typed_rejects, allowMissingColumns=True).select(
        "sales_person",
        "country",
        "product",
        "sale_date",
        "amount",
        "boxes_shipped",
        "source_file",
        "reject_reason",
    )


def _amount_in_range() -> Column:
    return (F.col("amount") >= 0) & (F.col("amount") < AMOUNT_LIMIT)
