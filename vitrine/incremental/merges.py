"""Incremental merges that read only the incoming batch and the target table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.models.sales import (
    sale_month,
    sales_totals,
    rollup_sales_totals,
    filter_valid_sales,
)
from vitrine.session import run_concurrently
from vitrine.storage.scratch import cached
from vitrine.storage.warehouse import BatchId, Table, Warehouse

# Tie-breakers, in order, for catalog rows with the same load time. Higher values take precedence; nulls rank lowest.
CATALOG_PRECEDENCE = ("price", "rank", "label", "ingredients")


def merge_totals(
    table: Table,
    batch_totals: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    batch_id: BatchId,
    partition_by: str | None = None,
) -> None:
    """Merge a batch's totals into the target table exactly once, even if the batch is replayed.

    The batch ID and data are committed atomically, so an interrupted run cannot lose or double-count the batch.
    With `partition_by`, a low-cardinality key such as the month, only the affected partitions are overwritten.
    """
    if table.has_applied(batch_id):
        return

    def write_totals(df: DataFrame) -> None:
        if partition_by:
            table.replace_partitions(df, partition_by, batch_id)
        else:
            table.replace(df, batch=batch_id)

    if not table.exists():
        write_totals(batch_totals)
        return
    with cached(batch_totals):
        existing_df = table.read()
        if partition_by:
            affected_partitions = [
                row[0] for row in batch_totals.select(partition_by).distinct().collect()
            ]
            existing_df = existing_df.filter(
                F.col(partition_by).isin(affected_partitions)
            )
        write_totals(
            batch_totals.unionByName(existing_df).groupBy(*keys).agg(*agg_exprs)
        )


class MonthlySales:
    """Sales totals by month, country and product. Late-arriving sales restate the month of their sale date."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("marts", "monthly_sales")

    def merge(self, raw_sales: DataFrame, batch_id: str) -> None:
        totals_df = (
            filter_valid_sales(raw_sales)
            .groupBy(sale_month(), "country", "product")
            .agg(
                *sales_totals(),
                F.lit(1).alias("batches"),
                F.max("loaded_at").alias("last_loaded_at")
            )
        )
        agg_exprs = [
            *rollup_sales_totals(),
            F.sum("batches").cast("int").alias("batches"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        ]
        merge_totals(
            self.table,
            totals_df,
            ["month", "country", "product"],
            agg_exprs,
            batch_id,
            partition_by="month",
        )


class CurrentCatalog:
    """The latest cosmetics listing per brand and name, maintained by upsert.

    Merges use only min and max aggregations, so they are idempotent and independent of batch order.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("marts", "current_cosmetics")
        self.quarantine = warehouse.table("quarantine", "cosmetics_listings")

    def merge(self, listings: DataFrame, batch_id: str) -> None:
        candidates_df = listings.dropna(subset=["brand", "name"]).selectExpr(
            "brand",
            "name",
            *CATALOG_PRECEDENCE,
            "loaded_at AS first_loaded_at",
            "loaded_at AS last_loaded_at"
        )
        if self.table.exists():
            candidates_df = candidates_df.unionByName(self.table.read())
        merged_df = (
            candidates_df.groupBy("brand", "name")
            .agg(
                F.max(F.struct("last_loaded_at", *CATALOG_PRECEDENCE)).alias("latest"),
                F.min("first_loaded_at").alias("first_loaded_at"),
            )
            .select(
                "brand",
                "name",
                "latest.label",
                "latest.price",
                "latest.rank",
                "latest.ingredients",
                "first_loaded_at",
                "latest.last_loaded_at",
            )
        )
        null_key_df = listings.filter("brand IS NULL OR name IS NULL")
        run_concurrently(
            listings.sparkSession,
            [
                lambda: self.table.replace(merged_df, batch=batch_id),
                lambda: self.quarantine.append(null_key_df, batch_id),
            ],
        )
