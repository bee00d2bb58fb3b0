"""Streaming jobs for incoming sales."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.functions.dates import MICROS_PER_HOUR, micros_between, parse_day, utc_day
from vitrine.incremental.merges import merge_totals
from vitrine.models.sales import (
    money_sum,
    sale_month,
    rollup_sales_totals,
    filter_valid_sales,
)
from vitrine.operators.frames import repartition_by_keys
from vitrine.session import run_concurrently
from vitrine.storage.warehouse import Warehouse
from vitrine.streaming.job import LIVE_NAMESPACE, StreamJob


class SalesMart(StreamJob):
    """Append every incoming sale to the mart. A batch replayed after a crash overwrites its earlier output."""

    name = "mart_sales"
    source = "sales_data"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        mart_df = stream_df.selectExpr(
            "country",
            "product",
            "date",
            "amount AS price",
            "boxes_shipped",
            "source_file",
        )
        return mart_df.writeStream.foreachBatch(self.table.append)


class DailySales(StreamJob):
    """Maintain totals per day and country. Sales arriving over 7 days late are counted and stored separately.

    Lateness is based on each sale's own load time. A watermark would drop late sales and make the
    totals depend on micro-batch boundaries.
    """

    name = "daily_sales"
    source = "sales_data"
    open_days = 7

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_late = F.datediff(utc_day("loaded_at"), "sale_date") > self.open_days
        return (
            filter_valid_sales(stream_df)
            .withColumn("late", is_late)
            .writeStream.foreachBatch(self._apply)
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("month")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["sale_date", "country", "month"]
        late_aggs = [
            F.sum("late_count").alias("late_count"),
            money_sum("late_revenue").alias("late_revenue"),
        ]
        aggs = [*rollup_sales_totals(), *late_aggs]
        measures_df = batch_df.withColumn("month", sale_month()).selectExpr(
            *keys,
            "if(late, 0, 1) AS sale_count",
            "if(late, 0, boxes_shipped) AS boxes",
            "if(late, 0, amount) AS revenue",
            "if(late, 1, 0) AS late_count",
            "if(late, amount, 0) AS late_revenue",
        )
        totals_df = measures_df.groupBy(*keys).agg(*aggs)
        late_df = batch_df.filter("late").drop("late")
        run_concurrently(
            self.warehouse.spark,
            [
                lambda: merge_totals(
                    self.table, totals_df, keys, aggs, batch_id, partition_by="month"
                ),
                lambda: self.warehouse.table(LIVE_NAMESPACE, "late_sales").append(
                    late_df, batch_id
                ),
            ],
        )


class DeduplicatedSales(StreamJob):
    """Drop a sale if an identical one arrived in the previous 30 days, even if that one was also dropped.

    The last 30 days of arrivals are held in a state table partitioned by load day. Each batch rewrites only its own
    days and the cutoff day, and evicts older partitions. Expiry uses the rows' load time, never wall-clock time.
    """

    name = "unique_sales"
    source = "sales_data"
    quiet_hours = 720
    sale = ("sales_person", "country", "product", "date", "amount", "boxes_shipped")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.recent = warehouse.table(LIVE_NAMESPACE, "recent_arrivals")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sales_df = stream_df.select(
            *self.sale, "loaded_at", utc_day("loaded_at").alias("load_day")
        )
        return sales_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.recent.has_applied(batch_id):
            return
        state_df = self.recent.read() if self.recent.exists() else batch_df.limit(0)
        ttl_micros = self.quiet_hours * MICROS_PER_HOUR
        loaded_at_micros = F.unix_micros("loaded_at")
        sale_window = Window.partitionBy("sale_hash", *self.sale).orderBy("loaded_at")
        gap_micros = micros_between(F.lag("loaded_at").over(sale_window), "loaded_at")
        min_day, max_micros, row_count = batch_df.select(
            F.min("load_day"), F.max(loaded_at_micros), F.count("*")
        ).first()
        row_count += state_df.count()
        union_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            state_df.withColumn("is_new", F.lit(False))
        )
        deduplicated_df = (
            repartition_by_keys(
                union_df.withColumn("sale_hash", F.hash(*self.sale)),
                ["sale_hash"],
                row_count,
            )
            .groupBy("sale_hash", *self.sale, "loaded_at")
            .agg(F.bool_and("is_new").alias("is_new"))
            .withColumn("gap", gap_micros)
            .filter(f"is_new AND (gap IS NULL OR gap > {ttl_micros})")
        )
        # Commit sales before state. After a crash in between, the retry recomputes and overwrites the same sales.
        self.table.append(deduplicated_df.select(*self.sale, "loaded_at"), batch_id)

        if max_micros is not None:
            cutoff_day = date(1970, 1, 1) + timedelta(
                microseconds=max_micros - ttl_micros
            )
            affected_df = state_df.filter(
                (F.col("load_day") >= min_day) | (F.col("load_day") == cutoff_day)
            )
            retained_df = batch_df.unionByName(affected_df).filter(
                loaded_at_micros >= max_micros - ttl_micros
            )
            retained_df = (
                repartition_by_keys(
                    retained_df.withColumn("row_hash", F.hash("*")),
                    ["row_hash"],
                    row_count,
                )
                .distinct()
                .drop("row_hash")
            )
            self.recent.replace_partitions(
                retained_df,
                "load_day",
                batch_id,
                keep=lambda day: day > cutoff_day.isoformat(),
            )


class DeliveryScorecard(StreamJob):
    """Count the rows that fail data quality checks in each source file. A file passes if at most 5% of rows fail."""

    name = "delivery_scorecard"
    source = "sales_data"
    faults = {
        "null_rows": "country IS NULL OR product IS NULL OR amount IS NULL OR boxes_shipped IS NULL",
        "negative_rows": "amount < 0 OR boxes_shipped < 0",
        "bad_date_rows": "day IS NULL",
        "future_rows": "day > load_day",
    }

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        rules = {
            "row_count": "true",
            **self.faults,
            "failing_rows": " OR ".join(self.faults.values()),
        }
        flags_df = stream_df.withColumns(
            {"day": parse_day(F.col("date")), "load_day": utc_day("loaded_at")}
        ).selectExpr(
            "source_file",
            "day AS max_date",
            *(f"if({rule}, 1, 0) AS {name}" for name, rule in rules.items()),
        )
        aggs = [
            *(F.sum(name).alias(name) for name in rules),
            F.max("max_date").alias("max_date"),
            F.expr("sum(failing_rows) * 20 <= sum(row_count) AS passed"),
        ]

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            merge_totals(
                self.table,
                batch_df.groupBy("source_file").agg(*aggs),
                ["source_file"],
                aggs,
                batch_id,
            )

        return flags_df.writeStream.foreachBatch(merge_batch)
