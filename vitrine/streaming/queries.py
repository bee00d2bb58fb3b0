"""Entry points that backfill each streaming job from a folder of source tables into a scratch warehouse."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans.inputs import load
from vitrine.storage.warehouse import Warehouse
from vitrine.streaming.backfill import backfill
from vitrine.streaming.job import StreamJob
from vitrine.streaming.listings import PriceAlerts, ProhibitedAlerts
from vitrine.streaming.sales import (
    DailySales,
    DeliveryScorecard,
    SalesMart,
    DeduplicatedSales,
)


def stream_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming sales to the sales mart."""
    return _run_backfill(spark, data_dir, SalesMart)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals per country, tracking late-arriving sales separately."""
    return _run_backfill(spark, data_dir, DailySales)


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales that are redelivered within 30 days."""
    return _run_backfill(spark, data_dir, DeduplicatedSales)


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a data quality scorecard for each incoming sales file."""
    return _run_backfill(spark, data_dir, DeliveryScorecard)


def stream_prohibited_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a prohibited substance first appears in a cosmetics listing."""
    annexes_df = load(spark, data_dir, "ingredient_annexes")
    return _run_backfill(spark, data_dir, partial(ProhibitedAlerts, annexes=annexes_df))


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a shop listing's price changes by at least 10%."""
    return _run_backfill(spark, data_dir, PriceAlerts)


def _run_backfill(
    spark: SparkSession, data_dir: str, job_factory: Callable[[Warehouse], StreamJob]
) -> DataFrame:
    job = job_factory(Warehouse.scratch(spark))
    return backfill(job, load(spark, data_dir, job.source))
