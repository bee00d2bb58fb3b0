"""Ingestion jobs and reports over a folder of source tables. All writes go to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.ingest import catalog, monitoring
from vitrine.ingest.drift import detect_schema_drift
from vitrine.ingest.files import infer_schemas
from vitrine.ingest.loader import ingest, load_annexes, load_feeds
from vitrine.plans.inputs import load
from vitrine.storage.warehouse import Warehouse


def raw_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every catalogued landing file into the raw layer, and return the run's log."""
    run = ingest(load(spark, data_dir, "landing_records"), Warehouse.scratch(spark))
    return run.attempts.select(
        "table_name", "source_file", "rows_loaded", "status", "error_message"
    )


def raw_all_columns_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files with all source columns, and report each file's unknown and missing columns."""
    run = ingest(
        load(spark, data_dir, "landing_records"),
        Warehouse.scratch(spark),
        with_risk_table=False,
    )
    return detect_schema_drift(run.require_stored())


def sales_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files, which have schema drift, and return the raw table."""
    return _load_feed(spark, data_dir, catalog.SALES)


def cosmetics_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cosmetics files, whose quoted fields contain commas and line breaks, and return the raw table."""
    return _load_feed(spark, data_dir, catalog.COSMETICS)


def skincare_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the skincare files as string columns, and return the raw table."""
    return _load_feed(spark, data_dir, catalog.SKINCARE)


def inventory_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the substance inventory, dropping individual malformed records, and return the raw table."""
    return _load_feed(spark, data_dir, catalog.INVENTORY)


def annex_exports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports of the four regulatory annexes, and return their rows."""
    return load_annexes(
        load(spark, data_dir, "landing_records"), Warehouse.scratch(spark)
    )


def file_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landing file's schema, and flag type drift between files of the same feed."""
    return infer_schemas(load(spark, data_dir, "landing_records"), catalog.CATALOG)


def ingestion_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the ingestion log per office and day."""
    return monitoring.summarize_runs(load(spark, data_dir, "ingestion_log"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sources that are stale because their loads are repeatedly skipped or fail."""
    return monitoring.compute_freshness(load(spark, data_dir, "ingestion_log"))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads that replaced a table with far fewer or far more rows than usual."""
    return monitoring.detect_volume_anomalies(load(spark, data_dir, "ingestion_log"))


def _load_feed(spark: SparkSession, data_dir: str, feed: catalog.Feed) -> DataFrame:
    records_df = load(spark, data_dir, "landing_records")
    return load_feeds(records_df, Warehouse.scratch(spark), [feed])[feed.name]
