"""Load inputs for the named queries from a built warehouse or directly from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.ingest.catalog import ANNEXES, CATALOG
from vitrine.ingest.files import read_landing
from vitrine.ingest.loader import LOG_TABLE, RAW_LAYER, read_raw, union_annexes
from vitrine.ingest.lookups import read_stored_lookup
from vitrine.models.sales import filter_valid_sales
from vitrine.operators.frames import literal_rows
from vitrine.plans.build import Project
from vitrine.plans.graph import build_model_plan
from vitrine.sources.tables import SCHEMAS, Sources, parquet_sources
from vitrine.storage.warehouse import Warehouse


def warehouse_sources(warehouse: Warehouse) -> Sources:
    """Return a reader for the source tables loaded into a warehouse and the files in its `landing` directory."""
    feeds = {feed.name: feed for feed in CATALOG}

    def read_source(name: str) -> DataFrame:
        if name in feeds:
            lineage_renames = {"_source_file": "source_file", "_loaded_at": "loaded_at"}
            return (
                read_raw(warehouse, feeds[name])
                .drop("_unreadable_numbers")
                .withColumnsRenamed(lineage_renames)
            )
        if name == "ingredient_annexes":
            return union_annexes(
                {feed.name: read_source(feed.name) for feed in ANNEXES}
            )
        if name == LOG_TABLE:
            return warehouse.table(RAW_LAYER, LOG_TABLE).read()
        if name == "landing_records":
            return read_landing(
                warehouse.spark, (warehouse.root / "landing").path, CATALOG
            )
        return read_stored_lookup(warehouse, name)

    return read_source


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a source table or model by name.

    If `data_dir` is a warehouse root, models are read as they were built. Otherwise it must contain the source
    tables as `<name>.parquet`, and models are returned as lazy plans over them.
    """
    if warehouse := _find_warehouse(spark, data_dir):
        return Project(warehouse_sources(warehouse), warehouse).read(name)
    return build_model_plan(parquet_sources(spark, data_dir), name)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unified product mart."""
    return load(spark, data_dir, "mart_unified_products")


def load_named_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load product names and ingredient lists from the mart, for callers that ignore duplicate rows.

    For these columns, brand matching only adds duplicates, so a mart computed here uses an empty brand mapping.
    """
    if _find_warehouse(spark, data_dir):
        mart = load_products(spark, data_dir)
    else:
        sources = parquet_sources(spark, data_dir)
        empty_mapping = literal_rows(spark, [], SCHEMAS["brand_mapping"])
        mart = build_model_plan(
            lambda name: empty_mapping if name == "brand_mapping" else sources(name),
            "mart_unified_products",
        )
    return mart.select("product_name", "ingredients_list")


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid sales records with typed columns."""
    return filter_valid_sales(load(spark, data_dir, "sales_data"))


def _find_warehouse(spark: SparkSession, data_dir: str) -> Warehouse | None:
    warehouse = Warehouse(spark, data_dir)
    return warehouse if warehouse.table(RAW_LAYER, LOG_TABLE).exists() else None
