"""Source table schemas and readers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

Sources = Callable[[str], DataFrame]
"""A callable that returns a source table by name, such as `spark.table` or the result of `parquet_sources`."""

COSMETICS_SCHEMA = (
    "label string, brand string, name string, price double, rank double, ingredients string, "
    "combination bigint, dry bigint, normal bigint, oily bigint, sensitive bigint"
)
SKINCARE_SCHEMA = "product_name string, product_url string, product_type string, clean_ingreds string, price string"
SALES_SCHEMA = "sales_person string, country string, product string, date string, amount double, boxes_shipped bigint"
INVENTORY_SCHEMA = (
    "ref_no bigint, inci_name string, registry_no string, description string, restriction string, "
    "functions string, update_date string"
)
ANNEX_SCHEMA = "entry_no string, inci_name string, ref_no bigint, max_percent double, conditions string"
LINEAGE_SCHEMA = "source_file string, loaded_at timestamp"

SCHEMAS = {
    "cosmetics_products": f"{COSMETICS_SCHEMA}, {LINEAGE_SCHEMA}",
    "skincare_products": f"{SKINCARE_SCHEMA}, {LINEAGE_SCHEMA}",
    "sales_data": f"{SALES_SCHEMA}, {LINEAGE_SCHEMA}",
    "cosmetics_enrichment": COSMETICS_SCHEMA,
    "skincare_enrichment": (
        "product_name string, brand string, product_type string, clean_ingreds string, price double, product_url string"
    ),
    "sales_enrichment": SALES_SCHEMA,
    "brand_mapping": "pattern string, brand string",
    "label_mapping": "source string, raw string, standard string",
    "ingredient_inventory": INVENTORY_SCHEMA,
    "ingredient_annexes": f"annex string, {ANNEX_SCHEMA}",
    "landing_records": "feed string, file_name string, record_no bigint, record_text string",
    "ingestion_log": (
        "id bigint, table_name string, source_file string, rows_loaded int, status string, error_message string, "
        "loaded_at timestamp"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def parquet_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Return a callable that reads source tables from `data_dir` by name."""
    return partial(read_table, spark, data_dir)
