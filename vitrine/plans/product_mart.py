"""Build the product mart in a single pass over the raw catalogs, without intermediate tables."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitrine.functions.lists import is_list
from vitrine.functions.numbers import parse_price, to_price
from vitrine.plans.graph import MARTS, build_model_plan
from vitrine.sources.tables import Sources
from vitrine.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_PRICED_TABLES = {
    "cosmetics_products": ("ingredients", to_price),
    "cosmetics_enrichment": ("ingredients", to_price),
    "skincare_products": ("clean_ingreds", parse_price),
    "skincare_enrichment": ("clean_ingreds", to_price),
}


def build_product_mart(
    sources: Sources, warehouse: Warehouse
) -> tuple[DataFrame, dict[str, int]]:
    """Overwrite the mart and return it, along with each source table's count of retained rows with unparseable prices.

    The counts are collected as observed metrics during the write, which avoids a second scan.
    """
    observations = {name: Observation() for name in _PRICED_TABLES}

    def read_with_metrics(name: str) -> DataFrame:
        if name not in _PRICED_TABLES:
            return sources(name)
        ingredients_column, price_parser = _PRICED_TABLES[name]
        is_unparseable = (
            F.isnotnull("price")
            & price_parser(F.col("price")).isNull()
            & is_list(ingredients_column)
        )
        return sources(name).observe(
            observations[name], F.count_if(is_unparseable).alias("rows")
        )

    mart = warehouse.table(MARTS.name, "mart_unified_products").replace(
        build_model_plan(read_with_metrics, "mart_unified_products")
    )
    unparseable_counts = {
        name: observation.get["rows"] for name, observation in observations.items()
    }
    log.info("unreadable prices: %s", unparseable_counts)
    return mart, unparseable_counts
