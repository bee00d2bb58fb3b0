"""Sales star schema: the fact table and its four dimensions.

Surrogate keys are hashes of the natural keys. They need no lookup or global sequence, so the fact table is built
without a join, and keys stay stable when rows are added.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.dimensional.integrity import check_keys
from vitrine.functions.keys import surrogate_key
from vitrine.models.sales import sales_totals
from vitrine.operators.frames import choose_num_partitions
from vitrine.operators.joins import lookup_join
from vitrine.session import run_concurrently
from vitrine.storage.scratch import cached
from vitrine.storage.warehouse import Warehouse

LAYER = "marts"
FACT_TABLE = "fact_sales"
MEASURES = ("sale_count", "boxes", "revenue")
NATURAL_KEY_COLUMNS = {
    "date": "sale_date",
    "country": "country",
    "product": "product",
    "sales_person": "sales_person",
}


def build_star(sales: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite `fact_sales`, partitioned by month, and the `dim_` tables, then validate their keys.

    Sales are range-partitioned by month and product before the wide surrogate keys are added. This single shuffle
    serves both the aggregation and the partitioned write, and clusters rows by product so its key compresses well.
    """
    grain_columns = ["month_key", "product", "sale_date", "country", "sales_person"]
    sales_with_month_df = sales.withColumn(
        "month_key", F.expr("year(sale_date) * 100 + month(sale_date)")
    )
    partitioned_df = sales_with_month_df.repartitionByRange(
        choose_num_partitions(warehouse.spark, sales.count()), *grain_columns
    )
    with cached(
        partitioned_df.groupBy(*grain_columns)
        .agg(*sales_totals())
        .sortWithinPartitions(*grain_columns[:2])
    ) as totals_df:
        fact_df = totals_df.select(
            *map(_key, NATURAL_KEY_COLUMNS), *MEASURES, "month_key"
        )
        stored_fact_df = warehouse.table(LAYER, FACT_TABLE).replace_sorted(
            fact_df, "month_key"
        )
        jobs = [
            partial(_store_dimension, totals_df, warehouse, name)
            for name in NATURAL_KEY_COLUMNS
        ]
        dim_dfs = run_concurrently(warehouse.spark, jobs)
    check_keys(
        {f"{name}_key": dim_df for name, dim_df in zip(NATURAL_KEY_COLUMNS, dim_dfs)},
        stored_fact_df,
    )


def read_star(warehouse: Warehouse) -> DataFrame:
    """Read the fact table and join each dimension to add its natural key."""
    fact_df = warehouse.table(LAYER, FACT_TABLE).read().drop("month_key")
    fact_columns = fact_df.columns
    # Join dimensions that may be too large to broadcast first, while the rows to shuffle are still narrow.
    for name in ("product", "sales_person", "date", "country"):
        fact_df = join_dimension(fact_df, warehouse, name, NATURAL_KEY_COLUMNS[name])
    return fact_df.select(*NATURAL_KEY_COLUMNS.values(), *fact_columns)


def join_dimension(
    facts: DataFrame, warehouse: Warehouse, name: str, *columns: str
) -> DataFrame:
    """Join the given columns of a stored dimension onto fact rows."""
    join_key = f"{name}_key"
    dim_df = warehouse.table(LAYER, f"dim_{name}").read()
    key_counts_df = None if name == "date" else dim_df.select(join_key, "fact_rows")
    return lookup_join(
        facts,
        dim_df.select(join_key, *columns),
        [join_key],
        counts=key_counts_df,
        salt=F.xxhash64(*facts.columns),
    )


def _store_dimension(grain: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Overwrite a dimension table. All except `dim_date` include `fact_rows`, so later joins can detect hot keys."""
    natural_keys_df = grain.select(NATURAL_KEY_COLUMNS[name])
    dim_df = (
        _build_calendar(natural_keys_df)
        if name == "date"
        else natural_keys_df.groupBy(name).agg(F.count("*").alias("fact_rows"))
    )
    return warehouse.table(LAYER, f"dim_{name}").replace(dim_df.select(_key(name), "*"))


def _key(dimension: str) -> Column:
    return surrogate_key(NATURAL_KEY_COLUMNS[dimension]).alias(f"{dimension}_key")


def _build_calendar(sale_dates: DataFrame) -> DataFrame:
    """Generate one row per day from the earliest to the latest sale date, with Monday as weekday 1."""
    return sale_dates.select(
        F.explode(F.sequence(F.min("sale_date"), F.max("sale_date"))).alias("sale_date")
    ).selectExpr(
        "sale_date",
        "year(sale_date) AS year",
        "month(sale_date) AS month",
        "weekday(sale_date) + 1 AS weekday",
    )
