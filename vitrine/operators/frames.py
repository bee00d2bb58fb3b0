"""Helpers for creating, unioning, sizing and repartitioning DataFrames."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

SPREAD_BELOW_BYTES = 256 << 20
SPREAD_BYTES_PER_TASK = 128 << 10
MIN_REPARTITION_ROWS = 10_000
MOST_DEALT_ROWS = 500_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def literal_rows(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a local relation from a few constant rows. It needs no Python worker and has a known size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and assumes no rows are filtered out."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_decoded_bytes(df: DataFrame) -> int:
    """Measure the approximate in-memory size: eight bytes per value, plus the string length of non-numeric values."""
    strings = (
        df[i].cast("string")
        for i, field in enumerate(df.schema)
        if not isinstance(field.dataType, NumericType)
    )
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(col)) for col in strings),
        F.lit(8 * len(df.columns)).cast("long"),
    )
    return df.select(F.sum(row_bytes)).collect()[0][0] or 0


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A well-compressed file with one or two row groups is read by only one or two tasks. Larger inputs already have
    enough splits and are never shuffled here.
    """
    size_bytes = estimate_plan_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // SPREAD_BYTES_PER_TASK,
    )
    if size_bytes > SPREAD_BELOW_BYTES or num_partitions <= max(
        1, len(df.inputFiles())
    ):
        return df
    return df.repartition(num_partitions)


def choose_num_partitions(spark: SparkSession, held_rows: int) -> int:
    """Choose a partition count that bounds rows per partition, with at least one per core unless rows are few."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, held_rows // MIN_REPARTITION_ROWS
    )
    return max(math.ceil(held_rows / MOST_DEALT_ROWS), parallelism, 1)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], held_rows: int
) -> DataFrame:
    """Repartition by `keys` before an aggregation, window or join on them that holds `held_rows` rows in total.

    Spark sizes tasks by compressed bytes, and partially aggregates each input split in memory even when keys are
    nearly unique. Here the partition count scales with the row count, which bounds memory per task. A key is never
    split across partitions.

    Spark shuffles again to group by a floating-point key, so partition by a hash of such keys and also group by it.
    """
    return rows.repartition(choose_num_partitions(rows.sparkSession, held_rows), *keys)
