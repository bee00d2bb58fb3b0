"""Equi-joins between a large table with potentially skewed keys and a lookup table."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.frames import measure_decoded_bytes, estimate_plan_bytes
from vitrine.storage.scratch import materialize

ROWS_PER_TASK = 2_000_000
MOST_BROADCAST_KEYS = 10_000
MAX_SALT_BUCKETS = 4_096
# A broadcast lookup's decoded size may reach this multiple of the threshold. Tables that are tiny on disk are exempt.
MAX_EXPANSION_FACTOR = 10
SMALL_TABLE_BYTES = 256 << 10


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    counts: DataFrame | None = None,
    salt: Column | None = None,
) -> DataFrame:
    """Join (inner, left, semi or anti) without sending all rows of a hot key to one task.

    The lookup is broadcast only if it passes `fits_broadcast`. If its estimated size is too large, it is
    materialized and measured; if it is still too large, a shuffle join with salted hot keys is used.

    Detecting hot keys requires a scan of `df`. If the lookup is already materialized and the keys are counted, pass
    `counts` (the key columns followed by each key's row count) to skip that scan. If the rows are distinct, pass a
    row hash as `salt` to avoid a sort.
    """
    if counts is None and estimate_plan_bytes(lookup) > _get_broadcast_threshold(
        lookup
    ):
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return equi_join(df, F.broadcast(lookup), keys, how, nulls_match)
    return salted_join(df, lookup, keys, how, nulls_match, salt=salt, counts=counts)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` are within `spark.sql.autoBroadcastJoinThreshold` on disk, and stay small once decoded.

    Parquet stores a repeated value once, so a file of a few megabytes can hold gigabytes.
    """
    size = estimate_plan_bytes(df)
    threshold = _get_broadcast_threshold(df)
    return size <= threshold and (
        size <= SMALL_TABLE_BYTES
        or measure_decoded_bytes(df) <= MAX_EXPANSION_FACTOR * threshold
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
    salt: Column | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join that splits each hot key of `df` into salt buckets and replicates only those keys' lookup rows.

    Rows are assigned to buckets by the numeric `salt`, or else round-robin, which also separates adjacent duplicates.
    """
    counts = (df.groupBy(*keys).agg(F.count("*")) if counts is None else counts).toDF(
        *keys, "_rows"
    )
    hot_key_buckets = F.least(
        F.ceil(F.col("_rows") / rows_per_task), F.lit(MAX_SALT_BUCKETS)
    ).alias("_slices")
    hot_keys = counts.filter(F.col("_rows") > rows_per_task).select(
        *keys, hot_key_buckets
    )
    if not (
        top_keys := hot_keys.orderBy(F.desc("_slices"))
        .limit(MOST_BROADCAST_KEYS + 1)
        .toArrow()
    ).num_rows:
        return equi_join(df, lookup.hint("merge"), keys, how, nulls_match)
    df = (
        _with_round_robin_index(df, keys)
        if salt is None
        else df.withColumn("_slice", salt)
    )
    if top_keys.num_rows <= MOST_BROADCAST_KEYS:
        hot_keys = F.broadcast(
            df.sparkSession.createDataFrame(top_keys, hot_keys.schema)
        )
    else:
        # This join only tags rows, and adaptive query execution splits its skewed partitions.
        hot_keys = materialize(hot_keys)
    df, lookup = (
        equi_join(side, hot_keys, keys, "left", nulls_match=True)
        for side in (df, lookup)
    )
    n_buckets = F.coalesce("_slices", F.lit(1))
    salted = df.withColumn("_slice", F.pmod("_slice", n_buckets)).drop("_slices")
    replicated = lookup.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    ).drop("_slices")
    return equi_join(
        salted, replicated.hint("merge"), [*keys, "_slice"], how, nulls_match
    ).drop("_slice")


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on `keys`, keeping the left side's key columns. `nulls_match` enables null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    equal = F.equal_null if nulls_match else operator.eq
    condition = reduce(
        operator.and_,
        (equal(F.col(key), F.col(right_key)) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _with_round_robin_index(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Index each partition's rows in key and row hash order, so salting is deterministic across task retries."""
    hashed = df.withColumn("_slice", F.xxhash64(F.struct("*").cast("string")))
    row_index = F.monotonically_increasing_id() + F.spark_partition_id()
    return hashed.sortWithinPartitions(*keys, "_slice").withColumn("_slice", row_index)
