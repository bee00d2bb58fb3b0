"""Exact ranking and top-N selection without sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.numbers import magnitude_band
from vitrine.operators.sequences import with_running_sum
from vitrine.storage.scratch import materialize

# A relative band width of 0.4% gives about 14,000 bands for all amounts of up to 24 digits.
BAND_WIDTH = 0.004


def with_rank(
    df: DataFrame, keys: Sequence[str], value: Column, *tie_breakers: Column
) -> DataFrame:
    """Add `place`, the 1-based rank within the group by descending numeric `value`, and `group_size`.

    `tie_breakers` order rows with equal `value`; remaining ties share a rank, as in SQL `RANK`. Each magnitude band
    is sorted independently.
    """
    counts = with_running_sum(
        materialize(df),
        keys,
        magnitude_band(value, BAND_WIDTH),
        [value, *tie_breakers],
        F.lit(1),
    )
    rank = (F.col("overall") - F.col("running") + 1).cast("int")
    return (
        counts.withColumn("place", rank)
        .withColumnRenamed("overall", "group_size")
        .drop("running")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first `n` rows, numbered in `place`. Spark limits each partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
