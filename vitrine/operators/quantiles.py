"""Exact per-group quantiles using two-pass selection.

Spark's exact `percentile` collects all distinct values of a group in one task's memory. Here the first pass
counts values per magnitude band, and the second processes only the bands that contain a target rank.

The input has a non-null numeric `value` and its `frequency`. The same value may appear in multiple rows.
"""

import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.numbers import magnitude_band
from vitrine.operators.joins import lookup_join
from vitrine.storage.scratch import materialize

BAND_WIDTH = 0.1

_SUMMARY_COLUMNS = ("n", "total", "lowest", "highest")


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Materialize each group's distinct non-null values and their frequencies. Useful when values repeat often."""
    grouped = df.filter(F.isnotnull(value_col)).groupBy(
        *group_cols, F.col(value_col).alias("value")
    )
    return materialize(grouped.agg(F.sum(weight or F.lit(1)).alias("frequency")))


def discrete_quantile(
    df: DataFrame, group_cols: Sequence[str], q: Fraction, output_col: str
) -> DataFrame:
    """Return each group's value count `n` and its ceil(q * n)-th smallest value as `output_col`."""
    rank = F.expr(f"(n * {q.numerator} + {q.denominator - 1}) div {q.denominator}")
    return _get_values_at_ranks(df, group_cols, {output_col: rank}).select(
        *group_cols, "n", output_col
    )


def interpolated_quantiles(
    df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute each quantile q per group by linear interpolation at the 0-based position q * (n - 1).

    The result also includes the value count `n`, the `total`, and the `lowest` and `highest` values.
    """
    ranks, quantile_cols = {}, []
    for name, q in quantiles.items():
        numerator = f"(n - 1) * {q.numerator}"
        denominator = q.denominator
        lower, upper = f"{name}_below", f"{name}_above"
        ranks[lower] = F.expr(f"{numerator} div {denominator} + 1")
        ranks[upper] = F.least(ranks[lower] + 1, "n")
        interpolation_sql = f"{lower} + ({upper} - {lower}) * ({numerator} % {denominator}) / {denominator}"
        quantile_cols.append(F.expr(interpolation_sql).cast("double").alias(name))
    return _get_values_at_ranks(df, group_cols, ranks).select(
        *group_cols, *_SUMMARY_COLUMNS, *quantile_cols
    )


def _get_values_at_ranks(
    df: DataFrame, group_cols: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Return the values at the 1-based `ranks`, which are expressions over the group size `n`."""
    keys = [*group_cols, "_band"]
    banded = df.select(
        *group_cols,
        "value",
        "frequency",
        magnitude_band(F.col("value"), BAND_WIDTH).alias("_band"),
    )
    band_window = Window.partitionBy(*keys).orderBy("value")
    return (
        lookup_join(
            banded,
            _find_bands_for_ranks(banded, group_cols, ranks),
            keys,
            nulls_match=True,
        )
        .groupBy(*keys, *_SUMMARY_COLUMNS, "_before", "value")
        .agg(F.sum("frequency").alias("frequency"))
        .withColumn("_up_to", F.col("_before") + F.sum("frequency").over(band_window))
        .groupBy(*group_cols, *_SUMMARY_COLUMNS)
        .agg(
            *(
                F.min(F.when(F.col("_up_to") >= rank, F.col("value"))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def _find_bands_for_ranks(
    banded: DataFrame, group_cols: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    bands = banded.groupBy(*group_cols, "_band").agg(
        F.sum("frequency").alias("_size"),
        F.expr("sum(value * frequency) AS _total"),
        F.min("value").alias("_lowest"),
        F.max("value").alias("_highest"),
    )
    group_window = Window.partitionBy(*group_cols)
    offset, size = F.col("_before"), F.col("_size")
    band_stats = bands.withColumns(
        {
            "_before": F.sum(size).over(group_window.orderBy("_band")) - size,
            "n": F.sum(size).over(group_window),
            "total": F.sum("_total").over(group_window),
            "lowest": F.min("_lowest").over(group_window),
            "highest": F.max("_highest").over(group_window),
        }
    )
    contains_rank = reduce(
        operator.or_,
        (rank.between(offset + 1, offset + size) for rank in ranks.values()),
    )
    return band_stats.filter(contains_rank).select(
        *group_cols, "_band", "_before", *_SUMMARY_COLUMNS
    )
