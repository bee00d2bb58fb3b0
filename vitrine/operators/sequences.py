"""Window computations over groups that are too large for one task.

Each group is split into ordered sections, such as months. One window runs within each section, and a second
window over one summary row per section carries forward the contribution of earlier sections.
The input is read twice, so materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.joins import equi_join

Order = Sequence[Column | str]


def with_running_sum(
    df: DataFrame, keys: Sequence[str], section: Column, order_by: Order, value: Column
) -> DataFrame:
    """Add `running`, the cumulative sum of `value` including this row and its ties, and `overall`, the group total.

    Tied rows are pre-aggregated, so a heavily repeated sort key contributes only one row to the window.
    """
    section_keys = [*keys, "_section"]
    keyed = df.withColumns({"_section": section, "_step": F.struct(*order_by)})
    step_sums = keyed.groupBy(*section_keys, "_step").agg(F.sum(value).alias("_value"))
    total = F.sum("_value")
    window = Window.partitionBy(*keys)
    preceding = window.orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
    sums = step_sums.groupBy(*section_keys).agg(total.alias("_value"))
    offsets = sums.select(
        *section_keys,
        total.over(preceding).alias("_carried"),
        total.over(window).alias("overall")
    )
    running_sums = (
        equi_join(step_sums, offsets, section_keys, nulls_match=True)
        .withColumn(
            "_local", total.over(Window.partitionBy(*section_keys).orderBy("_step"))
        )
        .selectExpr(
            *section_keys,
            "_step",
            "coalesce(_carried + _local, _carried, _local) AS running",
            "overall"
        )
    )
    return equi_join(
        keyed, running_sums, [*section_keys, "_step"], nulls_match=True
    ).drop("_section", "_step")


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    section: Column,
    order_by: Order,
    value: Column,
    n: int,
) -> DataFrame:
    """Add `preceding`, an array of the non-null `value` of up to `n` immediately preceding rows, oldest first."""

    def take_last_n(values: Column) -> Column:
        return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), n)

    section_keys = [*keys, "_section"]
    section_window = Window.partitionBy(*section_keys).orderBy(*order_by)
    local = df.withColumn("_section", section).withColumn(
        "_local", F.collect_list(value).over(section_window.rowsBetween(-n, -1))
    )
    tails = local.groupBy(*section_keys).agg(
        F.max_by(F.array_append("_local", value), F.struct(*order_by)).alias("_tail")
    )
    preceding = Window.partitionBy(*keys).orderBy("_section").rowsBetween(-n, -1)
    carried = tails.select(
        *section_keys,
        take_last_n(F.flatten(F.collect_list("_tail").over(preceding))).alias(
            "_carried"
        )
    )
    return (
        equi_join(local, carried, section_keys, nulls_match=True)
        .withColumn("preceding", take_last_n(F.concat("_carried", "_local")))
        .drop("_section", "_local", "_carried")
    )
