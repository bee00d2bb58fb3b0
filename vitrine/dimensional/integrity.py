"""Key uniqueness and referential integrity checks for stored fact and dimension tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.frames import union_by_name

MAX_EXAMPLES = 5


class IntegrityError(RuntimeError):
    """Raised for a null key, a duplicate dimension key or an orphaned foreign key in a fact table."""


def check_keys(
    dimensions: Mapping[str, DataFrame], fact: DataFrame | None = None
) -> None:
    """Check that every dimension key and fact foreign key is non-null and matches exactly one dimension row.

    `dimensions` maps each key column to its dimension. All keys are checked in a single aggregation, so the
    fact table is scanned once.
    """
    key_dfs = [
        dim_df.select(
            F.lit(column).alias("key_column"),
            F.col(column).alias("key"),
            F.lit(1).alias("members"),
        )
        for column, dim_df in dimensions.items()
    ]
    if fact is not None:
        key_dfs.append(
            fact.unpivot([], list(dimensions), "key_column", "key").withColumn(
                "members", F.lit(0)
            )
        )
    key_counts_df = (
        union_by_name(key_dfs)
        .groupBy("key_column", "key")
        .agg(F.sum("members").alias("members"))
    )
    if violations := key_counts_df.filter("members <> 1 OR key IS NULL").take(
        MAX_EXAMPLES
    ):
        raise IntegrityError(
            "; ".join(
                f"{column} {key} has {row_count} dimension rows"
                for column, key, row_count in violations
            )
        )
