"""Schema drift detection between loaded files and their feeds' declared columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.ingest.catalog import CATALOG, Feed
from vitrine.ingest.files import SUCCESS, to_stored_name
from vitrine.ingest.loader import IngestRun
from vitrine.operators.frames import union_by_name

KEY_COLUMNS = ["table_name", "source_file", "column_name"]


def detect_schema_drift(run: IngestRun, catalog: Sequence[Feed] = CATALOG) -> DataFrame:
    """Report the `drift` status and stored non-null and distinct counts per loaded file and expected or actual column.

    A column is `unknown` if the feed does not declare it, and `absent` if it is missing from the file's header.
    """
    columns_by_feed = F.create_map(
        *(F.lit(part) for feed in catalog for part in (feed.name, feed.columns))
    )
    column_name = F.col("column_name")
    drift_status = F.when(
        F.array_contains("unknown_columns", column_name), "unknown"
    ).when(F.array_contains("absent_columns", column_name), "absent")
    drift_df = (
        run.attempts.filter(F.col("is_file") & (F.col("status") == SUCCESS))
        .withColumn(
            "column_name",
            F.explode(
                F.concat(columns_by_feed[F.col("table_name")], "unknown_columns")
            ),
        )
        .select(*KEY_COLUMNS, drift_status.otherwise("none").alias("drift"))
    )
    column_stats_df = (
        union_by_name(_unpivot_values(run, feed) for feed in catalog)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count("value").alias("filled"),
            F.count_distinct("value").alias("distinct_values"),
        )
    )
    return drift_df.join(column_stats_df, KEY_COLUMNS, "left").fillna(0)


def _unpivot_values(run: IngestRun, feed: Feed) -> DataFrame:
    df, stack_args = run.rows(feed), []
    for name in [*feed.columns, *run.unknown_columns.get(feed.name, [])]:
        value = df[to_stored_name(name)]
        # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
        stack_args += [
            F.lit(name),
            (value + 0.0 if (name, "double") in df.dtypes else value).cast("string"),
        ]
    return df.select(
        F.lit(feed.name),
        "_source_file",
        F.stack(F.lit(len(stack_args) // 2), *stack_args),
    ).toDF(*KEY_COLUMNS, "value")
