"""Ingestion job: overwrite each raw table from its feed's files and log every load attempt."""

import logging
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.ingest.catalog import (
    ANNEX_BY_FEED,
    ANNEXES,
    CATALOG,
    RISK_SCHEMA,
    RISK_SOURCE,
    RISK_TABLE,
    RISKS,
    Feed,
)
from vitrine.ingest.files import (
    FAILED,
    SKIPPED,
    SUCCESS,
    inspect_files,
    parse_typed_rows,
)
from vitrine.operators.frames import literal_rows, union_by_name
from vitrine.session import run_concurrently
from vitrine.storage.journal import CommitLog
from vitrine.storage.scratch import materialize
from vitrine.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_LAYER = "raw"
LOG_TABLE = "ingestion_log"
# A feed fails if its files have more undeclared columns than this, since those cannot be real headers.
MAX_UNKNOWN_COLUMNS = 1_000

_ATTEMPT_SCHEMA = "table_name string, source_file string, rows_loaded bigint, status string, error_message string"


@dataclass(frozen=True)
class IngestRun:
    """Result of a run: its ingestion log entries, the stored raw tables, and errors for tables that were not stored."""

    attempts: DataFrame
    tables: dict[str, DataFrame]
    store_errors: dict[str, str]
    unknown_columns: dict[str, list[str]]
    status_counts: Counter
    rows_loaded: int
    files_not_loaded: int

    @classmethod
    def of(
        cls,
        attempts_df: DataFrame,
        tables: dict,
        store_errors: dict,
        unknown_columns: dict,
    ) -> Self:
        totals = (
            attempts_df.groupBy("status")
            .agg(F.count("*"), F.count_if("is_file"), F.sum("rows_loaded"))
            .collect()
        )
        return cls(
            attempts_df,
            tables,
            store_errors,
            {
                name: columns
                for name, columns in unknown_columns.items()
                if name in tables
            },
            status_counts=Counter(
                {status: n_attempts for status, n_attempts, _, _ in totals}
            ),
            rows_loaded=sum(n_rows for _, _, _, n_rows in totals),
            files_not_loaded=sum(
                n_files for status, _, n_files, _ in totals if status != SUCCESS
            ),
        )

    @property
    def failed(self) -> bool:
        """Whether any load attempt failed. Skipped files do not fail the run."""
        return self.status_counts[FAILED] > 0

    def require_stored(self) -> Self:
        """Raise if a table could not be written. Unlike an invalid file, a write failure is worth retrying."""
        if self.store_errors:
            raise OSError(f"raw tables were not stored: {self.store_errors}")
        return self

    def rows(self, feed: Feed) -> DataFrame:
        """Return the rows this run loaded for a feed, or an empty DataFrame if there are none."""
        if feed.name in self.tables:
            return self.tables[feed.name]
        return _create_empty_raw_df(self.attempts.sparkSession, feed)


def ingest(
    records_df: DataFrame,
    warehouse: Warehouse,
    catalog: Sequence[Feed] = CATALOG,
    run_id: str | None = None,
    with_risk_table: bool = True,
) -> IngestRun:
    """Load the catalog's feeds from landing records, continuing when a file or table is skipped or fails.

    A raw table has its feed's declared columns plus any extra columns in the loaded files; the log lists each
    file's unknown and missing columns. A feed with no loadable files keeps its existing table. A new run appends to
    the log, while a rerun with the same `run_id` replaces that run's entries.
    """
    spark = warehouse.spark
    run_id = run_id or uuid.uuid4().hex
    loaded_at = datetime.now(timezone.utc)
    files_df = materialize(inspect_files(records_df, catalog))
    loadable_by_feed, unknown_columns = _summarize_feeds(files_df)

    def parse_feed(feed: Feed) -> DataFrame:
        if len(unknown_columns[feed.name]) > MAX_UNKNOWN_COLUMNS:
            raise ValueError(
                f"the files have over {MAX_UNKNOWN_COLUMNS} undeclared columns"
            )
        return parse_typed_rows(records_df, files_df, feed, unknown_columns[feed.name])

    table_builders = {
        feed.name: partial(parse_feed, feed)
        for feed in catalog
        if loadable_by_feed.get(feed.name)
    }
    non_file_attempts = [
        (feed.name, feed.name, 0, SKIPPED, "no files")
        for feed in catalog
        if feed.name not in loadable_by_feed
    ]
    if with_risk_table:
        risk_rows = [(*risk, RISK_SOURCE) for risk in RISKS]
        table_builders[RISK_TABLE] = partial(
            literal_rows, spark, risk_rows, f"{RISK_SCHEMA}, _source_file string"
        )
        non_file_attempts.append((RISK_TABLE, RISK_SOURCE, len(RISKS), SUCCESS, None))
    tables, errors = _replace_tables(warehouse, table_builders, loaded_at)

    attempts_df = files_df.selectExpr(
        "*", "feed AS table_name", "file_name AS source_file", "true AS is_file"
    ).unionByName(
        literal_rows(spark, non_file_attempts, _ATTEMPT_SCHEMA).withColumn(
            "is_file", F.lit(False)
        ),
        allowMissingColumns=True,
    )
    log_df = _build_log_entries(attempts_df, tables, errors, run_id).withColumn(
        "loaded_at", F.lit(loaded_at)
    )
    run = IngestRun.of(
        warehouse.table(RAW_LAYER, LOG_TABLE).append(log_df, batch=run_id),
        tables,
        errors,
        unknown_columns,
    )

    elapsed_seconds = (datetime.now(timezone.utc) - loaded_at).total_seconds()
    summary = {
        "run_id": run_id,
        "failed": run.failed,
        "attempts": dict(run.status_counts),
        "seconds": elapsed_seconds,
    }
    ingest_summaries(warehouse).add(summary)
    log.info("ingest finished: %s", summary)
    return run


def ingest_summaries(warehouse: Warehouse) -> CommitLog:
    """Return the log of run summaries, each with attempt counts by status and whether the run failed."""
    return CommitLog(warehouse.root / "runs" / "ingest")


def read_raw(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read the declared and lineage columns of a feed's raw table. The result is empty until a file has loaded."""
    table = warehouse.table(RAW_LAYER, feed.name)
    empty_df = _create_empty_raw_df(warehouse.spark, feed)
    return table.read().select(*empty_df.columns) if table.exists() else empty_df


def load_feeds(
    records_df: DataFrame, warehouse: Warehouse, feeds: Sequence[Feed]
) -> dict[str, DataFrame]:
    """Ingest only the given feeds, and return each one's stored rows with its declared columns and `source_file`."""
    run = ingest(records_df, warehouse, feeds, with_risk_table=False).require_stored()
    source_file = F.col("_source_file").alias("source_file")
    return {
        feed.name: run.rows(feed).select(*feed.columns, source_file) for feed in feeds
    }


def load_annexes(records_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Ingest each regulatory annex into its own raw table, and return all their rows."""
    return union_annexes(load_feeds(records_df, warehouse, ANNEXES))


def union_annexes(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the annex tables, tagging each row with its `annex` number."""
    return union_by_name(
        df.select(F.lit(ANNEX_BY_FEED[name]).alias("annex"), "*")
        for name, df in tables.items()
    )


def _create_empty_raw_df(spark: SparkSession, feed: Feed) -> DataFrame:
    return literal_rows(
        spark,
        [],
        f"{feed.schema}, _source_file string, _unreadable_numbers int, _loaded_at timestamp",
    )


def _summarize_feeds(
    files_df: DataFrame,
) -> tuple[dict[str, bool], dict[str, list[str]]]:
    """For each feed with files, return whether any is loadable, and the undeclared columns of the loadable ones."""
    is_loadable = F.col("status") == SUCCESS
    unknown_columns = F.slice(
        F.sort_array(F.collect_set("name")), 1, MAX_UNKNOWN_COLUMNS + 1
    )
    exploded_df = files_df.withColumn(
        "name", F.explode_outer(F.when(is_loadable, F.col("unknown_columns")))
    )
    summaries = (
        exploded_df.groupBy("feed")
        .agg(F.bool_or(is_loadable), unknown_columns)
        .collect()
    )
    return {feed: any_loadable for feed, any_loadable, _ in summaries}, {
        feed: names for feed, _, names in summaries
    }


def _replace_tables(
    warehouse: Warehouse,
    table_builders: dict[str, Callable[[], DataFrame]],
    loaded_at: datetime,
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Overwrite each table independently, and return the stored tables and the errors of those that failed."""
    tables, errors = {}, {}

    def replace_table(name: str) -> None:
        try:
            df = table_builders[name]().withColumn("_loaded_at", F.lit(loaded_at))
            tables[name] = warehouse.table(RAW_LAYER, name).replace(df)
        except Exception as error:
            log.error("cannot store raw table %s: %s", name, error)
            errors[name] = str(error)

    run_concurrently(
        warehouse.spark, [partial(replace_table, name) for name in table_builders]
    )
    return tables, errors


def _build_log_entries(
    attempts_df: DataFrame,
    tables: dict[str, DataFrame],
    errors: dict[str, str],
    run_id: str,
) -> DataFrame:
    """Build log entries from the file validation results, adding numeric cast failure counts and table write errors."""
    spark = attempts_df.sparkSession
    cast_failure_dfs = [
        literal_rows(spark, [], "table_name string, source_file string, numbers int")
    ] + [
        df.filter("_unreadable_numbers > 0")
        .select(F.lit(name), "_source_file", "_unreadable_numbers")
        .toDF("table_name", "source_file", "numbers")
        for name, df in tables.items()
        if name != RISK_TABLE
    ]
    failure_counts_df = (
        union_by_name(cast_failure_dfs)
        .groupBy("table_name", "source_file")
        .agg(F.sum("numbers").alias("numbers"))
    )
    store_errors_df = literal_rows(
        spark, errors.items(), "table_name string, store_error string"
    )
    write_failed = F.isnotnull("store_error") & (F.col("status") == SUCCESS)
    return (
        attempts_df.join(failure_counts_df, ["table_name", "source_file"], "left")
        .join(store_errors_df, "table_name", "left")
        .select(
            F.xxhash64(F.lit(run_id), "table_name", "source_file").alias("id"),
            F.lit(run_id).alias("run_id"),
            "table_name",
            "source_file",
            "is_file",
            F.when(write_failed, 0)
            .otherwise(F.col("rows_loaded"))
            .alias("rows_loaded"),
            F.when(write_failed, FAILED).otherwise(F.col("status")).alias("status"),
            F.coalesce("error_message", "store_error").alias("error_message"),
            F.zeroifnull("dropped_records").alias("dropped_records"),
            F.when(write_failed, 0)
            .otherwise(F.zeroifnull("text_bytes"))
            .alias("text_bytes"),
            F.zeroifnull("numbers").alias("unreadable_numbers"),
            "unknown_columns",
            "absent_columns",
        )
    )
