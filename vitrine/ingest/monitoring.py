"""Reports on the ingestion log: run summaries, source freshness and volume anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
)
from vitrine.ingest.files import FAILED, SKIPPED, SUCCESS
from vitrine.operators.sequences import with_running_sum, with_preceding

SOURCE_KEY_COLUMNS = ["table_name", "source_file"]
ATTEMPT_ORDER = ["loaded_at", "id"]


def summarize_runs(attempts_df: DataFrame) -> DataFrame:
    """Aggregate status counts, rows loaded and duration per office and UTC day. The office is the file's folder."""
    office = F.substring_index("source_file", "/", 1)
    status = F.col("status")
    elapsed_micros = micros_between(F.min("loaded_at"), F.max("loaded_at"))
    return attempts_df.groupBy(
        office.alias("office"), utc_day("loaded_at").alias("run_date")
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(status == SUCCESS).alias("succeeded"),
        F.count_if(status == SKIPPED).alias("skipped"),
        F.count_if(status == FAILED).alias("failed"),
        F.zeroifnull(F.sum(F.when(status == SUCCESS, F.col("rows_loaded")))).alias(
            "rows_loaded"
        ),
        F.call_function("div", elapsed_micros, F.lit(MICROS_PER_SECOND)).alias(
            "elapsed_seconds"
        ),
        F.bool_or(status == FAILED).alias("run_failed"),
    )


def compute_freshness(attempts_df: DataFrame, stale_after_hours: int = 48) -> DataFrame:
    """Return each source's last success, current and longest streaks of unsuccessful loads, and staleness flag.

    Age is measured from the latest log entry, so the report is reproducible.
    """
    is_success = F.col("status") == SUCCESS
    # Gaps and islands: the running success count groups each success with the unsuccessful attempts that follow it.
    streaks_df = (
        with_running_sum(
            attempts_df,
            SOURCE_KEY_COLUMNS,
            _load_month(),
            ATTEMPT_ORDER,
            is_success.cast("int"),
        )
        .groupBy(*SOURCE_KEY_COLUMNS, "running")
        .agg(
            F.count_if(~is_success).alias("misses"),
            F.max_by("status", F.struct(*ATTEMPT_ORDER)).alias("status"),
            F.max(F.when(is_success, F.col("loaded_at"))).alias("success_at"),
            F.max(F.when(is_success, F.col("rows_loaded"))).alias("rows"),
        )
    )
    sources_df = streaks_df.groupBy(*SOURCE_KEY_COLUMNS).agg(
        F.max(F.struct("running", "misses", "status", "success_at", "rows")).alias(
            "last"
        ),
        F.max("misses").alias("longest_outage"),
    )
    age_micros = micros_between(
        "last.success_at", attempts_df.select(F.max("loaded_at")).scalar()
    )
    return sources_df.select(
        *SOURCE_KEY_COLUMNS,
        F.col("last.status").alias("last_status"),
        F.col("last.success_at").alias("last_success_at"),
        F.col("last.rows").alias("last_rows"),
        F.col("last.misses").alias("misses_since"),
        "longest_outage",
        F.coalesce(age_micros > stale_after_hours * MICROS_PER_HOUR, F.lit(True)).alias(
            "stale"
        ),
    )


def detect_volume_anomalies(
    attempts_df: DataFrame, window_size: int = 7, factor: int = 2
) -> DataFrame:
    """Find successful loads over `factor` times smaller or larger than the median of the prior `window_size` loads."""
    loads_df = attempts_df.filter(
        (F.col("status") == SUCCESS) & F.isnotnull("rows_loaded")
    ).select("id", *SOURCE_KEY_COLUMNS, "loaded_at", "rows_loaded")
    n_rows = F.col("rows_loaded").cast("bigint")
    baseline = F.col("baseline").cast("bigint")
    return (
        with_preceding(
            loads_df,
            SOURCE_KEY_COLUMNS,
            _load_month(),
            ATTEMPT_ORDER,
            F.col("rows_loaded"),
            window_size,
        )
        .filter(F.size("preceding") == window_size)
        .withColumn("baseline", F.get(F.sort_array("preceding"), window_size // 2))
        .withColumn(
            "kind",
            F.when(n_rows * factor < baseline, "drop").when(
                n_rows > baseline * factor, "spike"
            ),
        )
        .filter("kind IS NOT NULL")
        .drop("preceding")
    )


def _load_month() -> Column:
    return F.trunc(utc_day("loaded_at"), "month")
