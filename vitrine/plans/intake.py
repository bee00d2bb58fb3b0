"""Main entry point: ingest the landing files, then validate the newly loaded raw tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.ingest.catalog import CATALOG, VALIDATED_FEEDS, Feed
from vitrine.ingest.files import FAILED, SKIPPED, SUCCESS
from vitrine.ingest.loader import IngestRun, ingest
from vitrine.operators.frames import literal_rows
from vitrine.quality.reports import QualityRun, validate_raw
from vitrine.storage.warehouse import Warehouse


@dataclass(frozen=True)
class IngestAndValidateResult:
    """Result of an ingest run and its validation. `validation` is None if the load failed."""

    catalog: Sequence[Feed]
    load: IngestRun
    validation: QualityRun | None

    @property
    def exit_code(self) -> int:
        """1 if the load failed, otherwise 0. Skipped files and failed checks never fail the run."""
        return int(self.load.failed)

    def summary(self) -> DataFrame:
        """Return file counts by status, rows loaded and check counts per feed. Check counts are null if none ran."""
        status = F.when(F.col("is_file"), F.col("status"))
        failures = F.col("failures")
        file_stats = (
            self.load.attempts.filter(
                F.col("table_name").isin([feed.name for feed in self.catalog])
            )
            .groupBy("table_name")
            .agg(
                F.count_if(status == SUCCESS).alias("files_loaded"),
                F.count_if(status == SKIPPED).alias("files_skipped"),
                F.count_if(status == FAILED).alias("files_failed"),
                F.sum("rows_loaded").alias("rows_loaded"),
            )
        )
        if self.validation:
            results = self.validation.results
        else:
            results = literal_rows(
                file_stats.sparkSession,
                [],
                "table_name string, failures long, unexpected_count long",
            )
        check_stats = results.groupBy("table_name").agg(
            F.count_if(failures == 0).cast("int").alias("checks_passed"),
            F.count_if(failures > 0).cast("int").alias("checks_failed"),
            F.zeroifnull(F.sum("unexpected_count")).alias("unexpected_rows"),
        )
        return file_stats.join(check_stats, "table_name", "left").withColumn(
            "exit_code", F.lit(self.exit_code)
        )


def run_ingest_and_validate(
    records: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    catalog: Sequence[Feed] = CATALOG,
) -> IngestAndValidateResult:
    """Ingest the landing records and, once every table is written, validate the rows loaded by this run."""
    ingest_run = ingest(records, warehouse, catalog)
    if ingest_run.failed:
        return IngestAndValidateResult(catalog, ingest_run, None)
    loaded_dfs = {feed.name: ingest_run.rows(feed) for feed in VALIDATED_FEEDS}
    return IngestAndValidateResult(
        catalog, ingest_run, validate_raw(loaded_dfs.__getitem__, warehouse, run_date)
    )
