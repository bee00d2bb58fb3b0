"""Run the raw and model quality gates and store their results. Neither gate raises when a check fails."""

import logging
import uuid
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.quality.checks import Suite
from vitrine.quality.runner import FAIL, PASS, evaluate, failing_rows, find_violations
from vitrine.quality.suites import (
    MODEL_TESTS,
    PRODUCT_MART_TESTS,
    SALES_MART_TESTS,
    build_raw_suites,
)
from vitrine.session import run_concurrently
from vitrine.sources.tables import Sources
from vitrine.storage.journal import CommitLog
from vitrine.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

QUALITY_NAMESPACE = "quality"
RAW_GATE, MODEL_GATE = "raw", "model"


@dataclass(frozen=True)
class QualityRun:
    """A run's results, one row per check, as a stored DataFrame (`results`) and as dictionaries (`outcomes`)."""

    results: DataFrame
    outcomes: list[dict]

    @property
    def problems(self) -> int:
        """The number of checks that did not pass, regardless of severity."""
        return sum(outcome["status"] != PASS for outcome in self.outcomes)

    @property
    def failed(self) -> bool:
        """Whether any check with severity `error` failed."""
        return any(outcome["status"] == FAIL for outcome in self.outcomes)


def validate_raw(
    tables: Sources, warehouse: Warehouse, run_date: date, run_id: str | None = None
) -> QualityRun:
    """Validate the raw tables, append the results, store every failing row, and publish a new JSON report."""
    run_checks = partial(
        _record,
        tables,
        build_raw_suites(run_date),
        warehouse,
        RAW_GATE,
        run_date,
        run_id,
    )
    run, _ = run_concurrently(
        warehouse.spark,
        [run_checks, partial(store_raw_violations, tables, warehouse, run_date)],
    )
    return run


def get_report_log(warehouse: Warehouse, gate: str) -> CommitLog:
    """Return the commit log of a gate's JSON reports. The latest report supersedes earlier ones."""
    return CommitLog(warehouse.root / QUALITY_NAMESPACE / f"{gate}_report")


def store_raw_violations(
    tables: Sources, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Store every raw row that fails a row-level check. A rerun for the same date overwrites that date's rows."""
    violations_df = find_violations(tables, build_raw_suites(run_date)).withColumn(
        "run_date", F.lit(run_date)
    )
    return warehouse.table(QUALITY_NAMESPACE, "raw_violations").append(
        violations_df, batch=run_date.isoformat()
    )


def run_model_tests(
    tables: Sources, warehouse: Warehouse, run_date: date, run_id: str | None = None
) -> QualityRun:
    """Run every test on the sources and marts, append the results, and publish a new JSON report."""
    return _record(tables, MODEL_TESTS, warehouse, MODEL_GATE, run_date, run_id)


def store_mart_failures(tables: Sources, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Store each mart's failing rows with all their columns, and return them keyed by mart name."""

    def store_failures(suite: Suite) -> tuple[str, DataFrame]:
        failures_df = failing_rows(tables(suite.table), suite)
        return suite.table, warehouse.table(
            QUALITY_NAMESPACE, f"{suite.table}_failures"
        ).replace(failures_df)

    suites = (PRODUCT_MART_TESTS, SALES_MART_TESTS)
    return dict(
        run_concurrently(
            warehouse.spark, [partial(store_failures, suite) for suite in suites]
        )
    )


def _record(
    tables: Sources,
    suites: tuple[Suite, ...],
    warehouse: Warehouse,
    gate: str,
    run_date: date,
    run_id: str | None,
) -> QualityRun:
    run_id = run_id or uuid.uuid4().hex
    results_df = evaluate(tables, suites).withColumns(
        {"run_id": F.lit(run_id), "run_date": F.lit(run_date)}
    )
    stored_df = warehouse.table(QUALITY_NAMESPACE, f"{gate}_results").append(
        results_df, batch=run_id
    )
    run = QualityRun(
        stored_df,
        [row.asDict() for row in stored_df.drop("run_id", "run_date").collect()],
    )
    get_report_log(warehouse, gate).add(
        {"run_date": str(run_date), "failed": run.failed, "checks": run.outcomes}
    )
    log.info("%d of %d %s checks did not pass", run.problems, len(run.outcomes), gate)
    return run
