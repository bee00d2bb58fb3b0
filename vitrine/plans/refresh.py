"""Daily refresh pipeline, from landing files to tested marts, in resumable stages."""

from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from vitrine.ingest.catalog import VALIDATED_FEEDS
from vitrine.ingest.loader import ingest, read_raw
from vitrine.operators.frames import literal_rows, union_by_name
from vitrine.plans.build import Project
from vitrine.plans.graph import select
from vitrine.quality.reports import run_model_tests, validate_raw
from vitrine.sources.tables import Sources
from vitrine.storage.journal import CommitLog
from vitrine.storage.warehouse import Warehouse

STAGES = ("ingest", "validate", "intermediate", "marts", "test")


class RefreshStopped(RuntimeError):
    """Raised when a stop is requested. Rerun the refresh for the same date to resume it."""


class DailyRefresh:
    """The refresh for one run date. All state is persisted in the warehouse, so another process can resume it.

    The start and end of each stage are recorded. Stages are idempotent: a rerun overwrites its previous output,
    so no file is logged twice. Failed checks and tests are reported but do not stop the run.
    """

    def __init__(
        self,
        read_records: Callable[[], DataFrame],
        lookups: Sources,
        warehouse: Warehouse,
        run_date: date,
    ):
        self._records = read_records
        self._lookups = lookups
        self._warehouse = warehouse
        self._run_date = run_date
        self._run_id = f"refresh-{run_date}"
        self._journal = CommitLog(warehouse.root / "runs" / self._run_id)
        self.project = Project(self._source, warehouse)

    def run(self, should_stop: Callable[[], bool] = lambda: False) -> None:
        """Run the unfinished stages. `should_stop` (e.g. a deadline check) is polled before each stage and mart."""

        def raise_if_stop_requested() -> None:
            if should_stop():
                raise RefreshStopped(f"{self._run_id} was stopped")

        stage_handlers = {
            "ingest": self._ingest,
            "validate": self._validate,
            "intermediate": self._intermediate,
            "marts": lambda: self._marts(raise_if_stop_requested),
            "test": self._test,
        }
        events = self._journal.entries()
        attempt = 1 + max((event["attempt"] for event in events), default=0)
        finished_stages = {
            event["stage"] for event in events if event["event"] == "finished"
        }
        for stage in (stage for stage in STAGES if stage not in finished_stages):
            raise_if_stop_requested()
            self._record(stage, "started", attempt)
            output_rows, problems = stage_handlers[stage]()
            self._record(
                stage, "finished", attempt, output_rows=output_rows, problems=problems
            )

    def report(self) -> DataFrame:
        """Return one row per stage. The attempt number and result counts are null until the stage finishes."""
        events = self._journal.entries()
        rows = []
        for stage in STAGES:
            stage_events = [event for event in events if event["stage"] == stage]
            end_event = next(
                (event for event in stage_events if event["event"] == "finished"), {}
            )
            start_count = sum(event["event"] == "started" for event in stage_events)
            rows.append(
                (
                    stage,
                    end_event.get("attempt"),
                    start_count,
                    end_event.get("output_rows"),
                    end_event.get("problems"),
                )
            )
        schema = "stage string, finished_in_attempt int, times_started int, output_rows bigint, problems bigint"
        return literal_rows(self._warehouse.spark, rows, schema)

    def _ingest(self) -> tuple[int, int]:
        run = ingest(
            self._records(),
            self._warehouse,
            VALIDATED_FEEDS,
            self._run_id,
            with_risk_table=False,
        )
        run.require_stored()
        return run.rows_loaded, run.files_not_loaded

    def _validate(self) -> tuple[int, int]:
        run = validate_raw(self._source, self._warehouse, self._run_date, self._run_id)
        return len(run.outcomes), run.problems

    def _intermediate(self) -> tuple[int, int]:
        self.project.build(select("+layer:intermediate"))
        return self._count_rows("layer:intermediate"), 0

    def _marts(self, raise_if_stop_requested: Callable[[], None]) -> tuple[int, int]:
        for mart in sorted(select("layer:marts")):
            raise_if_stop_requested()
            self.project.build([mart])
        return self._count_rows("layer:marts"), 0

    def _test(self) -> tuple[int, int]:
        run = run_model_tests(
            self.project.read, self._warehouse, self._run_date, self._run_id
        )
        return len(run.outcomes), run.problems

    def _source(self, name: str) -> DataFrame:
        feed = next((feed for feed in VALIDATED_FEEDS if feed.name == name), None)
        return read_raw(self._warehouse, feed) if feed else self._lookups(name)

    def _count_rows(self, selector: str) -> int:
        return union_by_name(
            self.project.read(model).select() for model in select(selector)
        ).count()

    def _record(self, stage: str, event: str, attempt: int, **counts: int) -> None:
        now = datetime.now(timezone.utc).isoformat()
        self._journal.add(
            {"stage": stage, "event": event, "attempt": attempt, "at": now, **counts}
        )
