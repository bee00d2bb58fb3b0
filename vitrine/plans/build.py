"""Build models into a warehouse in dependency order."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.frames import union_by_name
from vitrine.plans.graph import MODELS, ancestors, depth
from vitrine.session import run_concurrently
from vitrine.sources.tables import Sources
from vitrine.storage.warehouse import MissingTableError, Table, Warehouse

log = logging.getLogger(__name__)


@dataclass
class BuildOutcome:
    built: list[str] = field(default_factory=list)
    failed: dict[str, Exception] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)


class BuildError(RuntimeError):
    """Raised when models fail, after all selected models that do not depend on them have been built."""

    def __init__(self, outcome: BuildOutcome):
        super().__init__(
            f"failed: {sorted(outcome.failed)}; skipped: {sorted(outcome.skipped)}"
        )
        self.outcome = outcome


class Project:
    """Builds and reads the models of one warehouse from a set of source tables."""

    def __init__(self, sources: Sources, warehouse: Warehouse):
        self.sources = sources
        self.warehouse = warehouse

    def read(self, name: str) -> DataFrame:
        """Read a source table, a view over the current sources, or a model's materialized table."""
        if name not in MODELS:
            return self.sources(name)
        return self._compute(name) if MODELS[name].is_view else self.table(name).read()

    def table(self, name: str) -> Table:
        return self.warehouse.table(MODELS[name].layer.name, name)

    def build(self, selection: Collection[str] = tuple(MODELS)) -> BuildOutcome:
        """Rebuild the selected models, reading unselected inputs from the warehouse.

        A failed model keeps its previous table and only its downstream models are skipped. `BuildError` is raised
        at the end of the run.
        """
        unselected = {
            parent for name in selection for parent in MODELS[name].inputs
        } & MODELS.keys() - set(selection)
        if missing := sorted(
            name for name in unselected if not self.table(name).exists()
        ):
            raise MissingTableError(
                f"build these first, or select them too: {', '.join(missing)}"
            )
        outcome = BuildOutcome()
        for level in sorted({depth(name, selection) for name in selection}):
            ready = sorted(
                name for name in selection if depth(name, selection) == level
            )
            run_concurrently(
                self.warehouse.spark,
                [partial(self._attempt, name, outcome) for name in ready],
            )
        if outcome.failed:
            raise BuildError(outcome) from next(iter(outcome.failed.values()))
        return outcome

    def describe(self, selection: Collection[str] = tuple(MODELS)) -> DataFrame:
        """Return one row per built model with its layer, depth in the selection, and row and column counts."""
        return union_by_name(
            self._describe(name, depth(name, selection)) for name in sorted(selection)
        )

    def _attempt(self, name: str, outcome: BuildOutcome) -> None:
        if any(ancestor in outcome.failed for ancestor in ancestors(name)):
            outcome.skipped.append(name)
            return
        try:
            self._store(name)
        except Exception as error:
            log.error("model %s failed: %s", name, error)
            outcome.failed[name] = error
        else:
            log.info("built %s", name)
            outcome.built.append(name)

    def _store(self, name: str) -> None:
        df = self._compute(name)
        if MODELS[name].is_view:
            df.createOrReplaceTempView(name)
            self.table(name).declare(df.schema)
        else:
            self.table(name).replace(df)

    def _compute(self, name: str) -> DataFrame:
        return MODELS[name].transform(*map(self.read, MODELS[name].inputs))

    def _describe(self, name: str, level: int) -> DataFrame:
        df, layer = self.read(name), MODELS[name].layer
        return df.select(
            F.lit(name).alias("model"),
            F.lit(layer.name).alias("layer"),
            F.lit(layer.materialized).alias("materialized"),
            F.lit(level).alias("depth"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
