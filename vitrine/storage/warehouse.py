"""Parquet tables with atomic commits, so readers never see partial writes.

Every write goes to a new `table_version=...` folder. A small manifest, committed last, lists the table's active
folders and the batches applied so far. A job that fails before the commit leaves the table unchanged.
Files are never overwritten or deleted. Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.sources.descriptions import TableDescription
from vitrine.storage.folder import Folder
from vitrine.storage.journal import CommitLog
from vitrine.storage.scratch import new_scratch_folder

# Compact streaming appends at this batch interval to limit small files and manifest growth.
MOST_LOOSE_BATCHES = 200

BatchId = str | int
"""A batch name or streaming micro-batch ID. IDs increase monotonically, so a table tracks only the latest."""


class MissingTableError(LookupError):
    """Raised when a required table has not been written yet."""


@dataclass
class _Manifest:
    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    batch_names: list[str] = field(default_factory=list)
    last_batch_number: int = -1

    def has_applied(self, batch: BatchId) -> bool:
        return (
            batch <= self.last_batch_number
            if isinstance(batch, int)
            else batch in self.batch_names
        )

    def record(self, batch: BatchId) -> None:
        if isinstance(batch, int):
            self.last_batch_number = batch
        elif batch not in self.batch_names:
            self.batch_names.append(batch)


class Table:
    """A versioned Parquet table that supports full overwrite, partition overwrite and append."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._manifests = CommitLog(folder / "_manifests")

    def exists(self) -> bool:
        return self._manifests.latest() is not None

    def has_applied(self, batch: BatchId) -> bool:
        return self._current().has_applied(batch)

    def read(self) -> DataFrame:
        manifest = self._current()
        if manifest.schema is None:
            raise MissingTableError(f"no table is stored in {self.folder.path}")
        return self._scan(
            StructType.fromJson(manifest.schema), *manifest.parts.values()
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        batch: BatchId | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        manifest = self._current()
        manifest.parts = (
            self._write_partitions(df, partition_by)
            if partition_by
            else {"": self._write(df)}
        )
        self._commit(manifest, df.schema, batch)
        return self._scan(df.schema, *manifest.parts.values())

    def replace_sorted(self, df: DataFrame, partition_by: str) -> DataFrame:
        """Like `replace`, but skip the shuffle for input that is already globally sorted by `partition_by`."""
        manifest = self._current()
        version = self._write(df, partition_by)
        manifest.parts = self._partitions(version)
        self._commit(manifest, df.schema, None)
        return self._scan(df.schema, *manifest.parts.values())

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        batch: BatchId | None = None,
        keep: Callable[[str], bool] = lambda value: True,
    ) -> None:
        """Overwrite the partitions present in `df`. Retain the others only if `keep` is true for their value."""
        manifest = self._current()
        manifest.parts = {
            name: part
            for name, part in manifest.parts.items()
            if keep(name.partition("=")[2])
        }
        manifest.parts.update(self._write_partitions(df, partition_by))
        self._commit(manifest, df.schema, batch)

    def append(self, df: DataFrame, batch: BatchId) -> DataFrame:
        """Append `df` idempotently and return the written rows. A replayed batch replaces its earlier rows.

        If those rows have already been compacted, they are retained and the replay is not committed.
        """
        if isinstance(batch, int) and batch > 0 and batch % MOST_LOOSE_BATCHES == 0:
            self.compact()
        manifest, part = self._current(), self._write(df)
        if str(batch) in manifest.parts or not manifest.has_applied(batch):
            manifest.parts[str(batch)] = part
            self._commit(manifest, df.schema, batch)
        return self._scan(df.schema, part)

    def compact(self) -> None:
        """Merge the folders appended since the last compaction into one, rebalancing file sizes."""
        manifest = self._current()
        if uncompacted_batches := [
            name for name in manifest.parts if name and "=" not in name
        ]:
            df = self._scan(
                StructType.fromJson(manifest.schema),
                *map(manifest.parts.pop, uncompacted_batches),
            )
            compacted_part = self._write(df.hint("rebalance"))
            manifest.parts[compacted_part] = compacted_part
            self._commit(manifest, df.schema, None)

    def declare(self, schema: StructType) -> None:
        """Commit an empty table with the given schema."""
        self._commit(_Manifest(), schema, None)

    def superseded(self) -> list[str]:
        """List unreferenced data folders, which a retention job may delete while no writer is active."""
        active_versions = {
            part.partition("/")[0] for part in self._current().parts.values()
        }
        return [
            (self.folder / name).path
            for name in self.folder.names()
            if name not in active_versions
        ]

    def as_sql(self) -> str:
        """Build a SELECT over the table's current snapshot that any Spark session can run."""
        manifest = self._current()
        schema = StructType.fromJson(manifest.schema)
        selects = [
            f"{_build_select_sql(schema, dict.fromkeys(schema.names, 'NULL'))} WHERE false"
        ]
        for part in manifest.parts.values():
            segments = (segment.split("=") for segment in part.split("/"))
            partition_values = {
                column: repr(unquote(value)) for column, value in segments
            }
            selects.append(
                f"{_build_select_sql(schema, partition_values)} FROM parquet.`{(self.folder / part).path}`"
            )
        return " UNION ALL ".join(selects)

    def _write(self, df: DataFrame, partition_by: str | None = None) -> str:
        version = f"table_version=v{uuid.uuid4().hex}"
        df.write.parquet((self.folder / version).path, partitionBy=partition_by)
        return version

    def _write_partitions(self, df: DataFrame, partition_by: str) -> dict[str, str]:
        # Rebalancing splits skewed partitions across tasks and coalesces small ones into few files.
        return self._partitions(
            self._write(df.hint("rebalance", partition_by), partition_by)
        )

    def _partitions(self, version: str) -> dict[str, str]:
        return {name: f"{version}/{name}" for name in (self.folder / version).names()}

    def _scan(self, schema: StructType, *parts: str) -> DataFrame:
        if not parts:
            return self.folder.spark.createDataFrame([], schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*((self.folder / part).path for part in parts)).select(
            *schema.names
        )

    def _current(self) -> _Manifest:
        return _Manifest(**(self._manifests.latest() or {}))

    def _commit(
        self, manifest: _Manifest, schema: StructType, batch: BatchId | None
    ) -> None:
        manifest.schema = schema.jsonValue()
        if batch is not None:
            manifest.record(batch)
        self._manifests.add(asdict(manifest))


class Warehouse:
    """A collection of tables under one root folder, with a namespace per layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).absolute()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, new_scratch_folder(spark, "warehouse").path)

    def table(self, layer: str, name: str) -> Table:
        return Table(self.root / layer / name)

    def publish(
        self,
        layer: str,
        database: str,
        descriptions: Mapping[str, TableDescription] | None = None,
    ) -> None:
        """Publish a layer's current table snapshots as Spark catalog views in `database`, for SQL and BI tools."""
        location = self.root / "databases" / database
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location.path!r}"
        )
        for name in (self.root / layer).names():
            if (table := self.table(layer, name)).exists():
                description = (descriptions or {}).get(name)
                comments = (
                    _build_comment_clauses(table.read().columns, description)
                    if description
                    else ""
                )
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW `{database}`.`{name}` {comments} AS {table.as_sql()}"
                )


def _build_comment_clauses(
    columns: Sequence[str], description: TableDescription
) -> str:
    """Build the column and view COMMENT clauses of a CREATE VIEW statement."""
    column_clauses = (
        f"`{name}` COMMENT {description.column(name)!r}" for name in columns
    )
    return f"({', '.join(column_clauses)}) COMMENT {description.table!r}"


def _build_select_sql(schema: StructType, literals: dict[str, str]) -> str:
    exprs = {name: f"`{name}`" for name in schema.names} | literals
    columns = (
        f"try_cast({exprs[col.name]} AS {col.dataType.simpleString()}) AS `{col.name}`"
        for col in schema
    )
    return f"SELECT {', '.join(columns)}"
