"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> Folder:
        """Return this folder with a fully qualified URI, which resolves identically in any process."""
        fs, path = self._handle
        return Folder(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._handle
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._handle
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        fs, path = self._handle
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def move_to(self, target: Folder) -> None:
        """Move to `target` with a single rename. Raise `OSError` if `target` exists or the rename fails."""
        fs, path = self._handle
        if target.exists() or not fs.rename(path, target._handle[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_json(self, name: str) -> Any:
        fs, path = (self / name)._handle
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_file = self / f".{uuid.uuid4().hex}"
        fs, path = temp_file._handle
        with closing(fs.create(path, False)) as stream:
            stream.write(json.dumps(value).encode())
        temp_file.move_to(self / name)

    @cached_property
    def _handle(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
