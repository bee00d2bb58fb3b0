"""Divide a large web archive into frame-aligned splits that tasks can read in parallel.

A frame's magic number can also occur inside another frame, for example when a payload is itself an archive, so the
first boundary a task finds in its byte range is only an estimate. The task scans frames from there to the end of the
range. An estimate is confirmed if the previous range ends at the same cursor; only mismatched ranges are rescanned.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.warc_format import Archive, Cursor, read_frames
from vitrine.storage.scratch import materialize

WINDOW_BYTES = 4 << 20

_SPLIT_SCHEMA = "path string, url string, stop long, start array<long>"


class _BufferedFile:
    """Random-access reader for a file of any size that buffers only the most recently read window."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._start = 0
        self._bytes = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._start or stop > self._start + len(self._bytes):
            self._start, self._bytes = start, self._file.read_at(
                max(stop - start, WINDOW_BYTES), start
            )
        return self._bytes[start - self._start : stop - self._start]

    def find(self, pattern: bytes, start: int) -> int:
        step = WINDOW_BYTES // 64
        for offset in range(start, self._size, step):
            if (
                match_index := self[offset : offset + step + len(pattern) - 1].find(
                    pattern
                )
            ) >= 0:
                return offset + match_index
        return -1


@contextmanager
def open_archive(url: str) -> Iterator[Archive]:
    """Open a file by its Hadoop URL on any file system PyArrow supports: local, HDFS, S3, GCS or Azure."""
    file_system, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", url))
    with file_system.open_input_file(path) as file:
        yield _BufferedFile(file)


def split_archives(
    files: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Split files (`path`, `url`, `length`) into one row and task per split, with `start` cursor and `stop` offset."""
    ranges = files.withColumn(
        "offset",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))),
    )
    ranges = ranges.select(
        "path",
        "url",
        F.least(F.col("offset") + split_bytes, "length").alias("stop"),
        "offset",
    )
    n_ranges = ranges.count()
    estimates = ranges.repartition(n_ranges).mapInArrow(
        partial(_estimate_splits, max_record_bytes), f"{_SPLIT_SCHEMA}, end array<long>"
    )
    splits = estimates.groupBy("path").applyInArrow(
        lambda table: _reconcile_splits(max_record_bytes, table), _SPLIT_SCHEMA
    )
    return materialize(splits).repartition(n_ranges)


def _scan_frames(
    archive: Archive, max_bytes: int, start: Cursor, stop: int
) -> tuple[Cursor, Cursor]:
    """Scan frames beginning in [`start`, `stop`). Return cursors at the first valid frame and after the last frame."""
    first_valid, end = None, start
    for frame in read_frames(archive, max_bytes, start, stop):
        if first_valid is None and not frame.error:
            first_valid = end
        end = frame.after
    return first_valid or start, end


def _estimate_splits(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with open_archive(row["url"]) as archive:
            start, end = _scan_frames(
                archive, max_bytes, Cursor(row.pop("offset")), row["stop"]
            )
        yield pa.RecordBatch.from_pylist([{**row, "start": start, "end": end}])


def _reconcile_splits(max_bytes: int, estimates: pa.Table) -> pa.Table:
    """Align each split of a file with the end of the previous one. Skip ranges that lie entirely within a frame."""
    cursor, splits = Cursor(), []
    with open_archive(estimates["url"][0].as_py()) as archive:
        for row in estimates.sort_by("stop").to_pylist():
            if cursor.offset < row["stop"]:
                start, end = Cursor(*row["start"]), Cursor(*row["end"])
                splits.append({**row, "start": cursor})
                cursor = (
                    end
                    if start == cursor
                    else _scan_frames(archive, max_bytes, cursor, row["stop"])[1]
                )
    return pa.Table.from_pylist(splits, estimates.drop_columns("end").schema)
