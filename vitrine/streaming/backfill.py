"""Replay historical data through a streaming job to populate its tables and state before it goes live."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.storage.folder import Folder
from vitrine.streaming.job import StreamJob

# Each delivery is split into about one file per core, subject to this minimum target row count.
MIN_ROWS_PER_FILE = 20_000


def backfill(job: StreamJob, history_df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay `history_df` into the job's inbox in load order and return the job's result.

    The history is split into equal `loaded_at` intervals, so rows with the same timestamp stay in one batch. The job
    stops after each batch and resumes from its checkpoint for the next, as it does between scheduled runs.

    The history is delivered once per warehouse. Calling again resumes an interrupted backfill, or lets another
    job on the same source catch up.
    """
    staging_folder = job.warehouse.root / "backfill" / job.source
    if not staging_folder.exists():
        if job.inbox.names():
            raise ValueError(
                f"{job.inbox.path} already has deliveries, so the history would arrive out of order"
            )
        temp_folder = job.warehouse.root / "backfill" / uuid.uuid4().hex
        _cut(history_df, batches, temp_folder)
        temp_folder.move_to(staging_folder)
    elif job.inbox.names():
        job.catch_up()
    job.inbox.create()
    for delivery in staging_folder.names():
        (staging_folder / delivery).move_to(job.inbox / f"backfill-{uuid.uuid4().hex}")
        job.catch_up()
    return job.result()


def _cut(history_df: DataFrame, batches: int, staging_folder: Folder) -> None:
    """Write one folder per time interval, named to sort chronologically. Empty input produces one empty delivery."""
    loaded_at_ms = F.unix_millis("loaded_at")
    min_ms, max_ms, row_count = history_df.agg(
        F.min(loaded_at_ms), F.max(loaded_at_ms), F.count("*")
    ).first()
    if not row_count:
        history_df.write.parquet((staging_folder / "empty").path)
        return
    bucket = F.floor((loaded_at_ms - min_ms) * batches / (max_ms - min_ms + 1))
    rows_per_file = max(
        MIN_ROWS_PER_FILE,
        row_count // (batches * staging_folder.spark.sparkContext.defaultParallelism),
    )
    # A partitioned write would sort each task's entire input in memory. One pass per interval avoids buffering rows.
    for (bucket_id,) in history_df.select(bucket).distinct().collect():
        writer = history_df.filter(bucket.eqNullSafe(bucket_id)).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(
            (
                staging_folder
                / f"span={batches if bucket_id is None else bucket_id:06}"
            ).path
        )
