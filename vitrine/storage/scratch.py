"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vitrine.storage.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_RELEASE_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch folder. Folders are grouped by Spark application so they can be expired together."""
    app_id = spark.sparkContext.applicationId
    return (
        get_checkpoint_folder(spark)
        / f"vitrine-{app_id}"
        / f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query for the duration of the block.

    A job that materializes each step then needs disk space only for its largest shuffle, not for all of them.
    """
    previous_value = spark.conf.get(SHUFFLE_RELEASE_SETTING)
    spark.conf.set(SHUFFLE_RELEASE_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_RELEASE_SETTING, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch Parquet and read them back, so they are computed only once.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
