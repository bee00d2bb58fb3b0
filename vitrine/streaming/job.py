"""Base class that manages a streaming job's source, checkpoint and output table."""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitrine.sources.tables import SCHEMAS
from vitrine.storage.warehouse import Warehouse

LIVE_NAMESPACE = "live"


class StreamJob(ABC):
    """A streaming job that reads the warehouse folder `inbox/<source>` and writes the table `live.<name>`."""

    name: ClassVar[str]
    source: ClassVar[str]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.inbox = warehouse.root / "inbox" / self.source
        self.table = warehouse.table(LIVE_NAMESPACE, self.name)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink without starting the query."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start streaming Parquet files from the inbox, resuming from the checkpoint if one exists.

        Deliveries should arrive in load order. Move all files with the same load time into the inbox as one folder.
        """
        spark = self.warehouse.spark
        self.inbox.create()
        stream_df = spark.readStream.schema(SCHEMAS[self.source]).parquet(
            self.inbox.path, recursiveFileLookup=True
        )
        writer = self.writer(stream_df).option(
            "checkpointLocation", (self.warehouse.root / "streams" / self.name).path
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> StreamingQuery:
        """Process all available data, then stop."""
        query = self.start(availableNow=True)
        query.awaitTermination()
        return query

    def result(self) -> DataFrame:
        return self.table.read()
