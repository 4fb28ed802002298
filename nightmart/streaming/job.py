"""Base class for streaming jobs: file sources, checkpointing and idempotent micro-batches.

A watermark would drop late rows, and without one Spark's state store grows without bound. State
that grows with the data is therefore kept in partitioned tables, and each micro-batch reads only
the partitions it affects. After an interruption Spark replays the last micro-batch with the same
rows and batch ID, so every job's `apply` must be idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightmart.sources.schemas import INPUT_SCHEMAS
from nightmart.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A job that streams Parquet files from `<inbox>/<feed>/` into warehouse tables."""

    name: str
    feeds: tuple[str, ...]
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches go to `apply`, given one input stream per feed."""
        return streams[0]

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result, read from its tables."""

    def start(
        self, inbox: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        `every` is the trigger interval. If omitted, process the available files and stop.
        """
        streams = []
        for feed in self.feeds:
            reader = self.warehouse.spark.readStream.schema(INPUT_SCHEMAS[feed])
            if max_files:
                reader = reader.option("maxFilesPerTrigger", max_files)
            streams.append(reader.parquet(f"{inbox}/{feed}", recursiveFileLookup=True))
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.warehouse.path(f"_checkpoints/{self.name}")
            )
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, inbox: str) -> None:
        """Process the files that arrived since the last run, blocking until done."""
        self.start(inbox).awaitTermination()
