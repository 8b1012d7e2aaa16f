"""Base class for streaming jobs: a checkpointed query that upserts micro-batches into tables.

Spark maintains the running state and emits the full updated value of every changed key. Upserting
these values is idempotent, so a batch can safely be replayed after a restart. No job sets a
watermark: evicting state would make a drafted player available again, or drop a late stat line.

Static inputs, such as the leagues table, may change while a job is stopped. Each job therefore
records their fingerprint and runs a full refresh on startup if it is different or missing.
Otherwise it publishes only the rows affected by each batch.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterlab.sources.files import StateMarker
from rosterlab.sources.stored import StoredTable


class StreamJob(ABC):
    """Keeps `table` up to date from the streaming DataFrame `changes_df`.

    All state needed to resume the job is stored in `folder`.
    """

    def __init__(self, changes_df: DataFrame, folder: str, table: StoredTable) -> None:
        self.spark = changes_df.sparkSession
        self.table = table
        self._changes = changes_df
        self._checkpoint = f"{folder}/checkpoint"
        self._published_from = StateMarker(self.spark, f"{folder}/published_from")
        self._fixed_inputs = ""
        self._has_published = False

    def resume(self, fingerprint: str) -> None:
        """Set the fingerprint of the static inputs of `table`. Call this before starting the job."""
        self._fixed_inputs = fingerprint
        self._has_published = (
            self.table.exists() and self._published_from.read() == fingerprint
        )

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> DataFrame:
        """Merge a micro-batch into the job's persisted state and return the batch as stored."""

    def publish(self, upserted_df: DataFrame | None) -> None:
        """Refresh `table` from the state: incrementally for `upserted_df`, or in full if None.

        This is a no-op for jobs whose state table is also their output table.
        """

    def apply(self, batch_df: DataFrame) -> None:
        """Process one micro-batch of changes idempotently."""
        if self._has_published:
            self.publish(self.absorb(batch_df))
            return
        # Clear the fingerprint first so an interruption cannot leave a stale one on a new table.
        self._published_from.write("")
        self.absorb(batch_df)
        self.publish(None)
        self._published_from.write(self._fixed_inputs)
        self._has_published = True

    def result(self) -> DataFrame:
        """Return the job's latest published output."""
        return self.table.read()

    def start(self, trigger_interval: str = "10 seconds") -> StreamingQuery:
        """Publish the current state if needed, then start the streaming query."""
        self._open()
        return self._writer().trigger(processingTime=trigger_interval).start()

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        self._open()
        return self.result()

    def _open(self) -> None:
        if not self._has_published:
            self.apply(self.spark.createDataFrame([], self._changes.schema))

    def _writer(self) -> DataStreamWriter:
        return (
            self._changes.writeStream.outputMode("update")
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(lambda batch_df, _batch_id: self.apply(batch_df))
        )
