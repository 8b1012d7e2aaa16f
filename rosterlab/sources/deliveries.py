"""Incremental ingestion that passes each feed file to a recurring job once.

Spark's file source tracks processed files by path, so it would miss a file overwritten in place.
A ledger of file sizes and modification times detects overwrites. A new *generation*, with its own
checkpoint, then reprocesses the entire feed.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame

from rosterlab.reporting import LOG
from rosterlab.sources.feeds import FILE_METADATA_EXPR, Feeds
from rosterlab.sources.files import Folder
from rosterlab.sources.scratch import materialize
from rosterlab.sources.stored import KeyedTable


class DeliveryTracker:
    """Tracks the files delivered to feed `name` since its last merge into the target table.

    Progress is stored inside the target table's folder, so deleting the table resets ingestion.

    Attributes:
        files: The `file` metadata struct of every file currently in the feed.
    """

    def __init__(
        self, feeds: Feeds, name: str, target_path: str, files_per_batch: int = 2000
    ) -> None:
        self._feeds = feeds
        self._name = name
        self._files_per_batch = files_per_batch
        source_hash = hashlib.sha256(feeds.location(name).encode()).hexdigest()[:16]
        self._folder = Folder(
            feeds.spark, f"{target_path}/deliveries/{name}/{source_hash}"
        )
        self.files = feeds.files(name)

    def take(self, merge: Callable[[DataFrame], object]) -> bool:
        """Call `merge` on each batch of new rows and return whether any batch was processed.

        Batches include the `file` metadata column. Rows are replayed after an interruption or a
        file overwrite, so `merge` must be idempotent. A feed backed by a stored table is read in
        full on every call.
        """
        if self._feeds.is_stored(self._name):
            merge(self._feeds[self._name].selectExpr("*", FILE_METADATA_EXPR))
            return True
        stream_df = self._feeds.stream(
            self._name, self._files_per_batch, like_table=True
        )
        batch_ids = []

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            merge(batch_df)
            batch_ids.append(batch_id)

        writer = stream_df.selectExpr("*", FILE_METADATA_EXPR).writeStream.foreachBatch(
            merge_batch
        )
        writer = writer.option("checkpointLocation", f"{self._generation()}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()
        return bool(batch_ids)

    def _generation(self) -> str:
        """Update the ledger and return the generation's path. An overwritten file starts a new one."""
        generation = 0
        while self._folder.has(str(generation + 1)):
            generation += 1
        files_df = self.files.selectExpr("file.path", "file")
        if self._ledger(generation).exists():
            ledger_df = (
                self._ledger(generation).read().withColumnRenamed("file", "known")
            )
            changed_df = materialize(
                files_df.join(ledger_df, "path", "left").filter("NOT file <=> known")
            )
            if rewritten := changed_df.filter("known IS NOT NULL").first():
                LOG.warning(
                    "%s was rewritten, so all of %s is read", rewritten.path, self._name
                )
                generation += 1
            else:
                files_df = changed_df.drop("known")
        self._ledger(generation).upsert(files_df)
        return self._folder / str(generation)

    def _ledger(self, generation: int) -> KeyedTable:
        return KeyedTable(
            self._feeds.spark, self._folder / f"{generation}/files", ["path"]
        )
