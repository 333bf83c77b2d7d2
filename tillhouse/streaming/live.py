"""Base class for streaming tables, with support for replaying stored tables as a stream."""

import json
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse import storage
from tillhouse.plans.changes.batches import load_periods
from tillhouse.session import short_lived_steps
from tillhouse.sinks.warehouse import Table

NUM_BATCHES = 3
COUNTS_FILE = "_TALLY"


class LiveTable(ABC):
    """A warehouse table that is updated after each micro-batch of a stream."""

    table: Table
    output_mode = "append"

    @abstractmethod
    def apply(self, batch_df: DataFrame, number: int) -> None:
        """Apply one micro-batch, where ``number`` is its batch ID.

        After a restart, Spark reruns the last batch with the same ID. Writes that use the ID as their
        idempotency key take effect only once.
        """

    def follow(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start a query on any stream with the expected schema, using a trigger such as ``processingTime="1 minute"``.

        The checkpoint is stored in the table's directory so that the two stay in sync.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_steps(batch_df.sparkSession):
                self.apply(batch_df, batch_id)

        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
            **trigger or {"processingTime": "0 seconds"}
        )
        return writer.start(
            outputMode=self.output_mode,
            checkpointLocation=f"{self.table.path}/_checkpoint",
        )

    def drain(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.follow(*streams, availableNow=True).awaitTermination()

    def read(self) -> DataFrame:
        return self.table.read()

    def replay(self, *sources: DataFrame, batches: int = NUM_BATCHES) -> "LiveTable":
        """Backfill or catch up by streaming the unprocessed rows of stored tables in load order.

        Each batch is staged with its row counts and then renamed into the feed directory, so the stream never
        reads a partial batch. If a load has grown since the last replay, only rows missing from the feed are added.
        """
        spark = self.table.spark
        feed_dir = f"{self.table.path}/_feed"
        storage.make_folder(spark, feed_dir)
        feed_globs = [
            f"{feed_dir}/*/{source_idx}" for source_idx in range(len(sources))
        ]
        streams = [
            spark.readStream.schema(df.schema).parquet(path)
            for path, df in zip(feed_globs, sources)
        ]
        last_batch_number = max(
            map(int, storage.list_folder(spark, feed_dir)), default=0
        )
        row_counts = (
            json.loads(
                storage.read_text(
                    spark, f"{feed_dir}/{last_batch_number}/{COUNTS_FILE}"
                )
            )
            if last_batch_number
            else {}
        )
        if last_batch_number:
            self.drain(*streams)
        for batch_number, period in enumerate(
            load_periods(sources, batches, row_counts), last_batch_number + 1
        ):
            staging_dir = f"{self.table.path}/_drafts/{uuid.uuid4().hex}"
            row_counts = row_counts | period.tally
            for source_idx, df in enumerate(map(period.of, sources)):
                if period.is_partly_seen:
                    df = df.exceptAll(
                        period.of(
                            spark.read.schema(df.schema).parquet(feed_globs[source_idx])
                        )
                    )
                df.write.parquet(f"{staging_dir}/{source_idx}")
            storage.write_text(
                spark, f"{staging_dir}/{COUNTS_FILE}", json.dumps(row_counts)
            )
            storage.rename(spark, staging_dir, f"{feed_dir}/{batch_number}")
            self.drain(*streams)
        return self
