"""Incremental file ingestion from a landing directory. Each file name is loaded only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.file_names import percent_decode, storable
from tillhouse.plans.changes.batches import load_periods
from tillhouse.plans.ingest import feeds
from tillhouse.plans.ingest.feeds import Feed
from tillhouse.sinks.files import write_named_files
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources import landing
from tillhouse.streaming.live import LiveTable

FILES_PER_BATCH = 100_000


class LiveShards(LiveTable):
    """Appends the declared columns of a feed's new files to ``live_<table>``, and data errors to its issues table."""

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self._feed = feed
        self.table = warehouse.table(f"live_{feed.table}").create(
            {"file_name": "string", **feed.layout.columns}
        )
        self.issues = warehouse.table(f"live_{feed.table}_issues")

    def apply(self, batch_df: DataFrame, number: int) -> None:
        # Spark's file source duplicates a batch's files if any file name contains a glob character, like "a[1].txt".
        with self._feed.read(
            batch_df.dropDuplicates(["file_name"])
        ).read_once() as parsed_batch:
            self.issues.append(parsed_batch.issues(), number)
            self.table.append(parsed_batch.declared_rows("file_name"), number)

    def load_new_files(self, landing_dir: str) -> "LiveShards":
        """Load all files in ``landing_dir`` that no earlier run has loaded, then stop."""
        self.drain(self._watch(landing_dir))
        return self

    def load_archived_files(self, archive_df: DataFrame, runs: int) -> "LiveShards":
        """Extract archived files to a landing directory in arrival order, and load them over several runs."""
        landing_dir = f"{self.table.path}/_feed/landing"
        file_name_col = col("file_name")
        files_df = self._feed.select(archive_df).withColumns(
            {
                "file_name": storable(file_name_col),
                "loaded_at": col("arrived_at"),
                "piece_no": lit(0),
            }
        )
        for period in load_periods([files_df], runs):
            write_named_files(
                landing.find_missing_files(
                    landing_dir, period.of(files_df), file_name_col
                ),
                landing_dir,
            )
            self.drain(
                self._watch(landing_dir).withColumn(
                    "file_name", percent_decode(file_name_col)
                )
            )
        return self

    def _watch(self, landing_dir: str) -> DataFrame:
        return landing.stream_folder(self.table.spark, landing_dir, FILES_PER_BATCH)


def load_shards_incrementally(
    spark: SparkSession, source: str, target: str | None = None, runs: int = 2
) -> DataFrame:
    """Load newly arrived customer CSV shards as a file stream, processing each file exactly once."""
    shards = LiveShards(Warehouse(spark, target), feeds.CUSTOMERS)
    if landing.is_archived(spark, source):
        return shards.load_archived_files(
            landing.open_landing(spark, source), runs
        ).read()
    return shards.load_new_files(source).read()
