"""Read landing zone files as rows of ``file_name``, ``arrived_at``, ``size_bytes`` and ``content``.

A delivery consists of many small files with differing schemas, some of them corrupt. Treating each file as a row
lets a single scan read them all in parallel, whereas Spark's file sources would need one scan per schema and could
not report which file failed. A task holds several copies of a file in memory, so use ``sources.datasets`` for
files larger than a few tens of megabytes.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, unix_millis

from tillhouse import schemas, storage
from tillhouse.functions import file_names
from tillhouse.functions.times import from_epoch_millis
from tillhouse.session import ensure_parallelism

ARCHIVE = "landing_files.parquet"
# File names that Spark treats as hidden, excluding Hadoop's own checksum sidecar files.
HIDDEN_FILE_PATTERN = r"(?s)(?!\..*\.crc\Z)(_[^=]*|\..*|.*\._COPYING_)"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def is_archived(spark: SparkSession, source: str) -> bool:
    """Return whether ``source`` stores its files in an archive table rather than as raw files."""
    return storage.exists(spark, f"{source}/{ARCHIVE}")


def open_landing(spark: SparkSession, source: str) -> DataFrame:
    """Read the archive table in ``source`` if there is one, otherwise the folder's raw files."""
    if is_archived(spark, source):
        return read_archive(spark, f"{source}/{ARCHIVE}")
    return read_folder(spark, source)


def list_landing(spark: SparkSession, source: str) -> DataFrame:
    """Like ``open_landing``, but include the empty and hidden files that a folder scan skips."""
    files_df = open_landing(spark, source)
    return (
        files_df
        if is_archived(spark, source)
        else files_df.unionByName(_read_skipped_files(spark, source))
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet archive table that stores one file per row."""
    files_df = spark.read.schema(schemas.ddl(schemas.LANDING_FILE)).parquet(path)
    return ensure_parallelism(files_df, "file_name").withColumn(
        "size_bytes", length("content").cast("bigint")
    )


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a folder or glob. Files excluded by a filter on ``file_name`` are never opened."""
    return _to_landing_files(spark.read.format("binaryFile").load(path))


def stream_folder(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream the files in a folder, emitting each file name once."""
    # By default Spark stops tracking files a week older than the newest and ignores new arrivals that old.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return _to_landing_files(
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**options)
        .load(path)
    )


def named(files_df: DataFrame, pattern: str) -> DataFrame:
    """Filter to files whose full name matches ``pattern``, where ``*`` is a wildcard."""
    return files_df.filter(file_names.matches_glob(col("file_name"), pattern))


def find_missing_files(folder: str, df: DataFrame, file_name: Column) -> DataFrame:
    """Return the rows whose ``file_name`` is not in ``folder``. Only the folder listing is read."""
    if not storage.exists(df.sparkSession, folder):
        return df
    existing_df = read_folder(df.sparkSession, folder).select(
        col("file_name").alias("_present")
    )
    return df.join(existing_df, file_name == col("_present"), "left_anti")


def _read_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the folder's empty and hidden files in a single task, then read those few files in parallel."""
    uri = storage.arrow_uri(spark, folder)

    def list_skipped(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for file in filesystem.get_file_info(FileSelector(root, allow_not_found=True)):
            if file.is_file and (
                not file.size or re.fullmatch(HIDDEN_FILE_PATTERN, file.base_name)
            ):
                yield pa.record_batch(
                    {"file_name": [file.base_name], "millis": [file.mtime_ns // 10**6]}
                )

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            for row_index, name in enumerate(batch["file_name"].to_pylist()):
                with filesystem.open_input_file(f"{root}/{name}") as file:
                    yield batch.slice(row_index, 1).append_column(
                        "content", pa.array([file.read()], pa.binary())
                    )

    skipped_df = (
        spark.range(0, 1, 1, 1)
        .mapInArrow(list_skipped, "file_name string, millis bigint")
        .repartition("file_name")
    )
    return skipped_df.mapInArrow(
        read_contents, "file_name string, millis bigint, content binary"
    ).select(
        "file_name",
        from_epoch_millis(col("millis")).alias("arrived_at"),
        "content",
        length("content").cast("bigint").alias("size_bytes"),
    )


def _to_landing_files(binary_files_df: DataFrame) -> DataFrame:
    return binary_files_df.select(
        file_names.percent_decode(col("_metadata.file_name")).alias("file_name"),
        from_epoch_millis(unix_millis("modificationTime")).alias("arrived_at"),
        "content",
        col("length").alias("size_bytes"),
    )
