"""File exports for downstream systems, with the format inferred from the path's extension."""

import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from tillhouse import schemas, storage
from tillhouse.functions.file_names import get_reader_format
from tillhouse.sinks.commits import MARKER, CommitFolder
from tillhouse.sinks.files import write_parts
from tillhouse.sinks.workbooks import write_workbooks
from tillhouse.sources.avro_files import AVRO_FORMAT
from tillhouse.sources.datasets import CSV_DIALECT, read_dataset

# A JSON array is parsed by a single task, so cap the file size to keep reads fast.
RECORDS_PER_JSON_FILE = 100_000
TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_csv(rows: DataFrame, folder: str) -> None:
    rows.write.options(**CSV_DIALECT, **TIMESTAMP_OPTIONS).csv(folder)


def write_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder)


def write_avro(rows: DataFrame, folder: str, avro_schema: str | None = None) -> None:
    options = {"avroSchema": avro_schema} if avro_schema else {}
    # Deflate is the only compression codec that every Avro reader must support.
    rows.write.format(AVRO_FORMAT).options(compression="deflate", **options).save(
        folder
    )


def write_json_arrays(
    rows: DataFrame, folder: str, records_per_file: int = RECORDS_PER_JSON_FILE
) -> None:
    """Write one JSON array of records per file, instead of the JSON Lines that Spark's writer produces."""
    json_df = rows.select(
        to_json(struct("*"), {"ignoreNullFields": "false", **TIMESTAMP_OPTIONS})
    )
    write_json_objects(json_df, folder, records_per_file)


def write_json_objects(
    objects: DataFrame, folder: str, records_per_file: int = RECORDS_PER_JSON_FILE
) -> None:
    """Like ``write_json_arrays``, but for a single column of records already serialized as JSON."""

    def write_json_array(batches: Iterator[pa.RecordBatch], stream: BinaryIO) -> None:
        for batch_index, batch in enumerate(batches):
            stream.write(b",\n  " if batch_index else b"[\n  ")
            stream.write(
                pc.binary_join(
                    pa.ListArray.from_arrays([0, len(batch)], batch[0]), ",\n  "
                )[0].as_buffer()
            )
        stream.write(b"\n]\n")

    write_parts(
        objects.toDF("object"), folder, "json", records_per_file, write_json_array
    )


WRITERS = {
    "csv": write_csv,
    "json": write_json_arrays,
    "avro": write_avro,
    "parquet": write_parquet,
    "excel": write_workbooks,
}


class Export:
    """An output directory, such as ``orders.avro``, that exposes only the latest complete write to any reader.

    Each write is staged under the adjacent ``_exports/orders.avro`` and replaces the output directory once committed.
    The previous output is moved to ``_exports``, where a retention job may delete it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.format = get_reader_format(path)
        parent, separator, self.name = self.path.rpartition("/")
        self._drafts = CommitFolder(spark, f"{parent}{separator}_exports/{self.name}")

    def is_finished(self) -> bool:
        self._publish()
        return storage.exists(self.spark, f"{self.path}/{MARKER}")

    def folder(self) -> str:
        """Return the output path, or raise ``FileNotFoundError`` if no write has been committed."""
        if not self.is_finished():
            raise FileNotFoundError(f"There is no finished output at {self.path}")
        return self.path

    def write(
        self,
        rows: DataFrame,
        skip_finished: bool = False,
        writer: Callable | None = None,
        **options,
    ) -> "Export":
        """Write ``rows`` with ``writer`` or the format's default writer, forwarding ``options`` to it."""
        if not (self.is_finished() and skip_finished):
            self._drafts.write(
                lambda folder: (writer or WRITERS[self.format])(rows, folder, **options)
            )
            self._publish()
        return self

    def read(self, columns: schemas.Columns | None = None) -> DataFrame:
        return read_dataset(self.spark, self.folder(), columns, self.format)

    def _publish(self) -> None:
        """Move the latest committed write from staging to the output path. Also completes an interrupted publish."""
        if (commit_no := self._drafts.latest()) is not None:
            if storage.exists(self.spark, self.path):
                storage.rename(
                    self.spark,
                    self.path,
                    f"{self._drafts.path}/replaced-{uuid.uuid4().hex}",
                )
            storage.rename(self.spark, self._drafts.subfolder(commit_no), self.path)
