"""Read self-describing landing files with Spark's native sources, using one scan per schema.

Executors inspect each file's metadata and unpack the file into a shared folder for its schema. The path encodes
the file's lineage, so it can be recovered for each row without a join:

    <schema>/t<arrival time in microseconds>x<hex-encoded file name, split into path segments of 200 digits>
"""

import hashlib
import json
import textwrap
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    replace,
    substring_index,
    timestamp_add,
    unhex,
    when,
)

from tillhouse import storage
from tillhouse.functions.times import EPOCH, timestamp_literal
from tillhouse.operators.joins import lookup, union_all
from tillhouse.session import materialize, scratch_folder, create_local_df
from tillhouse.sources import records
from tillhouse.sources.delivery import Layout
from tillhouse.sources.typed import Scan, TypedDelivery
from tillhouse.steps import run_each

HEX_DIGITS_PER_NAME = 200
LISTING_SCHEMA = (
    "file_name string, arrived_at timestamp_ntz, "
    "schema_id string, schema string, columns array<string>, n_records bigint, problem string"
)


class FileMetadata(NamedTuple):
    """A file's declared column types, in the format's native notation, and its record count."""

    types: dict[str, str]
    n_records: int


class FileFormat(ABC):
    @abstractmethod
    def inspect(self, content: bytes) -> FileMetadata:
        """Read the file's metadata, raising an error if it shows that the file is incomplete."""

    @abstractmethod
    def scan(
        self, spark: SparkSession, folder: str, types: dict[str, str], **options
    ) -> Scan:
        """Scan the files in ``folder``, all of which have the given column ``types``."""


def origin() -> dict[str, Column]:
    """Return the ``file_name`` and ``arrived_at`` lineage columns, parsed from each unpacked file's path."""
    encoded_name = substring_index("_metadata.file_path", "t", -1)
    micros = substring_index(encoded_name, "x", 1).cast("bigint")
    return {
        "file_name": unhex(
            replace(substring_index(encoded_name, "x", -1), lit("/"))
        ).cast("string"),
        "arrived_at": timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH)),
    }


class UnpackedFiles:
    """Landing files of a single format. A file that cannot be read in full yields no rows."""

    def __init__(self, files: DataFrame, file_format: FileFormat):
        self._spark = files.sparkSession
        self._format = file_format
        self._folder = scratch_folder(self._spark, "unpacked")
        self._listing = materialize(
            _unpack(files, file_format, storage.arrow_uri(self._spark, self._folder))
        )
        by_schema = self._listing.filter(col("problem").isNull()).groupBy(
            "schema_id", "schema"
        )
        schema_groups = by_schema.agg(
            count("*").alias("n_files"), F.sum("n_records").alias("n_records")
        ).collect()
        schema_groups.sort(key=lambda group: (-group.n_files, group.schema))
        scan_results = run_each(self._spark, self._open, schema_groups)
        self._scans = [scan for scan, _ in scan_results if scan]
        if corrupt_dfs := [df for _, df in scan_results if df is not None]:
            errors_df = union_all(corrupt_dfs).withColumn(
                "damage", lit(f"{records.UNREADABLE_FILE}: its records cannot be read")
            )
            listing_df = lookup(self._listing, errors_df, "file_name")
            self._listing = listing_df.withColumn(
                "problem", coalesce("problem", "damage")
            )

    def delivery(self, layout: Layout = Layout()) -> TypedDelivery:
        return TypedDelivery(
            self._spark,
            self._scans,
            layout,
            self._listing.select("file_name", "problem").dropna(),
        )

    def records(self) -> DataFrame:
        """Return the files in the ``sources.records`` schema, for format-agnostic jobs."""
        columns = when(col("problem").isNull(), col("columns")).alias("columns")
        headers_df = self._listing.select(
            *records.FILE_COLUMNS, lit(0).alias("record_no"), columns, "problem"
        )
        return union_all(
            [
                create_local_df(self._spark, [], records.SCHEMA),
                headers_df,
                *map(Scan.records, self._scans),
            ]
        )

    def _open(self, schema_group) -> tuple[Scan | None, DataFrame | None]:
        """Return a scan of one schema's valid files and the names of its corrupt files, if any.

        A validation scan reads every value, ignoring errors. A file is valid if the row count matches its metadata.
        """
        folder = f"{self._folder}/{schema_group.schema_id}"
        types = json.loads(schema_group.schema)
        expected_df = self._listing.filter(col("schema_id") == schema_group.schema_id)
        try:
            scan = self._format.scan(
                self._spark, folder, types, ignoreCorruptFiles=True
            )
        except AnalysisException:
            return None, expected_df.select("file_name")
        # Always true, but opaque to the optimizer, which prevents column pruning and forces a full read.
        is_read = (
            F.hash(
                lit(0), *[scan.column(name)[0].isNull() for name in scan.names]
            ).bitwiseOR(1)
            != 0
        )
        n_read = count_if(is_read)
        if scan.rows.agg(n_read).first()[0] == schema_group.n_records:
            return self._format.scan(self._spark, folder, types), None
        actual_df = scan.rows.groupBy("file_name").agg(n_read.alias("n_records"))
        mismatched_df = expected_df.filter(col("n_records") > 0).join(
            actual_df, ["file_name", "n_records"], "left_anti"
        )
        corrupt_df = materialize(mismatched_df.select("file_name"))
        valid_df = lookup(scan.rows, corrupt_df, "file_name", how="left_anti")
        return Scan(scan.names, scan.types, valid_df, scan.record_no), corrupt_df


def _unpack(files: DataFrame, file_format: FileFormat, uri: str) -> DataFrame:
    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)

        def unpack_file(
            name: pa.Scalar, arrived_at: pa.Scalar, content: pa.Scalar
        ) -> tuple:
            try:
                types, n_records = file_format.inspect(content.as_py())
            except records.ENVIRONMENT_ERRORS:
                raise
            except Exception as error:
                return (
                    None,
                    None,
                    None,
                    None,
                    f"{records.UNREADABLE_FILE}: {str(error)!a}",
                )
            schema = json.dumps(types, sort_keys=True)
            hex_name = name.as_py().encode().hex()
            schema_id = hashlib.sha256(schema.encode()).hexdigest()[:32]
            path = f"{root}/{schema_id}/t{arrived_at.value}x{'/'.join(textwrap.wrap(hex_name, HEX_DIGITS_PER_NAME))}"
            temp_path = f"{root}/{uuid.uuid4().hex}.draft"
            filesystem.create_dir(path.rpartition("/")[0])
            with filesystem.open_output_stream(temp_path, compression=None) as out:
                out.write(content.as_buffer())
            filesystem.move(temp_path, path)
            return schema_id, schema, list(types), n_records, None

        arrow_types = (
            pa.string(),
            pa.string(),
            pa.list_(pa.string()),
            pa.int64(),
            pa.string(),
        )
        for batch in filter(len, batches):
            metadata_arrays = map(
                pa.array, zip(*map(unpack_file, *batch.columns)), arrow_types
            )
            names = [field.split()[0] for field in LISTING_SCHEMA.split(", ")]
            yield pa.record_batch([*batch.columns[:2], *metadata_arrays], names)

    return files.select(*records.FILE_COLUMNS, "content").mapInArrow(
        unpack_partition, LISTING_SCHEMA
    )
