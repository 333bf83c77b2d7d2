"""The common record schema for all landing formats, independent of each file's columns.

Each file produces one *header* row, with ``record_no`` 0, and one row per record:

``file_name``, ``arrived_at``, ``record_no``
    The row's lineage.
``columns``
    The file's column names.
``cells``, ``kinds``
    The record's values as strings and their source types (see ``functions.cells``), both in the order
    of ``columns``. They may be shorter than ``columns``; ``kinds`` is null for CSV.
``problem``
    The reason the file or record cannot be loaded, or null. An unreadable file has only a header row.
"""

import codecs
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    col,
    floor,
    get,
    lit,
    map_from_arrays,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

SCHEMA = (
    "file_name string, arrived_at timestamp_ntz, record_no bigint, "
    "columns array<string>, cells array<string>, kinds array<string>, problem string"
)
FILE_COLUMNS = ("file_name", "arrived_at")
UNREADABLE_FILE = "unreadable file"
RECORDS_PER_SLICE = 5_000
# These errors do not indicate a corrupt file, so fail the job rather than skip valid data.
ENVIRONMENT_ERRORS = (MemoryError, ImportError)


class DecodedFile(NamedTuple):
    """The decoded contents of one file. ``cells`` and ``kinds`` hold one list per record."""

    columns: list[str | None] | None
    record_numbers: Sequence[int]
    cells: Sequence | pa.Array
    kinds: Sequence | pa.Array


def is_header() -> Column:
    return col("record_no") == 0


def is_valid_record() -> Column:
    """Return whether a row is a data record that can be loaded."""
    return ~is_header() & col("problem").isNull()


def unreadable_file_error(reason: str) -> Column:
    """Return the error message for a header row with null ``columns``, and null for all other rows."""
    # Checking the record number also blocks predicate pushdown on this column, which would parse the file twice.
    return when(is_header() & col("columns").isNull(), f"{UNREADABLE_FILE}: {reason}")


def get_column_value(array_column: str, name: str | Column) -> Column:
    """Return the ``cells`` or ``kinds`` element for the first column called ``name``, or null if there is none."""
    return get(array_column, (array_position("columns", name) - 1).cast("int"))


def as_json_object() -> Column:
    """Serialize a record as a JSON object of strings, keyed by its source file's column names."""
    names = array_distinct(array_compact("columns"))
    return to_json(
        map_from_arrays(
            names, transform(names, lambda name: get_column_value("cells", name))
        )
    )


def text_content() -> Column:
    """Decode a file's content as UTF-8 and strip any byte order mark. Return null for invalid UTF-8."""
    content, bom = col("content"), codecs.BOM_UTF8
    without_bom = when(
        content.substr(1, len(bom)) == bom, substr(content, lit(len(bom) + 1))
    ).otherwise(content)
    return try_validate_utf8(without_bom.cast("string"))


def repartition_records(df: DataFrame) -> DataFrame:
    """Rebalance slices of records across partitions to avoid skew from very large files."""
    sliced_df = df.withColumn("_slice", floor(col("record_no") / RECORDS_PER_SLICE))
    return sliced_df.hint("rebalance", "file_name", "_slice").drop("_slice")


def decode_binary_files(
    files_df: DataFrame, decode: Callable[[bytes], DecodedFile]
) -> DataFrame:
    """Decode a binary format that Spark has no built-in expression for. A file with any error yields no records."""

    def decode_file(
        lineage: dict[str, pa.Scalar], content: bytes
    ) -> Iterator[pa.RecordBatch]:
        try:
            columns, *record_fields = decode(content)
        except ENVIRONMENT_ERRORS:
            raise
        except Exception as error:
            yield _to_arrow(
                lineage,
                DecodedFile(None, [0], [None], [None]),
                f"{UNREADABLE_FILE}: {str(error)!a}",
            )
            return
        yield _to_arrow(lineage, DecodedFile(columns, [0], [None], [None]))
        for start in range(0, len(record_fields[0]), RECORDS_PER_SLICE):
            yield _to_arrow(
                lineage,
                DecodedFile(
                    columns,
                    *[
                        field[start : start + RECORDS_PER_SLICE]
                        for field in record_fields
                    ],
                ),
            )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *lineage_values, content in zip(*batch.columns):
                yield from decode_file(
                    dict(zip(FILE_COLUMNS, lineage_values)), content.as_py()
                )

    return repartition_records(
        files_df.select(*FILE_COLUMNS, "content").mapInArrow(decode_partition, SCHEMA)
    )


def _to_arrow(
    lineage: dict[str, pa.Scalar], decoded: DecodedFile, problem: str | None = None
) -> pa.RecordBatch:
    string_list_type = pa.list_(pa.string())
    n_rows = len(decoded.record_numbers)
    return pa.record_batch(
        {
            **{name: pa.repeat(value, n_rows) for name, value in lineage.items()},
            "record_no": pa.array(decoded.record_numbers, pa.int64()),
            "columns": pa.repeat(pa.scalar(decoded.columns, string_list_type), n_rows),
            "cells": pa.array(decoded.cells, string_list_type),
            "kinds": pa.array(decoded.kinds, string_list_type),
            "problem": pa.repeat(pa.scalar(problem, pa.string()), n_rows),
        }
    )
