"""Read large, well-formed datasets with Spark's native splittable sources.

Use these readers for extracts with multi-gigabyte files. They fail on a corrupt file, whereas the landing
readers report it and continue.
"""

import csv
import io
import re
import string
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    raise_error,
    udf,
    unix_millis,
    when,
)
from pyspark.sql.types import DataType

from tillhouse import schemas, storage
from tillhouse.functions.file_names import percent_decode, get_reader_format
from tillhouse.functions.times import from_epoch_millis
from tillhouse.session import materialize
from tillhouse.sources.avro_files import AVRO_FORMAT
from tillhouse.sources.conform import Conformed
from tillhouse.sources.delivery import Delivery, Layout
from tillhouse.sources.formats import read_records
from tillhouse.sources.landing import read_folder
from tillhouse.sources.typed import Scan, TypedDelivery

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_dataset(
    spark: SparkSession,
    path: str,
    columns: schemas.Columns | None = None,
    file_format: str | None = None,
    line_breaks_in_cells: bool = True,
) -> DataFrame:
    """Read a file, folder or glob, inferring the format from the extension unless ``file_format`` is given.

    If ``columns`` is given, return exactly those columns, with null for values that cannot be cast. Otherwise,
    infer the schema. A CSV file can be split across tasks only if no cell contains a line break.
    """
    dataset = open_dataset(
        spark,
        path,
        Layout(columns or {}, reserved=()),
        file_format,
        line_breaks_in_cells,
    )
    return dataset.declared_rows() if columns else dataset.rows()


def open_dataset(
    spark: SparkSession,
    path: str,
    layout: Layout,
    file_format: str | None = None,
    line_breaks_in_cells: bool = True,
) -> Delivery:
    """Like ``read_dataset``, but apply a feed's full layout and return a ``Delivery`` that reports invalid values."""
    file_format = file_format or get_reader_format(path)
    if file_format in ("json", "excel"):
        return Conformed(
            _fail_on_invalid_records(
                read_records(read_folder(spark, path), file_format)
            ),
            layout,
        )
    if file_format == "csv":
        shards = _read_csv_shards(
            spark, path, line_breaks_in_cells, as_text=bool(layout.columns)
        )
    elif file_format == "avro":
        shards = [_read_avro(spark, path, layout)]
    else:
        shards = [spark.read.parquet(path, mergeSchema=True)]
    metadata_cols = {
        "file_name": percent_decode(col("_metadata.file_name")),
        "arrived_at": from_epoch_millis(
            unix_millis("_metadata.file_modification_time")
        ),
        # Only Parquet has a row index. In other formats, a task starting mid-file cannot know its record numbers.
        "row_index": (
            col("_metadata.row_index") if file_format == "parquet" else lit(None)
        ),
    }
    return TypedDelivery(
        spark,
        [Scan.of(shard, col("row_index") + 1, **metadata_cols) for shard in shards],
        layout,
    )


def _fail_on_invalid_records(records_df: DataFrame) -> DataFrame:
    error = raise_error(concat_ws(": ", "file_name", "problem"))
    return records_df.filter(when(col("problem").isNull(), True).otherwise(error))


def _read_avro(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read Avro files, adding missing declared columns to the schema because Spark infers it from only one file."""
    schema = spark.read.format(AVRO_FORMAT).load(path).schema
    for name, data_type in layout.columns.items():
        if name not in schema.names and layout.aliases.get(name) not in schema.names:
            schema = schema.add(name, DataType.fromDDL(data_type))
    return spark.read.format(AVRO_FORMAT).schema(schema).load(path)


def _read_first_line(uri: str) -> str | None:
    """Return a file's first non-empty line. Avoids Spark's text source, which would read the whole file."""
    filesystem, path = FileSystem.from_uri(
        storage.to_arrow_uri(quote(uri, safe=string.punctuation))
    )
    with io.TextIOWrapper(
        filesystem.open_input_stream(path), "utf-8-sig", "replace"
    ) as lines:
        return next((line.rstrip("\n") for line in lines if line != "\n"), None)


def _read_csv_shards(
    spark: SparkSession, path: str, line_breaks_in_cells: bool, as_text: bool
) -> list[DataFrame]:
    """Return one DataFrame per distinct header, because a single scan would match columns by position, not name."""
    paths_df = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    first_line = udf(_read_first_line, "string", useArrow=True)("file_path")
    headers_df = materialize(paths_df.withColumn("header", first_line)).dropna()
    headers = sorted(
        header for (header,) in headers_df.select("header").distinct().collect()
    )

    def get_paths_for_header(header: str) -> list[str]:
        """List individual files only if headers differ. Paths are escaped because Spark treats them as globs."""
        if len(headers) == 1:
            return [path]
        matching_df = headers_df.filter(col("header") == header).select(
            percent_decode(col("file_path"))
        )
        return [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", file_path)
            for (file_path,) in matching_df.toLocalIterator()
        ]

    def read_shard(header: str, paths: list[str]) -> DataFrame:
        reader = spark.read.options(
            **CSV_DIALECT,
            multiLine=line_breaks_in_cells,
            enforceSchema=False,
            mode="FAILFAST"
        )
        if not as_text:
            return reader.csv(paths, inferSchema=True)
        (column_names,) = csv.reader([header])
        return reader.csv(
            paths, schema=schemas.ddl(dict.fromkeys(column_names, "string"))
        )

    return [read_shard(header, get_paths_for_header(header)) for header in headers]
