"""Select the reader for landing files by file extension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions import file_names
from tillhouse.operators.joins import union_all
from tillhouse.sources.avro_files import Avro
from tillhouse.sources.conform import Conformed
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.delivery import Delivery, Layout
from tillhouse.sources.json_files import read_json
from tillhouse.sources.landing import named
from tillhouse.sources.parquet_files import Parquet
from tillhouse.sources.unpacked import UnpackedFiles
from tillhouse.sources.workbooks import read_workbooks
from tillhouse.steps import run_each

# Formats with per-cell types and formats with per-column types, respectively.
CELL_READERS = {"csv": read_csv, "json": read_json, "excel": read_workbooks}
TYPED_FORMATS = {"avro": Avro(), "parquet": Parquet()}


def read_delivery(
    files: DataFrame, file_format: str, layout: Layout = Layout()
) -> Delivery:
    if file_format in TYPED_FORMATS:
        return UnpackedFiles(files, TYPED_FORMATS[file_format]).delivery(layout)
    return Conformed(CELL_READERS[file_format](files), layout)


def read_records(files: DataFrame, file_format: str) -> DataFrame:
    """Read files into the record schema defined in ``sources.records``."""
    if file_format in TYPED_FORMATS:
        return UnpackedFiles(files, TYPED_FORMATS[file_format]).records()
    return CELL_READERS[file_format](files)


def read_matching(files: DataFrame, pattern: str) -> DataFrame:
    """Read records from files matching ``pattern``, inferring the format from the pattern's extension."""
    return read_records(named(files, pattern), file_names.get_reader_format(pattern))


def read_supported(files: DataFrame) -> DataFrame:
    """Read records from all supported files, inferring each file's format from its extension."""

    def read_format(file_format: str) -> DataFrame:
        return read_records(
            files.filter(file_names.reader(col("file_name")) == file_format),
            file_format,
        )

    return union_all(
        run_each(files.sparkSession, read_format, [*CELL_READERS, *TYPED_FORMATS])
    )
