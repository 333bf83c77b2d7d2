"""Read landing zone Parquet files with Spark's Parquet source, using each file's own schema."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit, pmod, timestamp_add

from tillhouse import schemas
from tillhouse.functions.times import EPOCH, timestamp_literal
from tillhouse.session import scratch_folder
from tillhouse.sources.typed import Scan
from tillhouse.sources.unpacked import FileFormat, FileMetadata, origin

NANOS_TYPE_PREFIX = "timestamp[ns"


class Parquet(FileFormat):
    def inspect(self, content: bytes) -> FileMetadata:
        file = pq.ParquetFile(
            pa.BufferReader(content), coerce_int96_timestamp_unit="us"
        )
        return FileMetadata(
            {field.name: str(field.type) for field in file.schema_arrow},
            file.metadata.num_rows,
        )

    def scan(
        self, spark: SparkSession, folder: str, types: dict[str, str], **options
    ) -> Scan:
        nanos_columns = [
            name
            for name, data_type in types.items()
            if data_type.startswith(NANOS_TYPE_PREFIX)
        ]
        if not nanos_columns and len({name.lower() for name in types}) == len(types):
            return _scan_with_record_numbers(
                spark.read.options(recursiveFileLookup=True, **options).parquet(folder)
            )
        # Nanosecond timestamps and column names that differ only in case require session-level config.
        # Read these files in an isolated session and stage a copy that any session can read.
        isolated_spark = spark.newSession()
        staging_path = f"{scratch_folder(spark, 'parquet')}/rows"
        isolated_spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        isolated_spark.conf.set("spark.sql.caseSensitive", "true")
        df = isolated_spark.read.options(recursiveFileLookup=True, **options).parquet(
            folder
        )
        scan = _scan_with_record_numbers(
            df.withColumns(
                {name: _from_nanos(col(schemas.quoted(name))) for name in nanos_columns}
            )
        )
        scan.rows.write.parquet(staging_path)
        return replace(
            scan, rows=spark.read.schema(scan.rows.schema).parquet(staging_path)
        )


def _scan_with_record_numbers(df: DataFrame) -> Scan:
    return Scan.of(
        df, col("row_index") + 1, **origin(), row_index=col("_metadata.row_index")
    )


def _from_nanos(nanos: Column) -> Column:
    micros = call_function("div", nanos - pmod(nanos, lit(1000)), lit(1000))
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))
