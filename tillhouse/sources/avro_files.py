"""Read Avro container files from the landing zone with Spark's Avro source, using each file's embedded schema."""

import io
import json

from pyspark.sql import SparkSession, Window
from pyspark.sql.functions import col, monotonically_increasing_id, row_number

from tillhouse.sources.typed import Scan
from tillhouse.sources.unpacked import FileFormat, FileMetadata, origin

# Spark ships this class, but registers the short name "avro" only with an extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
MAGIC = b"Obj\x01"
SYNC_BYTES = 16


class Avro(FileFormat):
    def inspect(self, content: bytes) -> FileMetadata:
        """Return the schema and record count. Checks every block, since Spark silently accepts truncated files."""
        stream = io.BytesIO(content)
        metadata = {}
        n_records = 0
        if stream.read(len(MAGIC)) != MAGIC:
            raise ValueError("not an Avro container")
        while n_entries := _read_zigzag_long(stream):
            if n_entries < 0:
                _read_zigzag_long(stream)
            metadata |= {
                stream.read(_read_zigzag_long(stream)): stream.read(
                    _read_zigzag_long(stream)
                )
                for _ in range(abs(n_entries))
            }
        sync_marker = block_marker = stream.read(SYNC_BYTES)
        while stream.tell() < len(content) and block_marker == sync_marker:
            n_records += _read_zigzag_long(stream)
            stream.seek(abs(_read_zigzag_long(stream)), io.SEEK_CUR)
            block_marker = stream.read(SYNC_BYTES)
        if block_marker != sync_marker or len(sync_marker) < SYNC_BYTES:
            raise ValueError("a block does not end where it should")
        fields = json.loads(metadata[b"avro.schema"])["fields"]
        return FileMetadata(
            {field["name"]: json.dumps(field["type"]) for field in fields}, n_records
        )

    def scan(
        self, spark: SparkSession, folder: str, types: dict[str, str], **options
    ) -> Scan:
        df = spark.read.format(AVRO_FORMAT).load(
            folder, recursiveFileLookup=True, **options
        )
        record_no = row_number().over(
            Window.partitionBy("file_name").orderBy("split", "place")
        )
        order_cols = {
            "split": col("_metadata.file_block_start"),
            "place": monotonically_increasing_id(),
        }
        return Scan.of(df, record_no, **origin(), **order_cols)


def _read_zigzag_long(stream: io.BytesIO) -> int:
    """Read a zigzag-encoded varint: seven data bits per byte, with the sign in the value's lowest bit."""
    value = 0
    for shift in range(0, 70, 7):
        if not (byte := stream.read(1)):
            break
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return (value >> 1) ^ -(value & 1)
    raise EOFError("the file is cut short")
