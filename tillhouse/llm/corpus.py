"""Corpus table access and column expressions shared by all operators."""

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    crc32,
    lit,
    lpad,
    make_valid_utf8,
    octet_length,
    shiftleft,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillhouse.functions.money import coalesce_zero

KEY_BYTES = 17


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``labels`` table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def text_as_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def text_as_valid_utf8() -> Column:
    """Like ``text_as_bytes``, but replace invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8("text").cast("binary"), lit(b""))


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(coalesce_zero(F.sum(octet_length("text")))).first()[0]


def big_endian(number: Column, n_bytes: int) -> Column:
    return unhex(lpad(F.hex(number), 2 * n_bytes, "0"))


def document_key() -> Column:
    """Build a document key of ``KEY_BYTES`` bytes that sorts in ``doc_id`` order, nulls last.

    Rows with the same id and text share a key. Different texts with the same id sort by their hash.
    """
    doc_id = col("doc_id").cast("long")
    unsigned = coalesce_zero(doc_id).bitwiseXOR(lit(-(1 << 63)))
    return concat(
        big_endian(doc_id.isNull().cast("int"), 1),
        big_endian(unsigned, 8),
        big_endian(xxhash64(text_as_bytes()), 8),
    )


def doc_id_from_key(key: Column) -> Column:
    """Decode the ``doc_id`` from a ``document_key``."""
    high, low = (
        conv(F.hex(substring(key, start, 4)), 16, 10).cast("long") for start in (2, 6)
    )
    doc_id = shiftleft(high, 32).bitwiseOR(low).bitwiseXOR(lit(-(1 << 63)))
    return when(substring(key, 1, 1) == lit(b"\0"), doc_id)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_name = f"_{uuid.uuid4().hex}"
    with_struct = docs.withColumn(temp_name, struct_col)
    field_names = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {name: col(temp_name)[name] for name in field_names}
    ).drop(temp_name)


def packed(docs: DataFrame, *exclude: str) -> Column:
    """Pack the columns of ``docs``, except ``exclude``, into a struct to avoid name clashes with operator columns."""
    return struct(
        *[col(f"`{name.replace('`', '``')}`") for name in docs.drop(*exclude).columns]
    )
