"""Read record-oriented or column-oriented JSON exports from the landing zone.

The record layout is ``[{column: value}, ...]``; the column layout is ``{column: {row label: value}}``.
Values are parsed as variants, which distinguishes ``true`` from ``"true"`` without requiring a schema.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    length,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
    overlay,
    posexplode_outer,
    regexp_extract,
    repeat,
    rpad,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    zip_with,
)

from tillhouse.functions.cells import NUMBER
from tillhouse.sources import records
from tillhouse.sources.json_pieces import (
    OBJECT_SCHEMA,
    STRICT_JSON_OPTIONS,
    read_in_chunks,
)

# Files up to this size are parsed without chunking, which saves several shuffles and yields the same records.
WHOLE_FILE_BYTES = 16 << 20
# A random key, so that file content cannot forge the end of the envelope in _parse_document.
END_SENTINEL = uuid.uuid4().hex
# Variant output for very large or small doubles: sign, first digit, other digits without trailing zeros, exponent.
SCIENTIFIC_NOTATION_PATTERN = r"\A(-?)(\d)\.(\d*?)0*E(-?\d+)\z"
# Value type by the first character of its JSON text. Everything else, including nested values, is a string.
TYPE_BY_FIRST_CHAR = {
    **dict.fromkeys("-0123456789", NUMBER),
    "t": "boolean",
    "f": "boolean",
}


def has_column_layout() -> Column:
    """Check whether a file is column-oriented, assuming it is valid."""
    return records.text_content().rlike(r"\A\s*\{")


def read_json(files: DataFrame, flat_only: bool = False) -> DataFrame:
    """Parse JSON files into records. A file is unreadable if it is truncated or matches neither layout.

    Nested arrays and objects are kept as JSON strings. With ``flat_only``, they make the file unreadable instead.
    """
    is_large = col("size_bytes") > WHOLE_FILE_BYTES
    records_df = _read_whole_files(files.filter(~is_large), flat_only)
    if files.filter(is_large).count():
        is_rejected = _is_nested(col("value")) if flat_only else lit(False)
        records_df = records_df.unionByName(
            read_in_chunks(files.filter(is_large), has_column_layout(), is_rejected)
        )
    type_map = map_from_arrays(
        lit(list(TYPE_BY_FIRST_CHAR)), lit(list(TYPE_BY_FIRST_CHAR.values()))
    )
    return (
        records.repartition_records(records_df)
        .withColumn("tokens", transform("values", lambda value: to_json(value)))
        .select(
            *records.FILE_COLUMNS,
            "record_no",
            "columns",
            zip_with("values", "tokens", _value_to_text).alias("cells"),
            transform(
                "tokens",
                lambda token: coalesce(type_map[token.substr(1, 1)], lit("string")),
            ).alias("kinds"),
            records.unreadable_file_error("not JSON records or columns").alias(
                "problem"
            ),
        )
    )


def _read_whole_files(files: DataFrame, flat_only: bool) -> DataFrame:
    """Return a header row per file with its ``columns``, and a row per record with variant ``values`` in that order."""
    table = when(
        has_column_layout(),
        _bind(_parse_document(f"map<string,{OBJECT_SCHEMA}>"), _from_columns),
    ).otherwise(_bind(_parse_document(f"array<{OBJECT_SCHEMA}>"), _from_records))
    if flat_only:
        table = _bind(
            table,
            lambda parsed: when(~exists(flatten(parsed["rows"]), _is_nested), parsed),
        )
    header_row = array(lit(None).cast("array<variant>"))
    rows = posexplode_outer(concat(header_row, "table.rows")).alias(
        "record_no", "values"
    )
    return (
        files.select(*records.FILE_COLUMNS, table.alias("table"))
        .select(*records.FILE_COLUMNS, "table.columns", rows)
        .withColumn("record_no", coalesce("record_no", lit(0)).cast("bigint"))
    )


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly or in a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def _parse_document(schema: str) -> Column:
    """Parse the file content, returning null unless all of it is valid JSON matching ``schema``."""
    # Spark stops after the first JSON value. An envelope turns trailing content into a parse error or an extra key.
    envelope = concat(
        lit('{"document":'), records.text_content(), lit(f',"{END_SENTINEL}":null}}')
    )
    return _bind(
        from_json(envelope, f"map<string,{schema}>", STRICT_JSON_OPTIONS),
        lambda parsed: when(
            map_keys(parsed) == lit(["document", END_SENTINEL]), parsed["document"]
        ),
    )


def _distinct_keys(objects: Column) -> Column:
    """Return the distinct keys of ``objects`` in order of first appearance, or null if any object is null."""
    return array_distinct(flatten(transform(objects, map_keys)))


def _table_struct(columns: Column, rows: Column) -> Column:
    return struct(columns.alias("columns"), rows.alias("rows"))


def _from_records(objects: Column) -> Column:
    def align_records(names: Column) -> Column:
        def to_row(record: Column) -> Column:
            aligned_values = transform(names, lambda name: record[name])
            return when(map_keys(record) == names, map_values(record)).otherwise(
                aligned_values
            )

        return when(names.isNotNull(), _table_struct(names, transform(objects, to_row)))

    return _bind(_distinct_keys(objects), align_records)


def _from_columns(document: Column) -> Column:
    """Transpose columns into one row per label. Needs no shuffle, as each document is in a single DataFrame row."""

    def transpose(labels: Column) -> Column:
        def align_to_labels(column: Column) -> Column:
            aligned_map = map_zip_with(
                map_from_arrays(labels, labels), column, lambda _, __, value: value
            )
            return map_values(
                when(map_keys(column) == labels, column).otherwise(aligned_map)
            )

        def to_rows(columns: Column) -> Column:
            return transform(
                labels,
                lambda _, index: transform(columns, lambda column: column[index]),
            )

        columns = transform(map_values(document), align_to_labels)
        return when(
            labels.isNotNull(),
            _table_struct(map_keys(document), _bind(columns, to_rows)),
        )

    return _bind(_distinct_keys(map_values(document)), transpose)


def _is_nested(value: Column) -> Column:
    return value.isNotNull() & to_json(value).substr(1, 1).isin("[", "{")


def _value_to_text(value: Column, token: Column) -> Column:
    """Convert a JSON value to text: strings are unquoted, numbers use their shortest decimal form (17.0 becomes 17)."""
    return (
        when(token == "null", None)
        .when(token.contains("\\"), value.cast("string"))
        .when(token.startswith('"'), btrim(token, lit('"')))
        .when(token.endswith(".0"), substring_index(token, ".", 1))
        .when(
            token.contains("E") & token.rlike(SCIENTIFIC_NOTATION_PATTERN),
            _expand_scientific_notation(token),
        )
        .otherwise(token)
    )


def _expand_scientific_notation(token: Column) -> Column:
    sign, first_digit, fraction, exponent = (
        regexp_extract(token, SCIENTIFIC_NOTATION_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    digits = concat(first_digit, fraction)
    decimal_pos = exponent.cast("int") + 1
    return concat(
        sign,
        when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(
            decimal_pos < length(digits), overlay(digits, lit("."), decimal_pos + 1, 0)
        )
        .otherwise(rpad(digits, decimal_pos, "0")),
    )
