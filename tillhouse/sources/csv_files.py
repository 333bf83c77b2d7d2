"""Read CSV files (RFC 4180, UTF-8) from the landing zone, using each file's own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.text import null_if_empty
from tillhouse.sources import records

SURPLUS_CELLS = "surplus cells"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long cells.
CELL_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",\r\n][^,\r\n]*+|)'
RECORD_PATTERN = (
    rf'(?:[^"\r\n]++|(?=[^\r\n]){CELL_PATTERN}(?:,{CELL_PATTERN})*+)(?![^\r\n])'
)
# Slices are contiguous. A malformed record consumes the rest of the file and leaves the capture group empty.
SLICE_PATTERN = rf"\G[\r\n]*+(?:((?:{RECORD_PATTERN}[\r\n]*+){{1,{records.RECORDS_PER_SLICE}}}+)|(?s:.++))"


def read_csv(files: DataFrame, null_values: Sequence[str] = ("",)) -> DataFrame:
    """Parse CSV files into records. Cells matching ``null_values``, quoted or not, become null.

    Blank lines are skipped, and a record with more cells than the header is flagged in ``problem``. A file is
    unreadable if it is not UTF-8 or has an improperly terminated quoted cell.
    """
    first_line = regexp_extract(get("slices", 0), RECORD_PATTERN, 0)
    header = when(size("slices") == 0, array()).otherwise(_parse_csv_line(first_line))
    # The task reading a file only splits it into slices; extracting all lines would take several times the memory.
    slices_df = (
        files.select(
            *records.FILE_COLUMNS,
            regexp_extract_all(records.text_content(), lit(SLICE_PATTERN), 1).alias(
                "slices"
            ),
        )
        .withColumn("slices", when(~array_contains("slices", ""), col("slices")))
        .withColumn("columns", header)
        .select(
            *records.FILE_COLUMNS,
            "columns",
            posexplode_outer("slices").alias("slice_no", "slice"),
        )
        .withColumn(
            "record_no",
            coalesce_zero("slice_no").cast("bigint") * records.RECORDS_PER_SLICE,
        )
    )
    lines = posexplode_outer(regexp_extract_all("slice", lit(RECORD_PATTERN), 0)).alias(
        "line_no", "line"
    )
    cells = transform(
        _parse_csv_line(col("line")), lambda cell: when(~cell.isin(*null_values), cell)
    )
    problem = records.unreadable_file_error("not valid UTF-8 CSV").when(
        size("cells") > size("columns"), SURPLUS_CELLS
    )
    return (
        records.repartition_records(slices_df)
        .select(*records.FILE_COLUMNS, "record_no", "columns", lines)
        .withColumn("record_no", col("record_no") + coalesce_zero("line_no"))
        .select(
            *records.FILE_COLUMNS,
            "record_no",
            "columns",
            when(~records.is_header(), cells).alias("cells"),
        )
        .withColumns({"kinds": lit(None).cast("array<string>"), "problem": problem})
    )


def to_csv_line(cells: Column) -> Column:
    """Serialize a string array as one CSV record, the inverse of parsing. Nulls become empty cells."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike('[",\r\n\ufeff]'), quoted).otherwise(cell)

    line = array_join(transform(cells, quote_if_needed), ",", "")
    # Quote a single empty cell to distinguish it from the blank line written for a record with no cells.
    return concat(
        coalesce(null_if_empty(line), repeat(lit('""'), size(cells))), lit("\n")
    )


def _parse_csv_line(line: Column) -> Column:
    def unquote(cell: Column) -> Column:
        content = substring(cell, 2, length(cell) - 2)
        return when(
            cell.startswith('"'), replace(content, lit('""'), lit('"'))
        ).otherwise(cell)

    raw_cells = regexp_extract_all(concat(lit(","), line), lit(f",({CELL_PATTERN})"), 1)
    return when(line.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(line, ",")
    )
