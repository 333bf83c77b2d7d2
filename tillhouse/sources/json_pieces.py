"""Chunked parsing for JSON documents that are too large to parse at once.

Parsed values use far more memory than raw text, so the text is first split at record or column-entry boundaries
by matching only quotes, brackets and commas. The chunks are then parsed in parallel across the cluster.
Record-oriented files yield complete records directly; column-oriented files must also be grouped by row label.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    last,
    lead,
    lit,
    map_entries,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    some,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.session import materialize
from tillhouse.sources import records

OBJECT_SCHEMA = "map<string,variant>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ITEMS_PER_CHUNK = 1000
MAX_NESTING = 100

WHITESPACE = r"[ \t\r\n]*+"
STRING = r'"(?:[^"\\]++|\\.)*+"'
NESTED = reduce(
    lambda inner, _: rf'[\[{{](?:[^"\[\]{{}}]++|{STRING}|{inner})*+[\]}}]',
    range(MAX_NESTING),
    "(?!)",
)
ITEM = rf'{WHITESPACE}(?:[^"\[\]{{}},]++|{STRING}|{NESTED})++'
ITEMS = rf"{ITEM}(?:,{ITEM}){{0,{ITEMS_PER_CHUNK - 1}}}+"
COLUMN_START = rf"(?:\A{WHITESPACE}\{{|\}}{WHITESPACE},){WHITESPACE}({STRING}){WHITESPACE}:{WHITESPACE}\{{"
# Chunks are contiguous. Each one opens an array or column, continues after a comma, or closes the document.
RECORD_CHUNK = rf"\G(?:\A{WHITESPACE}\[(?:{ITEMS}|{WHITESPACE}(?!,))|(?!\A),{ITEMS}|(?!\A)\]{WHITESPACE}\z)"
COLUMN_CHUNK = rf"\G(?:{COLUMN_START}(?:{ITEMS}|{WHITESPACE}(?!,))|,{ITEMS}|(?:\A{WHITESPACE}\{{|\}}){WHITESPACE}\}}{WHITESPACE}\z)"
LAST_CHUNK = rf"\A(?:\]|{WHITESPACE}[{{}}]{WHITESPACE}\}}){WHITESPACE}\z"


def read_in_chunks(
    files: DataFrame, is_column_layout: Column, is_rejected: Column
) -> DataFrame:
    """Return a header row per file with its ``columns``, and a row per record with variant ``values`` in that order.

    ``is_column_layout`` identifies column-oriented files. A file that is invalid, or has a ``value`` matching
    ``is_rejected``, yields only a header row with null ``columns``.
    """
    items_df = materialize(_items(_split_into_chunks(files, is_column_layout)))
    headers_df = materialize(
        files.select(*records.FILE_COLUMNS).join(
            _infer_columns(items_df, is_rejected), "file_name"
        )
    )
    array_records_df = items_df.filter(
        col("label").isNull() & col("entries").isNotNull()
    )
    by_label_df = (
        items_df.filter(col("label").isNotNull())
        .groupBy("file_name", "label")
        .agg(
            F.min("place").alias("place"),
            flatten(collect_list("entries")).alias("entries"),
        )
    )
    transposed_df = running_totals(
        by_label_df, ["place"], {"record_no": lit(1)}, ["file_name"]
    )
    transposed_df = transposed_df.select("file_name", "record_no", "entries")
    records_df = transposed_df.union(
        array_records_df.select("file_name", col("place") + 1, "entries")
    )

    def get_value(name: Column) -> Column:
        return get("entries", (array_position("entries.key", name) - 1).cast("int"))[
            "value"
        ]

    rows_df = lookup(
        records_df,
        headers_df.filter(col("columns").isNotNull()),
        "file_name",
        how="inner",
    )
    rows_df = rows_df.select(
        *headers_df.columns,
        "record_no",
        transform("columns", get_value).alias("values"),
    )
    return rows_df.unionByName(
        headers_df.withColumn("record_no", lit(0)), allowMissingColumns=True
    )


def _infer_columns(items_df: DataFrame, is_rejected: Column) -> DataFrame:
    """Return each file's ``columns`` in order of first appearance, or null if any item is invalid or rejected."""
    entries_df = items_df.select(
        "*", posexplode_outer("entries").alias("entry_no", "entry")
    ).select("*", "entry.*")
    sort_key = shiftleft("place", 30).bitwiseOR(coalesce("entry_no", lit(0)))
    by_name_df = entries_df.groupBy(
        "file_name", coalesce("name", "key").alias("name")
    ).agg(
        F.min(sort_key).alias("place"),
        some(col("is_bad") | is_rejected).alias("is_bad"),
    )
    names = sort_array(
        collect_list(when(col("name").isNotNull(), struct("place", "name")))
    )["name"]
    return by_name_df.groupBy("file_name").agg(
        when(~some("is_bad"), names).alias("columns")
    )


def _split_into_chunks(files: DataFrame, is_column_layout: Column) -> DataFrame:
    """Return one row per chunk with its ``items`` (without enclosing brackets) and JSON-encoded ``column`` name."""
    pattern = when(col("by_column"), COLUMN_CHUNK).otherwise(RECORD_CHUNK)
    chunk = col("piece")
    chunks = posexplode_outer(
        regexp_extract_all(records.text_content(), pattern, 0)
    ).alias("piece_no", "piece")
    file_window = Window.partitionBy("file_name").orderBy("piece_no")
    column_name = nullif(regexp_extract(chunk, rf"\A{COLUMN_START}", 1), lit(""))
    items = regexp_replace(chunk, rf"\A(?:{COLUMN_START}|{WHITESPACE}\[|,)", "")
    return (
        files.withColumn("by_column", is_column_layout)
        .select("file_name", "by_column", chunks)
        .select(
            "file_name",
            "by_column",
            "piece_no",
            last(column_name, ignorenulls=True).over(file_window).alias("column"),
            # A final chunk that does not close the document yields null, which marks the file as invalid.
            when(chunk.rlike(LAST_CHUNK), "")
            .when(lead("piece_no").over(file_window) > 0, items)
            .alias("items"),
        )
        .repartition("file_name", "piece_no")
    )


def _items(chunks_df: DataFrame) -> DataFrame:
    """Parse chunks into one row per array record or per value of column ``name``, with its position in ``place``.

    ``entries`` holds a record's values by column name or, in the column layout, a single value of row ``label``.
    An empty chunk yields one row with no entries.
    """

    def wrap_items(prefix: str, suffix: str) -> Column:
        return concat(lit(prefix), "items", lit(suffix))

    def record_to_item(record: Column) -> Column:
        return struct(
            lit(None).cast("string").alias("label"),
            map_entries(record).alias("entries"),
        )

    def entry_to_item(entry: Column) -> Column:
        return struct(
            entry["key"].alias("label"),
            array(entry.withField("key", col("name"))).alias("entries"),
        )

    is_column_layout = col("by_column")
    document = when(is_column_layout, wrap_items("[{", "}]")).otherwise(
        wrap_items("[", "]")
    )
    column_name = get(
        from_json(
            concat(lit("["), "column", lit("]")), "array<string>", STRICT_JSON_OPTIONS
        ),
        0,
    )
    parsed_df = chunks_df.withColumns(
        {
            "objects": from_json(
                document, f"array<{OBJECT_SCHEMA}>", STRICT_JSON_OPTIONS
            ),
            "name": column_name,
        }
    )
    is_valid = forall("objects", isnotnull) & (
        col("name").isNull() == col("column").isNull()
    )
    column_items = transform(map_entries(get("objects", 0)), entry_to_item)
    items = when(is_column_layout, column_items).otherwise(
        transform("objects", record_to_item)
    )
    # All but the last chunk of an array are full, so positions in record-oriented files have no gaps.
    position = col("piece_no").cast("bigint") * ITEMS_PER_CHUNK + coalesce(
        "item_no", lit(0)
    )
    chunk_cols = ("file_name", "piece_no", "name")
    return (
        parsed_df.select(
            *chunk_cols,
            (~is_valid.eqNullSafe(True)).alias("is_bad"),
            items.alias("items"),
        )
        .select(
            *chunk_cols, "is_bad", posexplode_outer("items").alias("item_no", "item")
        )
        .select("file_name", "name", "is_bad", position.alias("place"), "item.*")
    )
