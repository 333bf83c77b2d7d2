"""Parse, match and encode source file names. All matching is case-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    map_from_arrays,
    regexp_replace,
    replace,
    substring_index,
    try_element_at,
    url_decode,
    when,
)

# Maps each file extension to its reader format.
READERS = {
    "csv": "csv",
    "json": "json",
    "avro": "avro",
    "parquet": "parquet",
    "xls": "excel",
    "xlsx": "excel",
}


def get_reader_format(path: str) -> str:
    """Return the reader format for a path or glob pattern based on its extension."""
    _, dot, suffix = path.rstrip("/").rpartition(".")
    if not dot or suffix not in READERS:
        raise ValueError(
            f"{path} has none of the supported extensions: {', '.join(READERS)}"
        )
    return READERS[suffix]


def extension(name: Column) -> Column:
    """Return the extension after the last dot, or null if the name has no dot."""
    return when(name.contains("."), substring_index(name, ".", -1))


def stem(name: Column) -> Column:
    """Strip the last extension from the file name, if it has one."""
    return regexp_replace(name, r"\.[^.]*\z", "")


def reader(name: Column) -> Column:
    """Return the reader format for the file extension, or null if it is unsupported."""
    reader_map = map_from_arrays(lit(list(READERS)), lit(list(READERS.values())))
    return try_element_at(reader_map, extension(name))


def matches_glob(name: Column, pattern: str) -> Column:
    """Check whether the full name matches a glob pattern in which ``*`` is the only wildcard."""
    parts = pattern.split("*")
    escaped_parts = [
        "".join(c if c.isalnum() else rf"\x{{{ord(c):x}}}" for c in part)
        for part in parts
    ]
    # The prefix check is logically redundant, but unlike the regex it can be pushed down to the scan.
    return name.startswith(parts[0]) & name.rlike(
        r"(?s)\A" + ".*".join(escaped_parts) + r"\z"
    )


def feeds_categories(name: Column) -> Column:
    return name.contains(".xls") & name.contains("product_category")


def feeds_products(name: Column) -> Column:
    """Match product workbooks, excluding category workbooks, whose names also contain "product"."""
    return (
        name.contains(".xls")
        & name.contains("product")
        & ~name.contains("product_category")
    )


def feeds_suppliers(name: Column) -> Column:
    """Match supplier workbooks. The same file name may also match another table."""
    return name.contains(".xls") & name.contains("supplier")


def storable(name: Column) -> Column:
    """Percent-encode characters that file systems forbid or that would make Spark treat the file as hidden."""
    escapes = {"%": "%25", "/": "%2F", ":": "%3A", r"\A\.": "%2E", r"\A_": "%5F"}
    for pattern, replacement in escapes.items():
        name = regexp_replace(name, pattern, replacement)
    return name


def percent_decode(name: Column) -> Column:
    """Decode a percent-encoded name produced by ``storable`` or taken from a URI."""
    return url_decode(replace(name, lit("+"), lit("%2B")))
