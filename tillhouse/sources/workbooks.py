"""Read landing zone Excel workbooks: the first sheet in tab order, with row 1 as its header.

The format is detected from the content, not the file name. The legacy XLS format requires ``xlrd`` on the
executors; without it, an XLS file fails the job.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import reduce
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame

from tillhouse.functions.cells import NUMBER
from tillhouse.sources.records import DecodedFile, decode_binary_files

XLS_MAGIC_BYTES = b"\xd0\xcf\x11\xe0"
# An XLS file has at least a header, an allocation table and a directory, of 512 bytes each.
MIN_XLS_BYTES = 1536
MAX_SHEET_COLUMNS = 16_384
# The ids of the built-in date and time number formats.
DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

# (row, column, text, kind), with 1-based indexes. Text and kind are None for #N/A, Excel's equivalent of null.
Cell = tuple[int, int, str | None, str | None]


def read_workbooks(files: DataFrame) -> DataFrame:
    """Read the non-empty rows below each header. ``record_no`` is the sheet row number minus one."""
    return decode_binary_files(files, _decode_workbook)


def _decode_workbook(content: bytes) -> DecodedFile:
    iter_cells = (
        _iter_xls_cells if content.startswith(XLS_MAGIC_BYTES) else _iter_xlsx_cells
    )
    cells: dict[int, list] = {}
    kinds: dict[int, list] = {}
    for row, column, text, kind in iter_cells(content):
        if row < 1 or not 1 <= column <= MAX_SHEET_COLUMNS:
            raise ValueError(f"no sheet has a row {row} and a column {column}")
        for values, value in (
            (cells.setdefault(row, []), text),
            (kinds.setdefault(row, []), kind),
        ):
            values.extend([None] * (column - len(values)))
            values[column - 1] = value
    header = cells.pop(1, [])
    return DecodedFile(
        header,
        [row - 1 for row in cells],
        list(cells.values()),
        [kinds[row] for row in cells],
    )


def _iter_xlsx_cells(content: bytes) -> Iterator[Cell]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    parts = _read_relationships(archive, workbook_path)
    first_sheet_id = next(
        value
        for name, value in workbook.find("{*}sheets")[0].items()
        if name.endswith("}id")
    )
    is_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.findall("{*}workbookPr")
    )
    shared_strings = [
        _extract_rich_text(item)
        for item in _elements(archive, parts.get("sharedStrings"), "si")
    ]
    date_styles = _read_date_styles(archive, parts.get("styles"))

    row_no = 0
    for row in _elements(archive, parts[first_sheet_id], "row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        namespace = row.tag.removesuffix("row")
        for cell in row.findall(f"{namespace}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            column_no = (
                reduce(lambda acc, letter: acc * 26 + ord(letter) - 64, letters, 0)
                or column_no + 1
            )
            value, cell_type = cell.findtext(f"{namespace}v"), cell.get("t", "n")
            if cell_type == "inlineStr":
                text = "".join(map(_extract_rich_text, cell.findall(f"{namespace}is")))
                kind = "string"
            elif not value:
                continue
            elif (cell_type, value) == ("e", "#N/A"):
                yield row_no, column_no, None, None
                continue
            elif cell_type == "s":
                text, kind = shared_strings[int(value)], "string"
            elif cell_type == "b":
                text = "true" if value in ("1", "true") else "false"
                kind = "boolean"
            elif cell_type == "d":
                text, kind = _format_datetime(datetime.fromisoformat(value))
            elif cell_type == "n":
                text, kind = (
                    _format_serial_date(value, is_1904_epoch)
                    if cell.get("s", "0") in date_styles
                    else _format_number(value)
                )
            else:
                text, kind = _unescape(value), "string"
            if text:
                yield row_no, column_no, text, kind


def _iter_xls_cells(content: bytes) -> Iterator[Cell]:
    if len(content) < MIN_XLS_BYTES:
        raise EOFError("the file is cut short")
    try:
        import xlrd
    except ImportError as error:
        raise ImportError(
            "Workbooks in the old binary format need the package xlrd on the executors"
        ) from error

    workbook = xlrd.open_workbook(file_contents=content, on_demand=True)
    for row_no, row in enumerate(workbook.sheet_by_index(0).get_rows(), 1):
        for column_no, cell in enumerate(row, 1):
            if cell.ctype == xlrd.XL_CELL_DATE:
                yield row_no, column_no, *_format_serial_date(
                    repr(cell.value), bool(workbook.datemode)
                )
            elif cell.ctype == xlrd.XL_CELL_NUMBER:
                yield row_no, column_no, *_format_number(repr(cell.value))
            elif cell.ctype == xlrd.XL_CELL_BOOLEAN:
                yield row_no, column_no, "true" if cell.value else "false", "boolean"
            elif cell.ctype == xlrd.XL_CELL_TEXT and cell.value:
                yield row_no, column_no, cell.value, "string"


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of the relationships of ``part``, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.get("Target"))
        ).lstrip("/")
        paths[relationship.get("Id")] = paths[
            relationship.get("Type").rpartition("/")[2]
        ] = path
    return paths


def _elements(
    archive: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[Element]:
    """Yield ``tag`` elements incrementally, so that a large sheet's full XML tree is never held in memory."""
    if part is not None:
        for _, element in ElementTree.iterparse(archive.open(part)):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _read_date_styles(archive: zipfile.ZipFile, part: str | None) -> set[str]:
    if part is None:
        return set()
    styles = ElementTree.fromstring(archive.read(part))
    is_date = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        without_literals = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.get("formatCode")
        )
        is_date[int(custom_format.get("numFmtId"))] = bool(
            re.search("[ymdhs]", without_literals.lower())
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _extract_rich_text(item: Element) -> str:
    """Concatenate the rich text runs of a string item, excluding phonetic hints."""
    namespace = item.tag[:-2]
    runs = [item, *item.findall(f"{namespace}r")]
    return _unescape("".join(run.findtext(f"{namespace}t", "") for run in runs))


def _unescape(text: str) -> str:
    """Decode escape sequences such as ``_x000B_``, which represent characters that are invalid in XML."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _format_number(value: str) -> tuple[str, str]:
    """Format a number as Excel displays it: 7.3499999999999996 becomes 7.35. Integer strings keep all digits."""
    if value.lstrip("-").isdigit():
        return value, NUMBER
    number = float(value)
    return str(int(number)) if number.is_integer() else repr(number), NUMBER


def _format_serial_date(value: str, is_1904_epoch: bool) -> tuple[str, str]:
    """Format a serial date as a date or millisecond timestamp. The 1900 date system treats 1900 as a leap year."""
    days = float(value)
    epoch = (
        datetime(1904, 1, 1)
        if is_1904_epoch
        else datetime(1899, 12, 31 if days < 60 else 30)
    )
    try:
        return _format_datetime(
            epoch + timedelta(milliseconds=round(days * 86_400_000))
        )
    except OverflowError:
        return _format_number(value)


def _format_datetime(timestamp: datetime) -> tuple[str, str]:
    is_midnight = timestamp.time() == datetime.min.time()
    return (
        (str(timestamp.date()), "date")
        if is_midnight
        else (str(timestamp), "timestamp_ntz")
    )
