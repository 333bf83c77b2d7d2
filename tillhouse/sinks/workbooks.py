"""Write a DataFrame as XLSX workbooks, one or more per partition."""

import io
import math
import re
import zipfile
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import chain
from typing import BinaryIO
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame

from tillhouse.sinks.files import iter_rows, write_parts

MAX_SHEET_ROWS = 1_048_576
EXCEL_EPOCH = datetime(1899, 12, 30)
# Earlier serial dates are ambiguous because Excel treats 1900 as a leap year.
MIN_EXCEL_DATE = datetime(1900, 3, 1)
# Characters to escape as _xHHHH_: those invalid in XML, and the leading underscore of text that resembles an escape.
ESCAPE_PATTERN = re.compile(
    "[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)

# Static OOXML parts of a single-sheet workbook. Style 1 formats dates and style 2 formats timestamps.
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
SHEET_PART = "xl/worksheets/sheet1.xml"
FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_MEDIA_TYPE_PREFIX}.styles+xml"/>'
        f'<Override PartName="/{SHEET_PART}" ContentType="{_MEDIA_TYPE_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN_NS}"><fonts><font/></fonts><fills><fill><patternFill/></fill></fills>'
        "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf/>"
        '<xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/>'
        "</cellXfs></styleSheet>"
    ),
}


def write_workbooks(
    rows: DataFrame, folder: str, sheet_rows: int = MAX_SHEET_ROWS
) -> None:
    """Write workbooks of at most ``sheet_rows`` rows, including the header. Nulls are written as empty cells."""
    header = tuple(rows.columns)
    write_parts(
        rows,
        folder,
        "xlsx",
        sheet_rows - 1,
        lambda batches, out: _encode(header, iter_rows(batches), out),
    )


def _encode(header: tuple, records: Iterator[tuple], out: BinaryIO) -> None:
    letters = [_column_letters(column_no) for column_no in range(1, len(header) + 1)]
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in FIXED_PARTS.items():
            archive.writestr(name, xml)
        with io.TextIOWrapper(
            archive.open(SHEET_PART, "w"), "utf-8", newline=""
        ) as sheet:
            sheet.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>')
            for row_no, row in enumerate(chain([header], records), 1):
                cells = "".join(
                    [
                        _cell_xml(f"{letter}{row_no}", value)
                        for letter, value in zip(letters, row)
                    ]
                )
                # Readers skip empty rows, so write #N/A to preserve an all-null record.
                cells = cells or f'<c r="A{row_no}" t="e"><v>#N/A</v></c>'
                sheet.write(f'<row r="{row_no}">{cells}</row>')
            sheet.write("</sheetData></worksheet>")


def _column_letters(column_no: int) -> str:
    quotient, remainder = divmod(column_no - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def _cell_xml(cell_ref: str, value) -> str:
    if value is None or value == "" or value != value:
        return ""
    if isinstance(value, bool):
        return f'<c r="{cell_ref}" t="b"><v>{value:d}</v></c>'
    if isinstance(value, (int, float, Decimal)) and math.isfinite(value):
        return f'<c r="{cell_ref}"><v>{value}</v></c>'
    if isinstance(value, date):
        has_time = isinstance(value, datetime)
        timestamp = (
            value.replace(tzinfo=None)
            if has_time
            else datetime(value.year, value.month, value.day)
        )
        if timestamp >= MIN_EXCEL_DATE:
            return f'<c r="{cell_ref}" s="{1 + has_time}"><v>{(timestamp - EXCEL_EPOCH) / timedelta(days=1)}</v></c>'
    text = escape(
        ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", str(value)),
        {"\r": "&#13;"},
    )
    return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
