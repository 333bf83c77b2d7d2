"""Build raw delivery files without the library's writers, so a writer bug cannot mask a matching reader bug."""

import io
import json
import struct
import zipfile
import zlib
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.shops import write_shop

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
AVRO_SYNC_MARKER = bytes(range(16))


def _as_bytes(content: str | bytes) -> bytes:
    return content.encode() if isinstance(content, str) else content


def write_folder(folder: Path, files: dict[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(_as_bytes(content))
    return str(folder)


def write_archive(folder: Path, files: dict[str, str | bytes], **tables) -> str:
    """Write the files to an archive table, with arrival times one minute apart in the given order."""
    arrival_times = (
        datetime(2024, 8, 1) + timedelta(minutes=minute) for minute in range(len(files))
    )
    rows = [
        (name, arrived_at, _as_bytes(content))
        for (name, content), arrived_at in zip(files.items(), arrival_times)
    ]
    return write_shop(folder, landing_files=rows, **tables)


def build_parquet_file(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def _encode_avro_long(value: int) -> bytes:
    value = (value << 1) ^ (value >> 63)
    encoded = bytearray()
    while value > 0x7F:
        encoded.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*encoded, value])


def _encode_avro_bytes(value: str | bytes) -> bytes:
    return _encode_avro_long(len(_as_bytes(value))) + _as_bytes(value)


def build_avro_file(
    fields: dict[str, str], *blocks: list[tuple], codec: str = "null"
) -> bytes:
    """Build an Avro container file in which each field is a union of null and the given type."""
    encoders = {
        "int": _encode_avro_long,
        "long": _encode_avro_long,
        "string": _encode_avro_bytes,
        "float": struct.Struct("<f").pack,
        "double": struct.Struct("<d").pack,
    }
    field_defs = [
        {"name": name, "type": ["null", avro_type]}
        for name, avro_type in fields.items()
    ]
    metadata = [
        "avro.schema",
        json.dumps({"type": "record", "name": "Row", "fields": field_defs}),
        "avro.codec",
        codec,
    ]
    encoded = (
        b"Obj\x01"
        + _encode_avro_long(2)
        + b"".join(map(_encode_avro_bytes, metadata))
        + _encode_avro_long(0)
        + AVRO_SYNC_MARKER
    )
    for block in blocks:
        data = b"".join(
            b"\x00" if value is None else b"\x02" + encoders[avro_type](value)
            for record in block
            for value, avro_type in zip(record, fields.values())
        )
        data = zlib.compress(data, wbits=-15) if codec == "deflate" else data
        encoded += (
            _encode_avro_long(len(block)) + _encode_avro_bytes(data) + AVRO_SYNC_MARKER
        )
    return encoded


def build_raw_workbook(
    rows_xml: str, shared_strings: str = "", styles: str = "", properties: str = ""
) -> bytes:
    """Build a workbook with ``rows_xml`` in its first sheet, which is deliberately not stored as sheet1.xml."""

    def build_relationships(*targets: tuple[str, str]) -> str:
        entries = [
            f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(entries)}</Relationships>"

    other_rows_xml = (
        '<row r="1"><c r="A1"><v>8</v></c></row><row r="2"><c r="A2"><v>9</v></c></row>'
    )
    sheets_xml = '<sheets><sheet name="First" r:id="r1"/><sheet name="Second" r:id="r0"/></sheets>'
    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{other_rows_xml}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_workbook(*rows: tuple) -> bytes:
    def build_cell(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{value}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return build_raw_workbook(
        "".join(f"<row>{''.join(map(build_cell, row))}</row>" for row in rows)
    )


def build_minimal_delivery() -> dict[str, str | bytes]:
    """Build one file for each of the eight base tables. Customer and supplier names are synthetic."""
    order_item_fields = dict.fromkeys(
        ("id", "order_id", "product_id", "amount", "coupon_id"), "long"
    )
    return {
        "coupons.json": '{"id": {"0": 1}, "discount_percent": {"0": 50}}',
        "customer_0.csv": "id,first_name\n1,Ana\n2,Bo\n",
        "login_attempts_0.json": '[{"id": 1, "customer_id": 1, "login_successful": true, "attempted_at": 0}]',
        "order_item_0.avro": build_avro_file(
            order_item_fields, [(1, 1, 10, 7, 1), (2, 1, 10, 1, None)]
        ),
        "order_0.parquet": build_parquet_file(
            id=[1], customer_id=[1], created_at=[datetime(2024, 7, 5)]
        ),
        "product_0.xlsx": build_workbook(
            ("id", "price", "category_id", "supplier_id"), (10, 2.5, 3, 4)
        ),
        "product_category.xls": build_workbook(("id", "name"), (3, "Toys")),
        "supplier_0.xlsx": build_workbook(("id", "name"), (4, "Acorn")),
    }
