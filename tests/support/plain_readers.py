"""Reference readers that parse the sample delivery file by file, independently of the library's readers."""

import csv
import io
import json
import re
import zipfile
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from fnmatch import fnmatchcase
from pathlib import Path
from xml.dom import minidom

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError

DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


@dataclass
class ReferenceFile:
    name: str
    arrived_at: datetime
    content: bytes
    columns: list[str] | None = None
    records: list[dict] = field(default_factory=list)
    rejected: int = 0


def whole(value) -> int | None:
    if isinstance(value, str) and re.fullmatch(r"-?\d+(\.0+)?", value):
        value = int(value.partition(".")[0])
    fits_bigint = (
        type(value) in (int, float)
        and float(value).is_integer()
        and -(2**63) <= value < 2**63
    )
    return int(value) if fits_bigint else None


def number(value) -> float | None:
    return (
        float(value)
        if type(value) is not bool and re.fullmatch(DECIMAL_PATTERN, str(value))
        else None
    )


def read_sheet_cells(content: bytes) -> dict[tuple[int, int], object]:
    """Return the first sheet's values keyed by (row, column). Assumes only dates are styled, as in the sample data."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    first_sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements(f"xl/{first_sheet_path}", "c"):
        cell_ref = cell.getAttribute("r")
        raw_value = get_text(cell, "v")
        match cell.getAttribute("t"):
            case "s":
                value = shared_strings[int(raw_value)]
            case "inlineStr":
                value = get_text(cell, "t")
            case "b":
                value = raw_value == "1"
            case _:
                value = (
                    date(1899, 12, 30) + timedelta(float(raw_value))
                    if cell.hasAttribute("s")
                    else float(raw_value)
                )
        if value != "":
            cells[int(cell_ref[1:]), ord(cell_ref[0]) - 64] = value
    return cells


def _read_csv(file: ReferenceFile) -> None:
    header, *rows = filter(
        None,
        csv.reader(
            io.StringIO(file.content.decode("utf-8-sig"), newline=""), strict=True
        ),
    )
    file.columns, file.records = header, [
        dict(zip(header, row)) for row in rows if len(row) <= len(header)
    ]
    file.rejected = len(rows) - len(file.records)


def _read_json(file: ReferenceFile) -> None:
    document = json.loads(file.content)
    if isinstance(document, list):
        file.columns, file.records = (
            list({name: 0 for record in document for name in record}),
            document,
        )
    elif all(isinstance(column, dict) for column in document.values()):
        row_labels = {label for column in document.values() for label in column}
        file.columns = list(document)
        file.records = [
            {name: column.get(label) for name, column in document.items()}
            for label in row_labels
        ]


def _read_parquet(file: ReferenceFile) -> None:
    table = pq.read_table(pa.BufferReader(file.content))
    file.columns, file.records = table.column_names, table.to_pylist()


def _read_workbook(file: ReferenceFile) -> None:
    cells, rows = read_sheet_cells(file.content), {}
    for (row, column), value in cells.items():
        rows.setdefault(row, {})[cells.get((1, column))] = value
    file.columns, file.records = list(rows.pop(1)), list(rows.values())


def _read_avro(file: ReferenceFile, spark) -> None:
    """Read the file with the Avro Java library, parsing each record's string representation as JSON."""
    avro = spark._jvm.org.apache.avro
    reader = avro.file.DataFileReader(
        avro.file.SeekableByteArrayInput(file.content),
        avro.generic.GenericDatumReader(),
    )
    file.columns = [column.name() for column in reader.getSchema().getFields()]
    while reader.hasNext():
        record = json.loads(reader.next().toString())
        file.records.append(
            {name: None if value == "NaN" else value for name, value in record.items()}
        )


class ReferenceDelivery:
    def __init__(self, spark, folder: str, scratch: Path):
        self.folder, self.scratch = folder, scratch
        readers = {
            "*.csv": _read_csv,
            "*.json": _read_json,
            "*.parquet": _read_parquet,
            "*.xls*": _read_workbook,
            "*.avro": lambda file: _read_avro(file, spark),
        }
        archive = pq.read_table(Path(folder, "landing_files.parquet"))
        self.files = [ReferenceFile(*row.values()) for row in archive.to_pylist()]
        for pattern, reader in readers.items():
            for file in self.named(pattern):
                try:
                    reader(file)
                except (ValueError, zipfile.BadZipFile, Py4JJavaError):
                    file.columns, file.records = None, []

    def named(self, pattern: str) -> list[ReferenceFile]:
        return [file for file in self.files if fnmatchcase(file.name, pattern)]

    def records(self, pattern: str) -> list[dict]:
        """Return the records from files matching ``pattern``, adding ``file_name`` to each."""
        return [
            record | {"file_name": file.name}
            for file in self.named(pattern)
            for record in file.records
        ]
