"""Tests for the landing file readers, using handcrafted files. Malformed files are corrupted intentionally."""

import csv
import io
import json
import random
import sys
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import isnotnull, spark_partition_id

from tests.support.deliveries import (
    build_avro_file,
    build_parquet_file,
    write_archive,
    write_folder,
)
from tests.support.rows import assert_same_rows, at, collect_rows
from tests.support.shops import EDGE_CASE_TEXTS
from tillhouse.sources import json_files, landing, workbooks
from tillhouse.sources.avro_files import AVRO_FORMAT
from tillhouse.sources.conform import Conformed
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.delivery import Layout
from tillhouse.sources.formats import read_delivery, read_matching


@pytest.fixture
def read(spark, tmp_path):
    def read_files(files):
        extension = next(iter(files)).rpartition(".")[2]
        return read_matching(
            landing.open_landing(spark, write_folder(tmp_path, files)), f"*.{extension}"
        )

    return read_files


@pytest.fixture
def deliver(spark, tmp_path):
    def read_as_delivery(files, layout=Layout()):
        extension = next(iter(files)).rpartition(".")[2]
        return read_delivery(
            landing.open_landing(spark, write_archive(tmp_path, files)),
            extension,
            layout,
        )

    return read_as_delivery


@pytest.fixture(params=[json_files.WHOLE_FILE_BYTES, 0], ids=["whole", "in pieces"])
def any_json_size(request, monkeypatch):
    monkeypatch.setattr(json_files, "WHOLE_FILE_BYTES", request.param)


def cells_by_file(records_df):
    """Map each file name to its header and ordered records, or to None if the file is unreadable."""
    rows_by_file = {}
    for row in records_df.orderBy("record_no").collect():
        if row.record_no:
            rows_by_file[row.file_name].append(row.cells)
        else:
            rows_by_file[row.file_name] = None if row.problem else [row.columns]
    return rows_by_file


def test_csv_handles_quoting_line_endings_and_ragged_rows(read):
    content = (
        '\ufeff"a",b\r\n"x,""y""\r\nz", \\ \r\n\r\n,""\n5" disk\n1,2,3\n""\n#,last'
    )
    assert cells_by_file(read({"f.csv": content}))["f.csv"] == [
        ["a", "b"],
        ['x,"y"\r\nz', " \\ "],
        [None, None],
        ['5" disk'],
        ["1", "2", "3"],
        [None],
        ["#", "last"],
    ]


def test_csv_null_values_are_configurable(spark, tmp_path):
    files = landing.open_landing(
        spark, write_folder(tmp_path, {"f.csv": 'a,b,c\nNA,,"NA"\n'})
    )
    assert cells_by_file(read_csv(files, null_values=["NA"]))["f.csv"][1] == [
        None,
        "",
        None,
    ]


def test_malformed_csv_yields_no_records(read):
    malformed = {
        "cut.csv": 'a\n1\n"open',
        "trailing.csv": 'a\n"x"y\n',
        "latin.csv": b"a\n\xe9\n",
    }
    expected = dict.fromkeys(malformed) | {"header.csv": [["a"]], "blank.csv": [[]]}
    assert (
        cells_by_file(read(malformed | {"header.csv": "a\n", "blank.csv": "\n\n"}))
        == expected
    )


def test_csv_reader_matches_stdlib_on_random_input(spark, tmp_path):
    def parse_with_stdlib(text):
        try:
            header, *rows = [
                *filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
            ] or [[]]
        except csv.Error:
            return None
        return [header, *[[cell or None for cell in row] for row in rows]]

    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        '"a"',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "\\",
        "🏠",
        "\x85",
        "\0",
    ]
    files = {
        f"{i}.csv": "".join(rng.choices(tokens, k=rng.randint(1, 12)))
        for i in range(3000)
    }
    records_df = read_matching(
        landing.open_landing(spark, write_archive(tmp_path, files)), "*.csv"
    )
    assert cells_by_file(records_df) == {
        name: parse_with_stdlib(text) for name, text in files.items()
    }


def test_long_csv_cells_are_not_truncated(read):
    cell = 'a"\n,' * 300_000
    content = 'text\n"' + cell.replace('"', '""') + '"\n'
    assert cells_by_file(read({"f.csv": content}))["f.csv"] == [["text"], [cell]]


def test_chunked_csv_has_contiguous_record_numbers_and_fails_atomically(read):
    rows = [[str(i), "plain" if i % 3 else 'a,"\r\nb'] for i in range(1, 10_002)]
    lines = (
        f"{key},{cell}\n\n" if cell == "plain" else f'{key},"a,""\r\nb"\r\n'
        for key, cell in rows
    )
    content = "\nn,text\n" + "".join(lines)
    records_df = read({"whole.csv": content, "cut.csv": f'{content}1,"open'})
    expected = [("whole.csv", int(row[0]), row, False) for row in rows]
    expected += [("whole.csv", 0, None, False), ("cut.csv", 0, None, True)]
    assert_same_rows(
        records_df.select("file_name", "record_no", "cells", isnotnull("problem")),
        expected,
    )


def test_large_file_is_distributed_across_partitions(strained_spark, tmp_path):
    files = landing.open_landing(
        strained_spark, write_folder(tmp_path, {"f.csv": "a\n" + "1\n" * 60_000})
    )
    partition_counts = (
        read_matching(files, "*.csv").groupBy(spark_partition_id()).count().collect()
    )
    assert (
        len(partition_counts) == 3
        and sum(row["count"] for row in partition_counts) == 60_001
    )


def test_record_and_column_oriented_json_yield_same_records(read, any_json_size):
    by_record = '[{"a": 1}, {"b": "x", "a": 2}, {"b": null}]'
    by_column = '\ufeff {"a": {"0": 1, "10": 2}, "b": {"10": "x", "2": null}}'
    expected = [["a", "b"], ["1", None], ["2", "x"], [None, None]]
    files = {
        "records.json": by_record,
        "columns.json": by_column,
        "same_labels.json": by_column,
    }
    assert cells_by_file(read(files)) == dict.fromkeys(files, expected)


def test_random_tables_round_trip_through_both_json_layouts(
    spark, tmp_path, any_json_size
):
    rng, files, expected = random.Random(0), {}, {}
    text_by_value = {
        None: None,
        True: "true",
        -3: "-3",
        2.0: "2",
        1e20: f"{1e20:.0f}",
        1.25e-5: "0.0000125",
    }
    text_by_value |= {text: text for text in [*EDGE_CASE_TEXTS, "1E3", "true"]}
    for i in range(300):
        names = rng.sample(EDGE_CASE_TEXTS, 3)
        rows = [
            {
                name: rng.choice([*text_by_value])
                for name in rng.sample(names, rng.randint(1, 3))
            }
            for _ in range(4)
        ]
        columns = {}
        for label, row in enumerate(rows):
            for name, value in row.items():
                columns.setdefault(name, {})[label] = value
        files[f"{i}.json"] = json.dumps(
            columns if i % 2 else rows, ensure_ascii=i % 3 == 0
        )
        expected[f"{i}.json"] = Counter(
            tuple(text_by_value[row.get(name)] for name in columns) for row in rows
        )
    actual = cells_by_file(
        read_matching(
            landing.open_landing(spark, write_archive(tmp_path, files)), "*.json"
        )
    )
    assert {
        name: Counter(map(tuple, rows[1:])) for name, rows in actual.items()
    } == expected


def test_chunked_json_preserves_order_and_fails_atomically(read, any_json_size):
    rows = [{"n": i, "text": '}],"\\{'} for i in range(2500)] + [{"late": [{"x": "]"}]}]
    columns = {
        name: {i: row[name] for i, row in enumerate(rows) if name in row}
        for name in ("n", "text", "late")
    }
    files = {
        "records.json": json.dumps(rows, indent=1),
        "columns.json": json.dumps(columns, indent=1),
    }
    malformed = {
        f"broken_{name}": text.replace(": 2222", ": 22 22")
        for name, text in files.items()
    }
    expected = [
        list(columns),
        *([str(row["n"]), row["text"], None] for row in rows[:-1]),
        [None, None, '[{"x":"]"}]'],
    ]
    assert cells_by_file(read(files | malformed)) == dict.fromkeys(
        files, expected
    ) | dict.fromkeys(malformed)


def test_chunked_json_has_contiguous_record_numbers(read, any_json_size):
    numbers = range(1, 2002)
    files = {
        "records.json": [{"n": n} for n in numbers],
        "columns.json": {"n": {f"row {-n}": n for n in numbers}},
    }
    records_df = read(
        {name: json.dumps(document) for name, document in files.items()}
    ).filter("record_no > 0")
    expected = [(name, n, [str(n)]) for name in files for n in numbers]
    assert_same_rows(records_df.select("file_name", "record_no", "cells"), expected)


def test_json_values_are_cast_to_strings(read, any_json_size):
    cases = {
        **{
            "17.0": "17",
            "1e3": "1000",
            "1.5e10": "15000000000",
            "0.10": "0.1",
            "1e-7": "0.0000001",
        },
        **{
            "9007199254740993": "9007199254740993",
            "-1.23456785e7": "-12345678.5",
            '"17.0"': "17.0",
            '"1E3"': "1E3",
        },
        **{
            '"\\ud83c\\udfe0\\n"': "🏠\n",
            "true": "true",
            '[1, {"z": 2}]': '[1,{"z":2}]',
        },
    }
    content = "[" + ",".join(f'{{"v": {value}}}' for value in cases) + "]"
    assert cells_by_file(read({"f.json": content}))["f.json"][1:] == [
        [cell] for cell in cases.values()
    ]


def test_malformed_or_unsupported_json_is_unreadable(read, any_json_size):
    documents = [
        "[1]",
        "[null]",
        '[{"a": 1}, 3]',
        '[{"a": 1}] x',
        '[{"a": 1}][]',
        '[{"a": NaN}]',
        "[{'a': 1}]",
    ]
    documents += [
        '[{"a": 1}, {"a"',
        "null",
        '{"error": "x"}',
        '{"a": null}',
        '{"a": [1]}',
        '{"a": {}}\n{"a": {}}',
    ]
    documents += [
        '{"a": {"0": 1}}, "b": {"0": 5}',
        '[{"a": 1}], "b": 2',
        '[], "document": []',
        '[{"a": 1}]} x',
    ]
    documents += [
        "[ ,{}]",
        "[{}, ]",
        "]",
        " ",
        '{"a": { ,"0": 1}}',
        '{"a": {"0": 1},}',
        '{"\\x": {}}',
        "[{]]",
        "}}",
    ]
    invalid_files = {f"{i}.json": document for i, document in enumerate(documents)}
    empty_files = {
        "array.json": " []\n",
        "object.json": "{}",
        "column.json": '{"a": {}}',
    }
    expected = {"array.json": [[]], "object.json": [[]], "column.json": [["a"]]}
    assert (
        cells_by_file(read(invalid_files | empty_files))
        == dict.fromkeys(invalid_files) | expected
    )


def test_avro_numbers_not_representable_as_bigint_become_null(deliver):
    fields = {"coupon_id": "double", "id": "long"}
    blocks = [(float("nan"), -(2**63)), (2.0**62, 2**63 - 1)], [
        (1.5, None),
        (2.0**63, 0),
        (float("inf"), 1),
    ]
    files = {
        "plain.avro": build_avro_file(fields, *blocks),
        "packed.avro": build_avro_file(fields, *blocks, codec="deflate"),
    }
    delivery = deliver(files, Layout({"id": "bigint", "coupon_id": "bigint"}))
    expected = [
        (-(2**63), None),
        (2**63 - 1, 2**62),
        (None, None),
        (0, None),
        (1, None),
    ]
    assert_same_rows(delivery.declared_rows(), expected * 2)
    expected_issues = [
        (name, record_no, "coupon_id") for name in files for record_no in (3, 4, 5)
    ]
    assert_same_rows(
        delivery.issues().select("file_name", "record_no", "column_name"),
        expected_issues,
    )


def test_truncated_or_malformed_avro_yields_no_records(read):
    content = build_avro_file({"id": "long"}, [(1,)], [(2,), (3,)])
    malformed = {f"{n}.avro": content[:-n] for n in (1, 17, 21)} | {
        "sync.avro": content[:-1] + b"x",
        "no.avro": "id",
    }
    assert cells_by_file(read(malformed)) == dict.fromkeys(malformed)


def test_avro_file_with_corrupt_block_is_skipped_without_affecting_others(deliver):
    content = build_avro_file(
        {"id": "long"}, [(1,)], [(i,) for i in range(99)], codec="deflate"
    )
    edge_case_name = f"é [1]/{'long' * 80}.avro"
    delivery = deliver(
        {
            edge_case_name: content,
            "bad.avro": content[:-100] + b"\xff" * 84 + content[-16:],
        }
    )
    assert_same_rows(delivery.declared_rows("file_name"), [(edge_case_name,)] * 100)
    assert_same_rows(delivery.issues().select("file_name"), [("bad.avro",)])


@pytest.mark.parametrize("codec", ["snappy", "bzip2", "zstandard"])
def test_avro_written_by_spark_round_trips(spark, tmp_path, codec):
    scalars = """
        true AS flag, 'é' AS text, DATE'2024-02-29' AS day, TIMESTAMP_NTZ'1969-01-01 02:30:00.000001' AS time,
        -1.50 AS cost
    """
    df = spark.sql(
        f"SELECT {scalars}, array(1, 2) AS list, named_struct('k', 'v') AS part, map('k', 1) AS pairs"
    )
    df.write.format(AVRO_FORMAT).option("compression", codec).save(
        str(tmp_path / "out")
    )
    result_df = read_delivery(
        landing.open_landing(spark, str(tmp_path / "out")), "avro"
    ).rows()
    assert (result_df.dtypes, collect_rows(result_df)) == (df.dtypes, collect_rows(df))


def test_schema_merge_preserves_source_types_and_widens_losslessly(deliver):
    null_array = pa.array([None], pa.int64())
    int32_array = pa.array([1], pa.int32())
    first_file = build_parquet_file(
        ratio=[1.0],
        unset=null_array,
        raw=[b"\0"],
        size=int32_array,
        id=[2**53 + 1],
        ID=[1],
    )
    df = deliver(
        {
            "a.parquet": first_file,
            "b.parquet": build_parquet_file(size=[2**40], id=[1.5], tags=[[1]]),
        }
    ).rows()
    assert dict(df.dtypes) == {
        **{"ratio": "double", "unset": "bigint", "raw": "binary", "size": "bigint"},
        **{"id": "string", "ID_2": "bigint", "tags": "array<bigint>"},
    }
    assert_same_rows(df.select("size", "id"), [(1, str(2**53 + 1)), (2**40, "1.5")])


@pytest.mark.parametrize(
    "name, content", [("f.csv", "a,b,c,id\n1,2,,4\n"), ("f.parquet", None)]
)
def test_undeclared_columns_over_limit_are_stored_in_map(deliver, name, content):
    content = content or build_parquet_file(
        a=[1], b=[2], c=pa.array([None], pa.int64()), id=[4]
    )
    delivery = deliver({name: content}, Layout({"id": "bigint"}, own_columns=1))
    assert delivery.rows().first().asDict() == {
        "id": 4,
        "a": 1,
        "other_columns": {"b": "2"},
    }
    assert delivery.column_names() == ["a", "b", "c", "id"]


def test_parquet_scalar_types_are_preserved(read):
    content = build_parquet_file(
        nanos=pa.array([1_700_000_000_123_456_789, None], pa.timestamp("ns")),
        zoned=pa.array(
            [datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc), None],
            pa.timestamp("ms", "Asia/Tokyo"),
        ),
        ratio=[0.1, float("nan")],
        price=[Decimal("1.50"), None],
        day=[date(2024, 2, 29), None],
        label=pa.array(["", "007"]).dictionary_encode(),
        tags=[[1], None],
    )
    assert collect_rows(
        Conformed(read({"f.parquet": content, "cut.parquet": content[:-9]})).rows()
    ) == [
        (
            at("2023-11-14 22:13:20.123456"),
            at("2024-03-10 02:30"),
            0.1,
            Decimal("1.50"),
            date(2024, 2, 29),
            "",
            "[1]",
        ),
        (None, None, None, None, None, "007", None),
    ]


def test_parquet_file_without_records_is_readable(read):
    assert cells_by_file(
        read({"f.parquet": build_parquet_file(id=pa.array([], pa.int64()))})
    ) == {"f.parquet": [["id"]]}


def test_legacy_xls_is_decoded_with_xlrd(monkeypatch):
    # xlrd is an optional dependency, so stub it using its real cell type codes.
    raw_cells = [
        [(1, "id"), (1, "since")],
        [(0, ""), (1, "")],
        [(2, 7.0), (3, 45351.0), (4, 1)],
    ]
    rows = [
        [SimpleNamespace(ctype=ctype, value=value) for ctype, value in row]
        for row in raw_cells
    ]
    workbook = SimpleNamespace(
        datemode=0, sheet_by_index=lambda index: SimpleNamespace(get_rows=lambda: rows)
    )
    cell_types = {
        "XL_CELL_TEXT": 1,
        "XL_CELL_NUMBER": 2,
        "XL_CELL_DATE": 3,
        "XL_CELL_BOOLEAN": 4,
    }
    monkeypatch.setitem(
        sys.modules,
        "xlrd",
        SimpleNamespace(open_workbook=lambda **_: workbook, **cell_types),
    )
    decoded = workbooks._decode_workbook(workbooks.XLS_MAGIC_BYTES.ljust(4096))
    assert decoded[:3] == (["id", "since"], [2], [["7", "2024-02-29", "true"]])


def test_type_inference_is_lossless(read):
    files = {
        "1.csv": f"zip,id,ratio,flag,long\n00123,17.0,1,TRUE,{10**20}\n",
        "2.csv": "zip,id,ratio\n45678,3,0.5\n",
    }
    df = Conformed(read(files)).rows("file_name")
    assert [data_type for _, data_type in df.dtypes[:5]] == [
        "string",
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert_same_rows(
        df,
        [
            ("00123", 17, 1.0, True, str(10**20), "1.csv"),
            ("45678", 3, 0.5, None, None, "2.csv"),
        ],
    )


def test_large_integer_mixed_with_float_keeps_precision(read):
    df = Conformed(read({"f.csv": "n\n9007199254740993\n1.5\n"})).rows()
    assert_same_rows(df, [("9007199254740993",), ("1.5",)])


def test_conflicting_and_blank_column_names_are_disambiguated(read):
    conformed = Conformed(
        read({"f.csv": "id,ID,a.b`,,file_name,id\n1,2,3,4,5,6\n"}),
        Layout({"id": "bigint"}),
    )
    expected = {
        "id": 1,
        "ID_2": 2,
        "a.b`": 3,
        "unnamed": 4,
        "file_name_2": 5,
        "file_name": "f.csv",
    }
    assert conformed.rows("file_name").first().asDict() == expected
    assert collect_rows(conformed.issues().select("column_name", "value")) == [
        ("id", "6")
    ]


def test_files_not_matching_glob_are_not_opened(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "10")
    files = landing.open_landing(
        session, write_folder(tmp_path, {"a.csv": "x\n1\n", "too_long.json": "[" * 99})
    )
    assert cells_by_file(read_matching(files, "*.csv")) == {"a.csv": [["x"], ["1"]]}
