"""Test format conversions and exports. Malformed input files are corrupted deliberately."""

import csv
import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.support.deliveries import build_avro_file, write_archive, write_folder
from tests.support.faults import (
    Stopped,
    create_failing_df,
    get_file_mtimes,
    stopping_before_commit,
)
from tests.support.plain_readers import read_sheet_cells
from tests.support.rows import assert_same_rows, at
from tests.support.shops import EDGE_CASE_TEXTS
from tillhouse import schemas, storage
from tillhouse.plans.ingest import conversions
from tillhouse.plans.ingest.relay import convert_and_load
from tillhouse.sinks.exports import Export
from tillhouse.sinks.files import write_parts
from tillhouse.sources.datasets import read_dataset


def output_files(spark, path: Path) -> list[Path]:
    return sorted(Path(Export(spark, str(path)).folder()).glob(f"[!.]*{path.suffix}"))


@pytest.mark.parametrize("extension", conversions.EXPORT_EXTENSIONS)
def test_export_round_trips_edge_case_values(strained_spark, tmp_path, extension):
    schema = {
        "id": "bigint",
        "text": "string",
        "price": "decimal(12,2)",
        "ratio": "double",
        "flag": "boolean",
    }
    schema |= {"day": "date", "time": "timestamp_ntz"}
    common_values = (
        Decimal("-0.10"),
        1e-7 / 3,
        False,
        date(1800, 2, 28),
        at("2024-03-10 02:30:00.123"),
    )
    texts = [*EDGE_CASE_TEXTS, "\r", "\r\n", "\ufeffmark", "nul\x00", None]
    rows = [
        (2**63 - 1 - index, text, *common_values) for index, text in enumerate(texts)
    ] + [(None,) * 7] * 2
    input_df = strained_spark.createDataFrame(rows, schemas.ddl(schema))
    export = Export(
        strained_spark, str(tmp_path / f"with space/odd.{extension}")
    ).write(input_df)
    if extension in ("csv", "xlsx"):
        rows = [(key, text or None, *rest) for key, text, *rest in rows]
    assert_same_rows(export.read(schema), rows)


def test_failed_export_preserves_previous_output(spark, tmp_path):
    export = Export(spark, str(tmp_path / "ids.xlsx")).write(spark.range(1))
    with pytest.raises(Exception, match="midway"):
        export.write(create_failing_df(spark))
    assert_same_rows(export.read(), [(0,)])


def test_completed_export_is_skipped_only_with_skip_finished(spark, tmp_path):
    export = Export(spark, str(tmp_path / "ids.parquet")).write(
        spark.range(1), skip_finished=True
    )
    assert export.write(spark.range(2), skip_finished=True).read().count() == 1
    assert export.write(spark.range(3)).read().count() == 3


def test_export_preserves_columns_named_like_metadata_columns(spark, tmp_path):
    input_df = spark.range(1).selectExpr("id AS file_name", "id AS loaded_at")
    assert (
        Export(spark, str(tmp_path / "ids.avro")).write(input_df).read().dtypes
        == input_df.dtypes
    )


def test_external_reader_sees_only_latest_export_even_after_interrupted_swap(
    spark, tmp_path, monkeypatch
):
    def failing_rename(spark, src, dst, original_rename=storage.rename):
        if dst == path:
            raise Stopped(path)
        original_rename(spark, src, dst)

    path = str(tmp_path / "ids.parquet")
    export = Export(spark, path).write(spark.range(5)).write(spark.range(1))
    assert_same_rows(spark.read.parquet(path), [(0,)])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(storage, "rename", failing_rename)
        export.write(spark.range(7, 8))
    assert pq.read_table(export.folder()).to_pylist() == [{"id": 7}]


def test_tables_are_loaded_only_from_current_conversions(spark, tmp_path):
    def load_and_count(folder, ids):
        files = {
            f"{feed}_0.csv": f"id\n{ids}"
            for feed in ("customer", "price_list", "order_export")
        }
        source = write_folder(
            tmp_path / folder, files | {"payments_0.csv": f"order_id\n{ids}"}
        )
        report = convert_and_load(spark, source, str(tmp_path / "out")).collect()
        assert len(report) == 20
        return {row.table_name: row[2:] for row in report if row.value_count}

    assert set(load_and_count("first", "1\n1\n2\n").values()) == {(3, 2)}
    overwritten = {"customers_dw": (1, 1), "products_dw": (1, 1)}
    assert load_and_count("second", "5\n") == overwritten | {
        "orders_dw": (3, 2),
        "order_payments_dw": (3, 2),
    }


def test_task_retry_does_not_duplicate_output_files(spark, tmp_path):
    def flaky_encode(batches, stream):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        stream.write(json.dumps(ids).encode())
        if 5 in ids and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    write_parts(spark.range(0, 12, 1, 2), str(tmp_path), "json", 2, flaky_encode)
    assert sorted(
        row_id
        for path in tmp_path.glob("[!.]*")
        for row_id in json.loads(path.read_text())
    ) == [*range(12)]


def test_workbooks_are_split_at_row_limit(spark, tmp_path):
    Export(spark, str(tmp_path / "ids.xlsx")).write(
        spark.range(0, 5, 1, 1), sheet_rows=3
    )
    sheets = [
        list(read_sheet_cells(path.read_bytes()).values())
        for path in output_files(spark, tmp_path / "ids.xlsx")
    ]
    assert sheets == [["id", 0.0, 1.0], ["id", 2.0, 3.0], ["id", 4.0]]


def test_parquet_conversion_rewrites_uncommitted_output_and_skips_committed_output(
    spark, tmp_path
):
    source = write_folder(
        tmp_path / "in", {"order_export_0.csv": "id,gift\n1.0,true\n"}
    )
    target = tmp_path / "out"
    with stopping_before_commit("order_export.parquet"), pytest.raises(Stopped):
        conversions.convert_csv_parquet(spark, source, str(target))
    conversions.convert_csv_parquet(spark, source, str(target))
    committed_mtimes = get_file_mtimes(target)
    write_folder(tmp_path / "in", {"order_export_1.csv": "id\n2\n"})
    assert_same_rows(
        conversions.convert_csv_parquet(spark, source, str(target)),
        [(1, None, None, None)],
    )
    assert get_file_mtimes(target) == committed_mtimes
    assert pq.read_schema(
        output_files(spark, target / "order_export.parquet")[0]
    ).names == [*schemas.ORDER, "gift"]


def test_avro_output_matches_provided_schema(spark, tmp_path):
    source = write_folder(
        tmp_path / "in", {"payments_0.csv": "n,other,x\n3.0,a,0.1\n3000000000,b,NaN\n"}
    )
    schema = conversions.nullable_avro_schema("Sample", {"x": "float", "n": "int"})
    converted_df = conversions.convert_csv_avro(
        spark, source, str(tmp_path), avro_schema=schema
    )
    assert_same_rows(converted_df, [(0.10000000149011612, 3), (None, None)])
    assert (
        schema.replace(" ", "").encode()
        in output_files(spark, tmp_path / "payments.avro")[0].read_bytes()
    )


def test_csv_to_json_writes_arrays_with_string_fields_and_overwrites_on_rerun(
    spark, tmp_path
):
    source = write_folder(
        tmp_path / "in", {"customer_0.csv": 'id,note\n17.0,""\n007\n1,2,3\n'}
    )
    for _ in range(2):
        conversions.convert_csv_json(spark, source, str(tmp_path))
    arrays = [
        json.loads(path.read_text())
        for path in output_files(spark, tmp_path / "customers.json")
    ]
    assert arrays == [[{"id": "17.0", "note": ""}, {"id": "007", "note": None}]]


def test_json_to_csv_converts_each_file_exactly_once(spark, tmp_path):
    files = {
        "a.v1.json": '[{"z": true, "b": "x,\\"y\\"\\n"}, {"z": 17.0}]',
        "_lone.json": '{"only": {"0": null, "1": "true"}}',
        "cut.json": '[{"n": 1',
        "nested.json": '[{}, {"n": [1]}]',
    }
    expected = [
        ("a.v1", 'b=x,"y"\n|z=True'),
        ("a.v1", "b=|z=17"),
        ("_lone", "only="),
        ("_lone", "only=true"),
    ]
    assert_same_rows(
        conversions.convert_json_csv(
            spark, write_archive(tmp_path / "1", files), str(tmp_path)
        ),
        expected,
    )
    with open(tmp_path / "csv" / "a.v1.csv", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["z", "b"],
            ["True", 'x,"y"\n'],
            ["17", ""],
        ]

    redelivery = write_archive(tmp_path / "2", dict.fromkeys(files, '[{"n": 1}]'))
    expected += [("cut", "n=1"), ("nested", "n=1")]
    assert_same_rows(
        conversions.convert_json_csv(spark, redelivery, str(tmp_path)), expected
    )


def test_records_without_columns_convert_to_empty_strings(spark, tmp_path):
    files = {
        "none.json": "[{}, {}]",
        "nameless.json": '[{"": null}]',
        "nothing.json": "[]",
    }
    converted_df = conversions.convert_json_csv(
        spark, write_folder(tmp_path / "in", files), str(tmp_path)
    )
    assert_same_rows(converted_df, [("none", ""), ("none", ""), ("nameless", "=")])


@pytest.mark.parametrize("line_breaks_in_cells", [True, False])
def test_read_dataset_aligns_csv_shards_by_column_name(
    spark, tmp_path, line_breaks_in_cells
):
    files = {
        "a b.csv": "id,zip\n1,00123\n",
        "c[1].csv": 'zip,id\r\n"4""5",2.0\r\n',
        "d.csv": "\ufeffid\n3\n",
    }
    pattern = f"{write_folder(tmp_path, files)}/*.csv"
    schema = {"id": "bigint", "zip": "string"}
    df = read_dataset(spark, pattern, schema, line_breaks_in_cells=line_breaks_in_cells)
    assert_same_rows(df, [(1, "00123"), (2, '4"5'), (3, None)])


@pytest.mark.parametrize(
    "name, content",
    [("a.csv", "id\n1\n2,3\n"), ("a.json", '[{"id": 1'), ("a.xlsx", "PK")],
)
def test_read_dataset_fails_on_malformed_file(spark, tmp_path, name, content):
    with pytest.raises(Exception, match=name):
        read_dataset(
            spark, f"{write_folder(tmp_path, {name: content})}/{name}", {"id": "bigint"}
        ).collect()


def test_read_dataset_casts_nan_to_null_not_zero(spark, tmp_path):
    content = build_avro_file(
        {"coupon_id": "double"}, [(float("nan"),), (3.0,), (3.5,), (1e30,)]
    )
    path = f"{write_folder(tmp_path, {'lines.avro': content})}/lines.avro"
    df = read_dataset(spark, path, {"coupon_id": "bigint", "missing": "string"})
    assert_same_rows(df, [(3, None), *[(None, None)] * 3])


def test_read_dataset_fills_columns_missing_from_avro_shards_with_null(spark, tmp_path):
    files = {
        "a.avro": build_avro_file({"a": "long"}, [(1,)]),
        "b.avro": build_avro_file({"b": "long"}, [(2,)]),
    }
    df = read_dataset(
        spark, f"{write_folder(tmp_path, files)}/*.avro", {"a": "bigint", "b": "bigint"}
    )
    assert_same_rows(df, [(1, None), (None, 2)])
