"""Tests for loading handcrafted deliveries. Personal data is synthetic; malformed files are corrupted intentionally."""

import json
from datetime import date
from decimal import Decimal
from importlib.util import find_spec

import pytest

from tests.support.deliveries import (
    build_minimal_delivery,
    build_workbook,
    write_archive,
    write_folder,
)
from tests.support.faults import stopping_before_commit
from tests.support.rows import assert_same_rows, at
from tillhouse.plans.ingest import loads
from tillhouse.plans.ingest.manifest import load_manifest
from tillhouse.plans.sales.orders import order_status_mix
from tillhouse.sources.workbooks import XLS_MAGIC_BYTES


def test_load_unions_shards_by_column_name_and_reports_issues(
    spark, warehouse, tmp_path
):
    files = {
        "customer_0.csv": "id,zip_code,first_name\n1.0,00123,NA\nn/a,,null\n3,4,5,6\n",
        "customer_1.csv": "vip,first_name,id\ntrue, Bo ,1\n",
        "customer_2.csv": 'id\n"cut',
        "Customer_3.csv": "id\n9\n",
    }
    loads.load_customers(
        spark, write_folder(tmp_path / "landing", files), warehouse.location
    )
    assert_same_rows(
        warehouse.table("customers")
        .read()
        .select("id", "first_name", "zip_code", "vip"),
        [(1, "NA", "00123", None), (None, "null", None, None), (1, " Bo ", None, True)],
    )
    assert_same_rows(
        warehouse.table("customers_issues").read(),
        [
            ("customer_0.csv", 2, "value became null", "id", "n/a", None),
            ("customer_0.csv", 3, "surplus cells", None, None, ["3", "4", "5", "6"]),
            (
                "customer_2.csv",
                None,
                "unreadable file: not valid UTF-8 CSV",
                None,
                None,
                None,
            ),
        ],
    )


def test_login_flag_alias_applies_only_to_files_without_canonical_column(
    strained_spark, tmp_path
):
    files = {
        "login_attempts_0.json": '[{"id": "1", "login_success": true, "attempted_at": 1710037800123}]',
        "login_attempts_1.json": '[{"id": 2, "login_success": true}, {"id": 3.0, "login_successful": false}]',
        "login_attempts_2.json": '[{"id": true, "login_successful": "true", "attempted_at": 1710037800123000}]',
    }
    assert_same_rows(
        loads.load_logins(strained_spark, write_folder(tmp_path, files)).drop(
            "customer_id"
        ),
        [
            (1, True, at("2024-03-10 02:30:00.123")),
            (2, None, None),
            (3, False, None),
            (None, None, None),
        ],
    )


def test_load_overwrites_table_only_when_input_is_readable(spark, warehouse, tmp_path):
    for coupon_id in (1, 2):
        source = write_folder(
            tmp_path / str(coupon_id), {"coupons.json": f'[{{"id": {coupon_id}}}]'}
        )
        assert_same_rows(
            loads.load_coupons(spark, source, warehouse.location), [(coupon_id, None)]
        )
    with pytest.raises(loads.MissingInputFilesError):
        loads.load_coupons(
            spark,
            write_folder(tmp_path / "3", {"coupons.json": "[{"}),
            warehouse.location,
        )
    assert warehouse.table("discount_data").read().count() == 1


def test_workbooks_are_routed_by_file_name(spark, warehouse, tmp_path):
    files = {
        "product_category.xls": build_workbook(("id", "name"), (1, "Toys")),
        "product_supplier.xlsx.bak": build_workbook(
            ("name", "price", "id"), ("Both", 2.675, "2"), (), (7, "12,50", 2.5)
        ),
        "Product_1.XLSX": build_workbook(("id",), (9,)),
    }
    assert_same_rows(
        loads.load_catalog(
            spark, write_folder(tmp_path / "landing", files), warehouse.location
        ),
        [
            ("product_categories", 1, "Toys", None, None, None),
            ("product", 2, "Both", 2.68, None, None),
            ("product", None, "7", None, None, None),
            ("supplier", 2, "Both", None, None, None),
            ("supplier", None, "7", None, None, None),
        ],
    )
    assert warehouse.table("product").read().agg({"price": "max"}).first()[
        0
    ] == Decimal("2.68")


def test_load_catalog_fails_without_supplier_files(spark, warehouse, tmp_path):
    files = {
        name: content
        for name, content in build_minimal_delivery().items()
        if "supplier" not in name
    }
    with pytest.raises(loads.MissingInputFilesError, match="supplier"):
        loads.load_catalog(
            spark, write_folder(tmp_path / "landing", files), warehouse.location
        )
    assert not warehouse.table("product").exists()


def test_failed_manifest_entry_preserves_table_and_does_not_block_others(
    spark, warehouse, tmp_path
):
    entries = {
        "good": "a*.csv",
        "bad": "b.csv",
        "junk": "*.json",
        "notes": "*.txt",
        "gone": "x*.avro",
    }
    files = {
        "a1.csv": "y,x\n1,2\n",
        "a2.csv": "",
        "b.csv": "z\n1\n2\n",
        "c.json": "oops",
        "n.txt": "hello",
    }
    source = write_archive(
        tmp_path / "shop", files, dataset_manifest=list(entries.items())
    )
    warehouse.table("bad").replace(spark.range(1))
    with stopping_before_commit("bad"):
        report_df = load_manifest(spark, source, warehouse.location)
    assert_same_rows(
        report_df,
        [
            ("good", "loaded", 2, 1, "x,y"),
            ("bad", "failed", 1, None, None),
            ("junk", "loaded", 1, 0, ""),
            ("notes", "unsupported", 1, None, None),
            ("gone", "missing", 0, None, None),
        ],
    )
    assert_same_rows(warehouse.table("bad").read(), [(0,)])


def test_index_oriented_json_shard_does_not_fail_load(spark, warehouse, tmp_path):
    index_oriented_json = json.dumps(
        {str(label): {"id": label} for label in range(2001)}
    )
    files = {
        "login_attempts_0.json": '[{"id": 7}]',
        "login_attempts_1.json": index_oriented_json,
    }
    loaded_df = loads.load_logins(
        spark, write_folder(tmp_path / "landing", files), warehouse.location
    )
    assert_same_rows(loaded_df.select("id"), [(7,), (None,)])
    null_id_df = warehouse.table("login_attempts_history").read().filter("id IS NULL")
    assert tuple(null_id_df.selectExpr("`0`", "other_columns['2000']").first()) == (
        0,
        "2000",
    )


@pytest.mark.skipif(bool(find_spec("xlrd")), reason="needs a machine without xlrd")
def test_xls_load_fails_when_xlrd_is_missing(spark, warehouse, tmp_path):
    files = build_minimal_delivery() | {"supplier_1.xls": XLS_MAGIC_BYTES.ljust(4096)}
    with pytest.raises(Exception, match="need the package xlrd"):
        loads.load_catalog(
            spark, write_folder(tmp_path / "landing", files), warehouse.location
        )
    assert not warehouse.table("product").exists()


@pytest.mark.parametrize("name", ["logins.json", "logins.csv"])
def test_load_dataset_applies_feed_schema_and_rejects_empty_extract(
    spark, warehouse, tmp_path, name
):
    files = {
        "logins.json": '[{"id": "n/a", "login_success": true, "attempted_at": 1710037800123, "device": "app"}]',
        "logins.csv": "id,login_success,attempted_at,device\nn/a,true,1710037800123,app\n",
        f"empty_{name}": "",
    }
    source = write_folder(tmp_path / "extract", files)
    loads.load_dataset(spark, source, warehouse.location, "login_attempts", name)
    with pytest.raises(loads.MissingInputFilesError):
        loads.load_dataset(
            spark, source, warehouse.location, "login_attempts", f"empty_{name}"
        )
    history_df = warehouse.table("login_attempts_history").read().drop("loaded_at")
    assert_same_rows(
        history_df, [(None, None, True, at("2024-03-10 02:30:00.123"), "app")]
    )
    issues_df = warehouse.table("login_attempts_history_issues").read()
    assert_same_rows(
        issues_df.select("file_name", "column_name", "value"), [(name, "id", "n/a")]
    )
