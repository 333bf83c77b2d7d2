"""Tests for table maintenance: compaction, purging and quarantining invalid rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support.faults import Stopped, get_file_mtimes, stopping_before_commit
from tests.support.rows import assert_same_rows, at, collect_rows, sql_rows
from tests.support.shops import generate_edge_case_tables, write_shop
from tillhouse import storage
from tillhouse.plans.quality.order_lines import quarantine_order_items
from tillhouse.plans.upkeep.compaction import (
    NULL_PARTITION,
    compact_small_files,
    partition_files,
)
from tillhouse.plans.upkeep.purge import ACCOUNT_ID_COLUMNS, purge_dormant
from tillhouse.sources.shop import Shop, get_warehouse_table_name


@pytest.fixture
def fragmented(spark, warehouse):
    """Return a table with three files each in partition 'a:b' and the null partition, and one file in 'whole'."""
    table = warehouse.table("t", partition_by=["part"]).append(
        spark.range(2).withColumn("part", lit("whole"))
    )
    for _ in range(3):
        table.append(spark.range(4).withColumn("part", when(col("id") < 3, "a:b")))
    return table


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(fragmented):
    expected_rows = collect_rows(fragmented.read())
    untouched_mtimes = get_file_mtimes(f"{fragmented.path}/commit_no=2")
    with stopping_before_commit("t"), pytest.raises(Stopped):
        compact_small_files(fragmented)
    assert compact_small_files(fragmented) == []
    file_counts = {
        partition: files.count
        for partition, files in partition_files(fragmented).items()
    }
    assert file_counts == {"whole": 1, "a:b": 1, NULL_PARTITION: 1}
    assert_same_rows(fragmented.read(), expected_rows)
    files = get_file_mtimes(fragmented.path)
    assert (
        untouched_mtimes.items() <= files.items()
        and sum(path.suffix == ".parquet" for path in files) == 3
    )
    compact_small_files(fragmented)
    assert get_file_mtimes(fragmented.path) == files


def test_compaction_lists_files_from_previous_runs_without_deleting_them(
    fragmented, monkeypatch
):
    monkeypatch.setattr(storage, "_claimed", set())
    mtimes_before = get_file_mtimes(fragmented.path)
    assert sorted(Path(folder).name for folder in compact_small_files(fragmented)) == [
        f"commit_no={n}" for n in "1345"
    ]
    assert mtimes_before.items() < get_file_mtimes(fragmented.path).items()


def test_interrupted_purge_resumes_and_erases_dormant_accounts(
    spark, warehouse, tmp_path
):
    old_ts = at("2023-01-01")
    cutoff = at("2023-07-01")
    customers = [
        (key, *[None] * 5, ts)
        for key, ts in [(1, old_ts), (1, cutoff), (2, old_ts), (3, old_ts), (4, cutoff)]
    ]
    orders = [
        (10, 1, "PAID", old_ts, old_ts),
        (11, 1, "PAID", None, cutoff),
        (12, 2, "", cutoff, cutoff),
    ]
    orders.append((13, 9, "", old_ts, old_ts))
    logins = [
        (20, 1, False, cutoff, cutoff),
        (21, 3, True, cutoff, cutoff),
        (22, None, True, old_ts, old_ts),
    ]
    folder = write_shop(
        tmp_path / "shop",
        customers=customers,
        customer_orders=orders,
        login_attempts=logins,
    )
    warehouse.replace_together(
        {
            get_warehouse_table_name(name): Shop.at(spark, folder)[name]
            for name in ACCOUNT_ID_COLUMNS
        }
    )
    with stopping_before_commit("customers"), pytest.raises(Stopped):
        purge_dormant(warehouse, "2023-07-01")
    assert purge_dormant(warehouse, "2023-07-01") == []
    expected_ids = {
        "customers": [2, 3, 4],
        "customer_orders": [None, None, 2, 9],
        "login_attempts": [3, None],
    }
    for name, id_column in ACCOUNT_ID_COLUMNS.items():
        files = Path(warehouse.table(get_warehouse_table_name(name)).path).rglob(
            "*.parquet"
        )
        stored_ids = [
            (key,)
            for file in files
            for key in pq.ParquetFile(file).read()[id_column].to_pylist()
        ]
        assert_same_rows(stored_ids, [(key,) for key in expected_ids[name]])
    mtimes_after_purge = get_file_mtimes(warehouse.location)
    purge_dormant(warehouse, "2023-07-01")
    assert get_file_mtimes(warehouse.location) == mtimes_after_purge


def test_each_order_line_is_accepted_or_quarantined_exactly_once(
    spark, warehouse, tmp_path
):
    shop = write_shop(tmp_path / "shop", **generate_edge_case_tables())
    quarantined_df = quarantine_order_items(spark, shop, warehouse.location).drop(
        "reasons"
    )
    accepted_df = warehouse.table("order_items_accepted").read().drop("loaded_at")
    assert (
        not accepted_df.isEmpty()
        and accepted_df.filter("id IS NULL OR amount < 1").isEmpty()
    )
    assert_same_rows(
        accepted_df.union(quarantined_df),
        sql_rows("SELECT * EXCLUDE loaded_at FROM order_items", shop),
    )
