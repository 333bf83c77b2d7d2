"""Test that streams interrupted between writes of a micro-batch produce the same tables as uninterrupted runs."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.deliveries import write_folder
from tests.support.faults import stopping_before_commit
from tests.support.rows import assert_same_rows, at
from tests.support.shops import write_shop
from tillhouse import schemas, storage
from tillhouse.session import materialize
from tillhouse.sources.shop import TABLES, Shop
from tillhouse.streaming import logins, marts, orders
from tillhouse.streaming.shards import load_shards_incrementally

# Maps each streaming job to the last table it writes in a micro-batch.
LAST_TABLE_BY_STREAM = {
    marts.stream_login_summary: "live_login_attempts_summary",
    marts.stream_category_summary: "live_product_order_summary",
    marts.stream_supplier_summary: "live_dim_supplier_products",
    logins.stream_dedup_logins: "live_login_attempts",
    logins.stream_login_sessions: "live_login_sessions_attempts",
    logins.stream_failed_login_alerts: "live_login_alerts_failures",
    orders.stream_order_status: "live_orders_statuses",
    orders.stream_order_dimension: "live_order_dimension_waiting",
}


def test_running_stream_alerts_across_batches_and_removes_temp_files(
    spark, warehouse, tmp_path, monkeypatch
):
    def materialize_and_track_files(df):
        materialized_df = materialize(df)
        temp_files.extend(materialized_df.inputFiles())
        return materialized_df

    input_dir, temp_files = tmp_path / "feed", []
    monkeypatch.setattr(logins, "materialize", materialize_and_track_files)
    schema = schemas.ddl(TABLES["login_attempts"])
    alerts = logins.LiveAlerts(warehouse)
    event_times = [at("2024-01-31 23:59"), at("2024-02-01 00:01")]
    query = alerts.follow(
        spark.readStream.schema(schema).parquet(f"{input_dir}/*"),
        processingTime="1 second",
    )
    try:
        for batch_id, event_time in enumerate(event_times):
            failed_logins = [
                (key, 7, False, event_time, event_time) for key in range(3)
            ]
            spark.createDataFrame(failed_logins, schema).coalesce(1).write.parquet(
                f"{input_dir}/{batch_id}"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(alerts.read(), [(7, at("2024-01-31 23:55"), 6, event_times[1])])
    assert temp_files and not any(storage.exists(spark, file) for file in temp_files)


def test_late_login_attempt_merges_two_sessions(spark, warehouse, tmp_path):
    def run_sessionization(attempts):
        shop = write_shop(tmp_path / str(len(attempts)), login_attempts=attempts)
        return logins.stream_login_sessions(spark, shop, warehouse.location)

    start = at("2024-01-31 23:30")
    end = at("2024-02-01 00:30")
    loaded_at = at("2024-02-01 01:00")
    on_time_attempts = [(1, 7, True, start, loaded_at), (2, 7, False, end, loaded_at)]
    late_attempt = (3, 7, None, at("2024-02-01 00:00"), at("2024-03-15"))
    assert run_sessionization(on_time_attempts).count() == 2
    assert_same_rows(
        run_sessionization([*on_time_attempts, late_attempt]),
        [(7, start, end, 3, 1, 1)],
    )


def test_stream_join_buffers_unmatched_rows_for_one_week(spark, warehouse, tmp_path):
    order_rows = [
        (key, 7, "PAID", None, at(f"2024-01-{day:02d}"))
        for key, day in [(1, 8), (2, 9), (3, 21)]
    ]
    line_rows = [
        (key, key, 5, 1, None, at(f"2024-01-{day:02d}"))
        for key, day in [(1, 1), (2, 1), (4, 21)]
    ]
    shop = Shop.at(
        spark,
        write_shop(
            tmp_path / "shop", customer_orders=order_rows, order_items=line_rows
        ),
    )
    joined = orders.LiveOrderLines(warehouse).replay(
        shop["customer_orders"], shop["order_items"]
    )
    assert_same_rows(
        joined.table.read().select("order_id", "matched"), [(1, True), (2, False)]
    )
    assert_same_rows(
        joined.waiting.read().select("role", "id"), [("order", 3), ("line", 4)]
    )
    assert_same_rows(joined.unmatched.read().select("id"), [(4,)])
    assert_same_rows(
        joined.close().close().read().select("order_id", "matched"),
        [(1, True), (2, False), (4, False)],
    )
    order_rows.append((4, 7, "PAID", None, at("2024-01-22")))
    shop = Shop.at(
        spark,
        write_shop(
            tmp_path / "later", customer_orders=order_rows, order_items=line_rows
        ),
    )
    joined.replay(shop["customer_orders"], shop["order_items"]).close()
    assert_same_rows(
        joined.read().select("order_id", "matched"), [(1, True), (2, False), (4, True)]
    )


def test_shards_are_loaded_once_per_file_name(spark, warehouse, tmp_path):
    def run_load(files):
        source = write_folder(tmp_path / "landing", files)
        if "customer_old.csv" in files:
            os.utime(tmp_path / "landing" / "customer_old.csv", (1e9, 1e9))
        return load_shards_incrementally(spark, source, warehouse.location).select(
            "file_name", "id"
        )

    assert_same_rows(
        run_load({"customer_0.csv": "id\n1\n1,2\n", "notes[1].txt": "hello"}),
        [("customer_0.csv", 1)],
    )
    with stopping_before_commit("live_customers"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_load({"customer_old.csv": "id\n1\n1,2\n"})
    for files in ({}, {"customer_0.csv": "id\n9\n"}):
        assert_same_rows(
            run_load(files), [("customer_0.csv", 1), ("customer_old.csv", 1)]
        )
    assert_same_rows(
        warehouse.table("live_customers_issues").read().select("cells"),
        [(["1", "2"],)] * 2,
    )
