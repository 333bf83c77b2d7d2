"""Test that merges produce the same table regardless of batch boundaries, ordering, replays or interruptions."""

import pytest

from tests.support.deliveries import build_parquet_file, write_archive
from tests.support.faults import Stopped, stopping_before_commit
from tests.support.rows import assert_matches_sql, assert_same_rows, at
from tests.support.shops import generate_edge_case_tables, write_shop
from tillhouse.jobs import get_reference_sql
from tillhouse.plans.changes import customers
from tillhouse.plans.changes.batches import load_periods
from tillhouse.plans.changes.orders import merge_order_delivery
from tillhouse.sources.shop import Shop


@pytest.fixture
def shop(tmp_path):
    return write_shop(tmp_path / "shop", **generate_edge_case_tables(seed=1))


def test_customer_merge_handles_out_of_order_and_replayed_batches(
    spark, shop, warehouse
):
    customers_df = Shop.at(spark, shop)["customers"]
    first, second = load_periods([customers_df], 2)
    for period in (second, first, second):
        customers.merge_customers(period.of(customers_df), warehouse)
    assert_matches_sql(
        customers.current_table(warehouse).read(),
        get_reference_sql(customers.upsert_customers),
        shop,
    )
    quarantine_df = warehouse.table("customers_current_quarantine").read()
    assert_matches_sql(quarantine_df, "FROM customers WHERE id IS NULL", shop)


def test_replaying_batch_leaves_history_unchanged(spark, shop, warehouse):
    customers_df = Shop.at(spark, shop)["customers"]
    first, second = load_periods([customers_df], 2)
    for period in (first, second, second, first):
        customers.extend_history(period.of(customers_df), warehouse)
    assert_matches_sql(
        customers.history_table(warehouse).read(),
        get_reference_sql(customers.customer_history),
        shop,
    )


def test_interrupted_upsert_resumes_from_uncommitted_batches(spark, shop, warehouse):
    with stopping_before_commit("customers_current", after=2), pytest.raises(Stopped):
        customers.upsert_customers(spark, shop, warehouse.location)
    assert not warehouse.table("customers_current").read().isEmpty()
    resumed_df = customers.upsert_customers(spark, shop, warehouse.location, batches=1)
    assert_matches_sql(resumed_df, get_reference_sql(customers.upsert_customers), shop)


def test_order_delivery_upserts_idempotently(spark, warehouse, tmp_path):
    loaded_at = at("2024-01-01")
    existing_orders = [
        (1, 7, "PAID", None, loaded_at),
        (2, 7, "PAID", None, loaded_at),
        (3, None, None, None, loaded_at),
    ]
    files = {
        "order_b.parquet": build_parquet_file(
            id=[1, 2, None], status=["SHIPPED", "PAID", "LOST"]
        ),
        "order_a.parquet": build_parquet_file(
            id=[1, 3, 4], status=["DELIVERED", None, None]
        ),
        # Synthetic file, deliberately truncated.
        "order_cut.parquet": "PAR1",
    }
    source = write_archive(tmp_path / "shop", files, customer_orders=existing_orders)
    merged_orders = [
        (1, 7, "DELIVERED", None),
        (2, 7, "PAID", None),
        (3, None, None, None),
        (4, None, None, None),
    ]
    for actions in (["updated", "kept", "kept", "inserted"], ["kept"] * 4):
        expected = [(*order, action) for order, action in zip(merged_orders, actions)]
        assert_same_rows(
            merge_order_delivery(spark, source, warehouse.location), expected
        )
    assert_same_rows(
        warehouse.table("orders_merged_quarantine").read().select("status"), [("LOST",)]
    )
    assert_same_rows(
        warehouse.table("orders_merged_issues").read().select("file_name"),
        [("order_cut.parquet",)],
    )
