"""Test that approximate results match the exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support.rows import collect_rows, sql_rows
from tests.support.shops import generate_edge_case_tables, write_shop
from tillhouse.plans.estimates import sketches
from tillhouse.plans.estimates.samples import sample_orders


@pytest.fixture(params=["sample", "odd", "empty"])
def shop(request, sample_shop, tmp_path):
    if request.param == "sample":
        return sample_shop
    return write_shop(
        tmp_path, **(generate_edge_case_tables() if request.param == "odd" else {})
    )


def assert_close_counts(estimates_df, query, shop):
    approx_counts = {row[:-1]: row[-1] for row in collect_rows(estimates_df)}
    exact_counts = {row[:-1]: row[-1] for row in sql_rows(query, shop)}
    assert approx_counts == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_buyers_per_category(spark, shop):
    query = """
        SELECT p.category_id, date_trunc('month', o.created_at)::DATE, count(DISTINCT o.customer_id)
        FROM order_items i JOIN customer_orders o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
        WHERE p.category_id IS NOT NULL AND o.created_at IS NOT NULL AND o.customer_id IS NOT NULL GROUP BY ALL
    """
    assert_close_counts(sketches.approx_category_buyers(spark, shop), query, shop)


def test_active_customers_per_period(strained_spark, shop):
    query = """
        SELECT grain, date_trunc(grain, attempted_at)::DATE, count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM login_attempts)
        WHERE login_successful AND customer_id IS NOT NULL AND attempted_at IS NOT NULL GROUP BY ALL
    """
    assert_close_counts(
        sketches.approx_active_customers(strained_spark, shop), query, shop
    )


def test_quantiles_are_order_values_within_rank_error(spark, shop):
    query = """
        SELECT month, list(value::DOUBLE ORDER BY value) FROM (
            SELECT o.id, date_trunc('month', o.created_at)::DATE AS month, coalesce(sum(amount * price), 0) AS value
            FROM order_items i
            JOIN (SELECT id, max(created_at) AS created_at FROM customer_orders GROUP BY id) o ON o.id = i.order_id
            LEFT JOIN (SELECT id, max(price) AS price FROM products GROUP BY id) p ON p.id = i.product_id
            WHERE o.created_at IS NOT NULL GROUP BY ALL
        ) GROUP BY month
    """
    exact = dict(sql_rows(query, shop))
    estimates = collect_rows(sketches.approx_order_value_quantiles(spark, shop))
    assert {month: count for month, count, *_ in estimates} == {
        month: len(values) for month, values in exact.items()
    }
    for month, count, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(exact[month], value - 0.001) + 1,
                bisect_right(exact[month], value + 0.001) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )


def assert_top_products(
    top_products, exact_counts: Counter, top_n: int, max_error: float
):
    top_products = sorted(collect_rows(top_products), key=lambda row: (-row[2], row[0]))
    assert [rank for _, rank, _ in top_products] == list(
        range(1, min(top_n, len(exact_counts)) + 1)
    )
    assert all(
        abs(approx_count - exact_counts[product]) <= max_error
        for product, _, approx_count in top_products
    )
    min_top_count = min(
        (exact_counts.pop(product) for product, _, _ in top_products), default=0
    )
    assert max(exact_counts.values(), default=0) <= min_top_count + 2 * max_error


def test_frequent_products(spark, shop):
    exact = Counter(
        key
        for (key,) in sql_rows("SELECT product_id FROM order_items", shop)
        if key is not None
    )
    assert_top_products(
        sketches.approx_frequent_products(spark, shop),
        exact,
        100,
        exact.total() / 10_000,
    )


@pytest.mark.parametrize("places", [3, 20])
def test_frequent_products_with_far_fewer_counters_than_products(spark, places):
    exact = Counter({1: 5000, 2: 3000, 3: 2000} | dict.fromkeys(range(10, 4000), 1))
    df = spark.createDataFrame(
        [(product,) for product in exact.elements()], "product_id bigint"
    )
    assert_top_products(
        sketches.frequent_products(df, places, tracked=96),
        exact,
        places,
        exact.total() * 3.5 / 128,
    )


def test_sample_contains_complete_orders(spark, sample_shop, warehouse):
    query = """
        SELECT id, count(*), (SELECT count(*) FROM order_items WHERE order_id = o.id)
        FROM customer_orders o WHERE id IS NOT NULL GROUP BY id
    """
    orders = sql_rows(query, sample_shop)
    sample = collect_rows(sample_orders(spark, sample_shop, warehouse.location))
    assert set(sample) <= set(orders)
    assert abs(len(sample) - 0.05 * len(orders)) <= 4 * math.sqrt(0.0475 * len(orders))
    assert warehouse.table("sample_order_items").read().count() == sum(
        item_count for _, _, item_count in sample
    )


def test_sampling_depends_on_seed_and_not_on_other_orders(spark, tmp_path):
    loaded_at = generate_edge_case_tables()["customer_orders"][0][-1]

    def get_sampled_ids(order_count, seed):
        orders = [(key, 1, "", None, loaded_at) for key in range(order_count)]
        shop = write_shop(tmp_path / f"{order_count}-{seed}", customer_orders=orders)
        return {row.order_id for row in sample_orders(spark, shop, seed=seed).collect()}

    assert (
        get_sampled_ids(500, seed=1)
        == {key for key in get_sampled_ids(900, seed=1) if key < 500}
        != get_sampled_ids(500, seed=2)
    )
