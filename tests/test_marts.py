"""Tests for building and rebuilding the data marts, using a dataset small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest
from tests.support.rows import at
from tests.support.shops import write_shop
from tillhouse.plans.marts import star

EARLY, LATE = at("2024-01-01"), at("2024-06-01")
TABLES = {
    "customer_orders": [
        (1, 1, "A", at("2023-01-05 10:00"), EARLY),
        (2, 2, "B", at("2023-02-05 23:59:59"), LATE),
        (3, 1, "A", None, EARLY),
        (4, 3, "A", at("2023-03-09"), EARLY),
    ],
    "order_items": [
        (1, 1, 10, 7, 1, EARLY),
        (2, 1, 11, 3, None, EARLY),
        (3, 2, 10, 5, 10, EARLY),
        (4, 3, 12, 2, 99, LATE),
        (5, 9, 11, 4, 5, EARLY),
        (None, 2, 77, 1, None, LATE),
    ],
    "products": [
        (10, "p", Decimal("2.50"), 1, 1),
        (11, "q", Decimal("4.00"), 2, 1),
        (12, "r", Decimal("10.00"), 3, 2),
    ],
    "product_categories": [(1, "Toys"), (2, "Toys"), (3, "Books")],
    "suppliers": [(1, "S1"), (2, "S2"), (3, "S3")],
    "coupons": [(coupon_id, 10 * coupon_id) for coupon_id in range(1, 11)],
    "login_attempts": [
        (1, 1, True, at("2023-01-05 05:59:59.999"), EARLY),
        (2, 1, False, at("2023-02-05"), EARLY),
        (3, 2, True, at("2023-01-05 06:00"), EARLY),
        (4, 2, None, at("2023-01-05 12:00"), EARLY),
        (5, 3, False, at("2023-01-05 18:00"), EARLY),
        (6, 3, True, None, EARLY),
    ],
}


@pytest.fixture
def shop(tmp_path):
    return write_shop(tmp_path / "shop", **TABLES)


def test_star_schema_has_unique_dimension_keys_and_referential_integrity(
    spark, tiny_shop, warehouse
):
    fact_rows = star.sales_star_schema(spark, tiny_shop, warehouse.location).collect()
    for dimension, key_col in zip(
        star.DIMENSIONS, ("date_key", "customer_key", "product_key")
    ):
        dim_keys = [row[key_col] for row in warehouse.table(dimension).read().collect()]
        assert len(dim_keys) == len(set(dim_keys)) and {
            0,
            *(row[key_col] for row in fact_rows),
        } <= set(dim_keys)
    assert {"category", "supplier_name"} <= set(
        warehouse.table("dim_product").read().columns
    )
