import pytest

from tests.support.rows import assert_matches_sql
from tests.support.shops import generate_edge_case_tables, write_shop
from tillhouse.jobs import get_reference_sql
from tillhouse.operators import layout
from tillhouse.plans.sales.revenue import sales_cube
from tillhouse.session import materialize


@pytest.fixture
def shop(tmp_path):
    return write_shop(tmp_path, **generate_edge_case_tables())


def test_order_items_are_aggregated_before_cube_expansion(
    strained_spark, shop, stored_plans
):
    materialize(sales_cube(strained_spark, shop))
    (expand_node,) = [
        node for node in stored_plans[-1].splitlines() if "Expand" in node
    ]
    assert "order_id" not in expand_node


def test_skewed_orders_are_preaggregated_and_counted_once(
    strained_spark, shop, monkeypatch
):
    monkeypatch.setattr(layout, "CROWDED_ROWS", 6)
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", 200)
    assert_matches_sql(
        sales_cube(strained_spark, shop), get_reference_sql(sales_cube), shop
    )
