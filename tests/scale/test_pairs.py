import re
from collections import Counter
from itertools import combinations

import pytest

from tests.support.rows import assert_same_rows
from tillhouse.operators import layout
from tillhouse.operators.baskets import Baskets


@pytest.mark.parametrize("n_baskets", [20, 60])
def test_partition_count_scales_with_pair_count(
    spark, monkeypatch, stored_plans, n_baskets
):
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", 100)
    monkeypatch.setattr(layout, "CROWDED_ROWS", 10)
    basket_items = [range(basket % 9, basket % 9 + 5) for basket in range(n_baskets)]
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ] + [(0, 0), (None, 0)] * 20
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(items, 2)
    )
    pairs_df = Baskets(
        spark.createDataFrame(rows, "o bigint, p bigint"), "o", "p", tile_size=2
    ).frequent_pairs(3)
    assert_same_rows(
        pairs_df, [(*pair, count) for pair, count in pair_counts.items() if count >= 3]
    )
    partition_counts = re.findall(
        r"hashpartitioning\(item_1#\w+, item_2#\w+, (\d+)\)", "".join(stored_plans)
    )
    assert partition_counts == [str(pair_counts.total() // 100)]
    assert re.findall(r"column#\w+, (\d+)\)", stored_plans[-1]) == partition_counts
