from itertools import combinations

import pytest

from tests.support.rows import assert_same_rows, collect_rows
from tillhouse.operators import baskets


@pytest.mark.parametrize("limit", [0, 100])
def test_candidates_use_sort_merge_join_only_above_broadcast_threshold(
    strained_spark, monkeypatch, stored_plans, limit
):
    monkeypatch.setattr(baskets, "BROADCAST_SETS", limit)
    rows = [(basket, item) for basket in range(5) for item in (1, 2, 3, 10 + basket)]
    itemset_dfs = baskets.Baskets(
        strained_spark.createDataFrame(rows, "o bigint, p bigint"), "o", "p"
    ).frequent_sets(3)
    expected = [
        (*items, 5) for size in (2, 3) for items in combinations((1, 2, 3), size)
    ]
    assert_same_rows([row for df in itemset_dfs for row in collect_rows(df)], expected)
    assert ("SortMergeJoin" in "".join(stored_plans)) == (limit == 0)
