import random
import re
from collections import Counter
from itertools import permutations

import pytest

from tests.support.rows import assert_same_rows
from tillhouse.operators import pagerank
from tillhouse.operators.baskets import Baskets


@pytest.mark.parametrize("largest_in_a_block", [1, 3, 100])
def test_scores_propagate_across_blocks_without_shuffling_baskets(
    spark, monkeypatch, stored_plans, largest_in_a_block
):
    monkeypatch.setattr(pagerank, "MEMBERS_PER_TASK", 7)
    monkeypatch.setattr(pagerank, "BROADCAST_ITEMS", 0)
    monkeypatch.setattr(pagerank, "WINDOW_ITEMS", largest_in_a_block)
    rng = random.Random(0)
    basket_items = [rng.sample(range(14), size) for size in (1, 2, 2, 3, 3, 5, 6, 9)]
    edge_weights = Counter(
        pair for items in basket_items for pair in permutations(items, 2)
    )
    out_weights = Counter(src for src, _ in edge_weights.elements())
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(2):
        contributions = Counter()
        for (src, dst), weight in edge_weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            item: 0.15 / len(scores) + 0.85 * contributions[item] for item in scores
        }
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    baskets = Baskets(spark.createDataFrame(rows, "o bigint, p bigint"), "o", "p")
    assert_same_rows(pagerank.basket_pagerank(baskets, 2, 0.85), scores.items())
    if largest_in_a_block > 1:
        assert not re.search(
            r"Exchange.*\n(.*Project.*\n)?.*InMemoryTableScan", stored_plans[-1]
        )
    assert ("Join" in stored_plans[-1]) == (largest_in_a_block < 9)
