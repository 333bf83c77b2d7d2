"""Tests that compare the distributed operators with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations, product
from operator import ge, le

import pytest
from pyspark.sql.functions import col, desc, greatest, least

from tests.support.rows import assert_same_rows, collect_rows
from tests.support.shops import generate_edge_case_tables
from tillhouse import schemas
from tillhouse.operators import asof, pagerank
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.components import connected_components
from tillhouse.operators.ranking import running_totals
from tillhouse.operators.spelling import find_one_edit_pairs
from tillhouse.plans.customers.identity import find_near_duplicates


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(3)
    sizes = [1, 1, 14, 13, 12, 9, *(rng.randint(2, 6) for _ in range(25))]
    return [sorted(rng.sample(range(-3, 22), size)) for size in sizes] + [[99]]


@pytest.fixture(scope="module")
def baskets(spark, contents):
    """Build baskets with thresholds low enough for this small dataset to exercise the large-basket and tiling paths."""
    rows = [
        (basket, item) for basket, items in enumerate(contents) for item in items
    ] * 2 + [(None, 1), (77, None)]
    return Baskets(
        spark.createDataFrame(rows, "o bigint, p bigint"),
        "o",
        "p",
        giant_size=5,
        tile_size=4,
    )


def test_finds_frequent_itemsets_of_all_sizes(baskets, contents):
    counts = Counter(
        itemset
        for items in contents
        for size in range(2, 15)
        for itemset in combinations(items, size)
    )
    expected = [(*itemset, count) for itemset, count in counts.items() if count >= 3]
    assert max(map(len, expected)) > 4
    assert_same_rows(
        [
            row
            for level_df in baskets.frequent_sets(3)
            for row in collect_rows(level_df)
        ],
        expected,
    )
    assert baskets.count() == len(contents)


def test_neighbour_counts_deduplicate_pairs_across_baskets(baskets, contents):
    pairs = {pair for items in contents for pair in permutations(items, 2)}
    assert_same_rows(
        baskets.neighbour_counts(), Counter(item for item, _ in pairs).items()
    )


def test_neighbour_counts_avoid_pair_explosion_for_large_baskets(spark):
    df = spark.range(12 * 20_000).selectExpr(
        "id div 20000 AS o", "id div 20000 * 5000 + id % 20000 AS p"
    )
    starts = {
        item: [start for start in range(0, 60_000, 5000) if 0 <= item - start < 20_000]
        for item in range(75_000)
    }
    expected = [
        (item, basket_starts[-1] + 20_000 - basket_starts[0] - 1)
        for item, basket_starts in starts.items()
    ]
    assert_same_rows(Baskets(df, "o", "p").neighbour_counts(), expected)


@pytest.mark.parametrize("limit", [5, 100])
def test_basket_pagerank_matches_explicit_graph(baskets, contents, monkeypatch, limit):
    monkeypatch.setattr(pagerank, "WINDOW_ITEMS", limit)
    monkeypatch.setattr(pagerank, "BROADCAST_ITEMS", limit)
    edge_weights = Counter(
        pair for items in contents for pair in permutations(items, 2)
    )
    out_weights = Counter(src for src, _ in edge_weights.elements())
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(7):
        contributions = defaultdict(float)
        for (src, dst), weight in edge_weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            item: 0.15 / len(scores) + 0.85 * contributions[item] for item in scores
        }
    assert_same_rows(pagerank.basket_pagerank(baskets, 7, 0.85), scores.items())


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(0).sample(range(300), 300)
    star_edges = [(900, leaf) for leaf in range(500, 600)]
    cycle_edges = [(-1, -2), (-2, -3), (-3, -1)]
    edges = [*zip(path_nodes, path_nodes[1:]), *star_edges, *cycle_edges, (1000, 1000)]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in (*range(501, 600), 900)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(components_df, [*expected, (-1, -3), (-2, -3)])


def test_running_totals_accumulate_across_range_partitions(strained_spark):
    rng = random.Random(0)
    groups = {
        name: rng.choices(range(-5, 10), k=size)
        for name, size in {"hot": 300, None: 40, "one": 1}.items()
    }
    rows = [
        (name, -i, value)
        for name, values in groups.items()
        for i, value in enumerate(values)
    ]
    df = strained_spark.createDataFrame(
        rng.sample(rows, len(rows)), "name string, rank int, value int"
    )
    expected = [
        (running_total, sum(values))
        for values in groups.values()
        for running_total in accumulate(values)
    ]
    totals_df = running_totals(df, [desc("rank")], {"sum": col("value")}, ["name"])
    assert_same_rows(totals_df, [(*row, *sums) for row, sums in zip(rows, expected)])


@pytest.mark.parametrize("busy_rows", [30, 10_000])
@pytest.mark.parametrize(
    "search, nearest, is_eligible",
    [(asof.latest_at_or_before, max, le), (asof.earliest_at_or_after, min, ge)],
)
def test_asof_join_handles_regular_and_skewed_keys(
    strained_spark, monkeypatch, busy_rows, search, nearest, is_eligible
):
    monkeypatch.setattr(asof, "BUSY_ROWS", busy_rows)
    logins = [
        (key, ts) for _, key, _, ts, _ in generate_edge_case_tables()["login_attempts"]
    ]
    events, rows = logins[:50], logins[50:400]

    def find_match(key, ts):
        event_times = [
            event_ts
            for event_key, event_ts in events
            if None not in (key, ts, event_ts) and event_key == key
        ]
        return nearest(
            (event_ts for event_ts in event_times if is_eligible(event_ts, ts)),
            default=None,
        )

    left_df = strained_spark.createDataFrame(rows, "key bigint, time timestamp_ntz")
    events_df = strained_spark.createDataFrame(
        events, "key bigint, event timestamp_ntz"
    )
    assert_same_rows(
        search(left_df, "time", events_df, "event", "key"),
        [(*row, find_match(*row)) for row in rows],
    )


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def test_find_near_duplicates_handles_short_names_and_skew(spark):
    names = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("aé🏠", repeat=size)
    ] + ["aa"] * 12
    rows = [(key, "x", name, None, None, "01") for key, name in enumerate(names)] + [
        (99, "x", "aa", None, None, "02")
    ]
    distances = [
        (a, b, edit_distance(names[a], names[b]))
        for a, b in combinations(range(len(names)), 2)
    ]
    pairs_df = find_near_duplicates(
        spark.createDataFrame(rows, schemas.ddl(schemas.CUSTOMER)), accounts_per_salt=3
    )
    assert_same_rows(pairs_df, [pair for pair in distances if pair[2] <= 1])


def test_find_one_edit_pairs_detects_edits_anywhere_in_long_string(spark):
    text = "".join(random.Random(0).choices("abcé", k=100_000))
    positions = (0, 3125, 50_001, len(text) - 1)
    variants = [
        text[:pos] + char + text[pos + n_removed :]
        for pos in positions
        for char, n_removed in (("x", 0), ("y", 1))
    ]
    variants += [text + "z", text[:777] + text[778:]]
    rows = [(0, *row) for row in enumerate([text, *variants, f"q{text[1:-1]}q"])]
    df = spark.createDataFrame(rows, ["block", "no", "text"])
    pairs_df = find_one_edit_pairs(df, "block", "text").select(
        least("a.no", "b.no"), greatest("a.no", "b.no")
    )
    assert_same_rows(pairs_df, [(0, i + 1) for i in range(len(variants))])
