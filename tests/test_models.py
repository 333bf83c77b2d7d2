"""Tests that the models outperform simple baselines on held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support.rows import assert_same_rows, at, collect_rows, sql_rows
from tests.support.shops import generate_edge_case_tables, write_shop
from tillhouse.jobs import get_reference_sql
from tillhouse.plans.customers.value import customer_rfm
from tillhouse.plans.models.anomalies import login_anomalies
from tillhouse.plans.models.cancellation import order_cancellation_model
from tillhouse.plans.models.demand import (
    category_demand_forecast,
    discount_response,
    forecast_series,
    estimate_seasonality,
)
from tillhouse.plans.models.recommendations import recommend_products
from tillhouse.plans.models.repeat_purchase import repeat_purchase_model
from tillhouse.plans.models.segments import assign_segments, customer_segments

ORDERS_SQL = """(
    SELECT id, max(customer_id) AS customer_id, max(created_at) AS created_at,
           max(created_at) < TIMESTAMP '2024-04-01' AS is_past,
           coalesce(bool_or(upper(trim(status)) = 'CANCELLED'), false) AS cancelled
    FROM customer_orders WHERE id IS NOT NULL GROUP BY id HAVING max(created_at) IS NOT NULL
)"""
CATEGORISED_LINES_SQL = """(
    SELECT i.*, p.category_id FROM order_items i
    JOIN (SELECT id, max(category_id) AS category_id FROM products GROUP BY id) p ON p.id = i.product_id
    WHERE i.amount > 0 AND p.category_id IS NOT NULL
)"""


@pytest.fixture
def odd_shop(tmp_path):
    return write_shop(tmp_path / "odd", **generate_edge_case_tables())


def area_under_curve(labels, scores) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def get_recommendations_and_purchases(spark, shop):
    """Validate the recommendations and return each customer's recommended products, past and future purchases."""
    query = f"""
        SELECT DISTINCT o.is_past, o.customer_id, i.product_id FROM {ORDERS_SQL} o JOIN order_items i ON i.order_id = o.id
        WHERE o.customer_id IS NOT NULL AND i.product_id IS NOT NULL
    """
    past = defaultdict(set)
    future = defaultdict(set)
    recommendations = defaultdict(list)
    for is_past, customer, product in sql_rows(query, shop):
        (past if is_past else future)[customer].add(product)
    for customer, *entry in sorted(collect_rows(recommend_products(spark, shop))):
        recommendations[customer].append(entry)
    assert recommendations.keys() == past.keys()
    known_products = set().union(*past.values())
    for customer, entries in recommendations.items():
        ranks, products, scores = zip(*entries)
        candidates = known_products - past[customer]
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(set(products) & candidates) == len(products)
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )
    return (
        {
            customer: {entry[1] for entry in entries}
            for customer, entries in recommendations.items()
        },
        past,
        future,
    )


def test_recommendations_outperform_popularity_baseline(spark, sample_shop):
    recommended, past, future = get_recommendations_and_purchases(spark, sample_shop)
    buyer_counts = Counter(
        product for products in past.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [product for product in ranking if product not in past[customer]][:10]
        for customer in past
    }

    def count_hits(recommendations):
        return sum(
            len(future[customer].intersection(recommendations[customer]))
            for customer in past
        )

    assert count_hits(recommended) > 1.3 * count_hits(baseline)


def test_recommendations_handle_no_purchase_overlap_and_few_candidates(spark, tmp_path):
    day = at("2024-01-01")
    orders = [(key, key, "PAID", day, day) for key in (1, 2, 3)]
    baskets = {1: range(28), 2: [0, 1, 28], 3: [29, None]}
    lines = [
        (None, order, product, None, None, day)
        for order, products in baskets.items()
        for product in products
    ]
    shop = write_shop(tmp_path, customer_orders=orders, order_items=lines)
    recommended, _, _ = get_recommendations_and_purchases(spark, shop)
    assert recommended[1] == {28, 29} and {0, 1} < recommended[3]


def test_segments_are_compact_and_reproducible_from_saved_centroids(
    spark, sample_shop, warehouse
):
    segments_df = customer_segments(spark, sample_shop, warehouse.location)
    rows = collect_rows(segments_df)
    assert_same_rows(
        [row[:4] for row in rows],
        [row[:4] for row in sql_rows(get_reference_sql(customer_rfm), sample_shop)],
    )
    features, segments = np.log1p(
        np.array([row[1:4] for row in rows]).clip(0)
    ), np.array([row[4] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = np.stack(
        [
            ((features - features[segments == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.98
    assert distances[segments, np.arange(len(rows))].sum() <= 0.35 * (features**2).sum()
    assert_same_rows(
        assign_segments(
            segments_df.drop("segment"), warehouse.table("segment_centres").read()
        ),
        rows,
    )


def test_repeat_purchase_model_outperforms_recency_baseline(spark, sample_shop):
    query = f"""
        SELECT customer_id, count(*) FILTER (is_past) AS past_orders,
               bool_or(NOT is_past AND created_at < TIMESTAMP '2024-07-01'), max(created_at) FILTER (is_past)
        FROM {ORDERS_SQL} WHERE customer_id IS NOT NULL GROUP BY ALL HAVING past_orders > 0 ORDER BY customer_id
    """
    *expected, last_order_times = zip(*sql_rows(query, sample_shop))
    *actual, probabilities = zip(
        *sorted(collect_rows(repeat_purchase_model(spark, sample_shop)))
    )
    assert actual == expected
    assert area_under_curve(expected[-1], probabilities) > area_under_curve(
        expected[-1], last_order_times
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(expected[-1]), abs=0.05)


def test_cancellation_model_outperforms_order_size_baseline(spark, sample_shop):
    query = f"""
        SELECT id, cancelled, (SELECT count(*) FROM order_items WHERE order_id = o.id)
        FROM {ORDERS_SQL} o WHERE NOT is_past ORDER BY id
    """
    *expected, order_sizes = zip(*sql_rows(query, sample_shop))
    *actual, probabilities = zip(
        *sorted(collect_rows(order_cancellation_model(spark, sample_shop)))
    )
    assert actual == expected
    assert (
        area_under_curve(expected[-1], probabilities)
        > area_under_curve(expected[-1], order_sizes) + 0.05
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(expected[-1]), abs=0.02)


@pytest.mark.parametrize("model", [order_cancellation_model, repeat_purchase_model])
def test_post_cutoff_data_does_not_leak_into_model(spark, tmp_path, model):
    tables = generate_edge_case_tables()
    cutoff = at("2024-04-01")
    tables["customer_orders"] = [
        (order_id, *row[1:]) for order_id, row in enumerate(tables["customer_orders"])
    ]
    original = model(spark, write_shop(tmp_path / "1", **tables))
    pre_cutoff = [
        row for row in tables["customer_orders"] if not row[3] or row[3] < cutoff
    ]
    post_cutoff = [
        (*row[:2], "CANCELLED", *row[3:])
        for row in tables["customer_orders"]
        if row not in pre_cutoff
    ]
    tables["customer_orders"] = pre_cutoff + post_cutoff * (
        model is order_cancellation_model
    )
    tables["login_attempts"] = [
        row for row in tables["login_attempts"] if row[3] and row[3] < cutoff
    ]
    perturbed = model(spark, write_shop(tmp_path / "2", **tables))
    original, perturbed = (
        {row[0]: row[-1] for row in collect_rows(scored_df)}
        for scored_df in (original, perturbed)
    )
    assert original and perturbed == pytest.approx(original, abs=1e-3)


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_shop):
    query = f"""
        SELECT i.category_id, o.created_at::DATE, sum(i.amount)
        FROM {CATEGORISED_LINES_SQL} i JOIN {ORDERS_SQL} o ON o.id = i.order_id GROUP BY ALL
    """
    demand = Counter({row[:2]: row[2] for row in sql_rows(query, sample_shop)})
    start = date(2024, 6, 3)
    forecast = collect_rows(category_demand_forecast(spark, sample_shop))
    grid = {
        (category, start + timedelta(offset))
        for category, day in demand
        if day < start
        for offset in range(28)
    }
    assert_same_rows(
        [row[:3] for row in forecast], [(*key, demand[key]) for key in grid]
    )
    baseline_error = sum(
        abs(demand[key, day] - demand[key, start + timedelta(day.weekday() - 7)])
        for key, day in grid
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in forecast)
        < 0.85 * baseline_error
    )


def test_forecast_captures_trend_and_weekly_seasonality_despite_outlier():
    start = date(2024, 6, 3)
    units = {
        start + timedelta(day): (1000 + day) * (2 if day % 7 == 5 else 1)
        for day in range(-364, 7)
    }
    history = {day: count for day, count in units.items() if day < start} | {
        date(2024, 5, 1): 10**7
    }
    forecast = forecast_series(history, estimate_seasonality(history, start), start, 7)
    assert forecast == pytest.approx(list(units.values())[-7:], rel=0.1)


def test_stable_category_forecast_is_unaffected_by_spike_in_other_category(
    spark, tmp_path
):
    days = [at("2023-06-01") + timedelta(day) for day in range(396)]
    orders = [(order_id, 1, "PAID", day, day) for order_id, day in enumerate(days)]
    lines = [(None, order_id, 1, 10, None, day) for order_id, day in enumerate(days)]
    lines += [(None, order_id, 2, 5000, None, days[0]) for order_id in range(60)] + [
        (None, 367, 3, 4, None, days[0])
    ]
    products = [(key, None, None, key, None) for key in (1, 2, 3)]
    shop = write_shop(
        tmp_path, customer_orders=orders, order_items=lines, products=products
    )
    forecast = collect_rows(category_demand_forecast(spark, shop))
    assert [
        units for category, *_, units in forecast if category == 1
    ] == pytest.approx([10] * 28, abs=0.5)
    assert len(forecast) == 3 * 28 and all(0 <= units < 100 for *_, units in forecast)


def test_discount_response_matches_least_squares_fit(spark, odd_shop):
    query = f"""
        SELECT category_id, list(x), list(amount) FROM (
            SELECT *, if(coupon_id IS NULL, 0, (SELECT max(discount_percent) FROM coupons WHERE id = i.coupon_id)) AS x
            FROM {CATEGORISED_LINES_SQL} i
        ) WHERE x IS NOT NULL GROUP BY ALL
    """
    expected = [
        (category, len(x), *np.polyfit(x, y, 1)[::-1], np.corrcoef(x, y)[0, 1] ** 2)
        for category, x, y in sql_rows(query, odd_shop)
    ]
    assert_same_rows(discount_response(spark, odd_shop), expected)


def test_discount_response_handles_zero_variance(spark, tmp_path):
    lines = [
        (None, None, *row, at("2024-01-01"))
        for row in [(1, 2, 9), (1, 5, 9), (2, 3, None), (2, 3, 9)]
    ]
    products = [(key, None, None, key, None) for key in (1, 2)]
    shop = write_shop(tmp_path, order_items=lines, products=products, coupons=[(9, 10)])
    assert_same_rows(
        discount_response(spark, shop),
        [(1, 2, None, None, None), (2, 2, 3.0, 0.0, None)],
    )


def test_login_anomalies_use_per_customer_baseline(spark, tmp_path):
    def build_logins(customer, day, hour, count, succeeded=True):
        start = at("2024-01-01") + timedelta(days=day, hours=hour)
        return [
            (n, customer, succeeded, start + timedelta(seconds=n), start)
            for n in range(count)
        ]

    # Synthetic account profiles: office hours, overnight, high volume (shared account) and repeated login failures.
    profiles = {1: (9, 2), 2: (2, 8), 3: (9, 40), 4: (9, 8, False)}
    logins = [
        row
        for customer, args in profiles.items()
        for day in range(60)
        for row in build_logins(customer, day, *args)
    ]
    logins += (
        build_logins(1, 60, *profiles[2])
        + build_logins(1, 61, *profiles[3])
        + build_logins(1, 62, *profiles[4])
    )
    flagged_df = (
        login_anomalies(spark, write_shop(tmp_path, login_attempts=logins))
        .where("is_anomaly")
        .orderBy("day")
    )
    score_cols = ("hours_score", "volume_score", "failure_score")
    reasons = [
        (row.customer_id, max(score_cols, key=row.__getitem__))
        for row in flagged_df.collect()
    ]
    assert reasons == [(1, name) for name in score_cols]


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize(
    "model",
    [
        customer_segments,
        category_demand_forecast,
        login_anomalies,
        repeat_purchase_model,
        recommend_products,
    ],
)
def test_models_return_finite_values_for_edge_case_or_empty_input(
    spark, odd_shop, tmp_path, model, is_empty
):
    rows = collect_rows(model(spark, write_shop(tmp_path) if is_empty else odd_shop))
    assert bool(rows) != is_empty
    assert all(
        isinstance(value, date) or np.isfinite(value) for row in rows for value in row
    )
