"""Predict which past buyers will order again in the next quarter."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    log1p,
    some,
    sqrt,
    when,
)

from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.times import day_of
from tillhouse.plans.logins.activity import successes
from tillhouse.plans.models.classifier import StoredClassifier
from tillhouse.plans.sales import facts
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.shop import Shop

QUARTER_MONTHS = 3
RECENT_DAYS = (30, 90, 180)


def build_buyer_features(shop: Shop, cutoff: Column) -> DataFrame:
    """Build buyer features from activity before ``cutoff``, with an ``ordered_again`` label for the next quarter."""
    order_date = day_of("created_at")
    order_age = when(order_date < cutoff, datediff(cutoff, order_date))
    order_features = (
        facts.dated_orders(shop)
        .groupBy("customer_id")
        .agg(
            count(order_age).alias("past_orders"),
            some(
                (order_date >= cutoff)
                & (order_date < add_months(cutoff, QUARTER_MONTHS))
            ).alias("ordered_again"),
            F.min(order_age).alias("days_since_order"),
            F.max(order_age).alias("days_as_buyer"),
            *[
                count_if(order_age <= days).alias(f"orders_{days}d")
                for days in RECENT_DAYS
            ],
        )
        .filter(col("customer_id").isNotNull() & (col("past_orders") > 0))
    )
    login_age = datediff(cutoff, day_of("attempted_at"))
    login_features = (
        successes(shop["login_attempts"])
        .filter(login_age > 0)
        .groupBy("customer_id")
        .agg(
            F.min(login_age).alias("days_since_login"),
            count_if(login_age <= 30).alias("logins_30d"),
        )
    )
    return order_features.join(login_features, "customer_id", "left")


def _features() -> list[Column]:
    # Orders expected since the last one at the customer's historical rate. A high value suggests churn.
    expected_orders = (
        col("days_since_order") * col("past_orders") / col("days_as_buyer")
    )
    raw_features = [
        col("days_since_order"),
        least("days_since_order", "days_since_login"),
        col("past_orders"),
        expected_orders,
        coalesce_zero("logins_30d"),
        *[col(f"orders_{days}d") for days in RECENT_DAYS],
    ]
    return [sqrt("days_since_order"), *map(log1p, raw_features)]


def repeat_purchase_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: str = "2024-04-01",
) -> DataFrame:
    """Return each buyer's probability of ordering in the quarter starting at ``cutoff``, with the actual outcome.

    The model is trained on the previous quarter, using features as of its start and labels from its orders.
    """
    shop = Shop.at(spark, source)
    cutoff_date = lit(cutoff).cast("date")
    model = StoredClassifier(
        Warehouse(spark, target), "repeat_purchase_model", _features()
    )
    model.train(
        build_buyer_features(shop, add_months(cutoff_date, -QUARTER_MONTHS)),
        "ordered_again",
    )
    scored = model.score(build_buyer_features(shop, cutoff_date))
    return scored.select("customer_id", "past_orders", "ordered_again", "probability")
