"""Predict the probability that a new order is cancelled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    trim,
    upper,
)

from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.times import DAYPARTS, daypart, timestamp_literal
from tillhouse.operators.joins import lookup
from tillhouse.operators.versions import collapse_by_id
from tillhouse.plans.models.classifier import StoredClassifier
from tillhouse.session import materialize
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.shop import Shop

# Smoothing weight: at this many orders, a customer's cancellation rate is weighted equally with the global rate.
PRIOR_ORDERS = 10


def build_order_features(shop: Shop, cutoff: str) -> DataFrame:
    """Return dated orders with their label, line aggregates and customer's cancellation rate before ``cutoff``."""
    is_cancelled = (upper(trim("status")) == "CANCELLED").eqNullSafe(True)
    labelled_orders = shop["customer_orders"].withColumn("cancelled", is_cancelled)
    line_stats = (
        shop["order_items"]
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            F.sum(greatest("amount", lit(0))).alias("units"),
            avg(col("coupon_id").isNotNull().cast("int")).alias("coupon_share"),
        )
    )
    orders = materialize(
        collapse_by_id(
            labelled_orders, "order_id", "customer_id", "created_at", "cancelled"
        )
        .filter(col("created_at").isNotNull())
        .join(line_stats, "order_id", "left")
        .withColumn("is_past", col("created_at") < timestamp_literal(cutoff))
    )
    training_orders = orders.filter("is_past")
    label = col("cancelled").cast("int")
    global_rate = training_orders.agg(
        (coalesce_zero(F.sum(label)) + 1) / (count("*") + 2)
    ).first()[0]
    customer_stats = training_orders.groupBy("customer_id").agg(
        count("*").alias("placed"), F.sum(label).alias("dropped")
    )
    # Exclude each training order from its own customer's rate (leave-one-out) to prevent target leakage.
    is_training = col("is_past").cast("int")
    cancelled_count = coalesce_zero(col("dropped") - is_training * label)
    order_count = coalesce_zero(col("placed") - is_training)
    smoothed_rate = (cancelled_count + PRIOR_ORDERS * global_rate) / (
        order_count + PRIOR_ORDERS
    )
    return lookup(orders, customer_stats, "customer_id").withColumn(
        "customer_rate", smoothed_rate
    )


def _features() -> list[Column]:
    return [
        log(col("customer_rate") / (1 - col("customer_rate"))),
        log1p(coalesce_zero("lines")),
        log1p(coalesce_zero("units")),
        coalesce_zero("coupon_share"),
        *[daypart("created_at") == daypart_name for daypart_name in DAYPARTS[:-1]],
    ]


def order_cancellation_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: str = "2024-04-01",
) -> DataFrame:
    """Train on orders before ``cutoff`` and predict the cancellation probability of orders at or after it."""
    orders = build_order_features(Shop.at(spark, source), cutoff)
    model = StoredClassifier(
        Warehouse(spark, target), "order_cancellation_model", _features()
    )
    model.train(orders.filter("is_past"), "cancelled")
    return model.score(orders.filter(~col("is_past"))).select(
        "order_id", "cancelled", "probability"
    )
