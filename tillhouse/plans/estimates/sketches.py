"""Approximate distinct counts, quantiles and top products using fixed-size, mergeable sketches."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    trunc,
)

from tillhouse.functions.times import day_of, month_of
from tillhouse.operators.joins import lookup
from tillhouse.plans.logins.activity import successes
from tillhouse.plans.sales import facts
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.shop import Shop

# HyperLogLog with 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8 percent.
HLL_LOG_REGISTERS = 14
# A quantile's rank error is at most 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000
# With this many counters per task, a product's count error is less than 1/20,000 of the order line count.
TRACKED_PRODUCTS = 20_000
GRAINS = ("day", "week", "month", "year")


def approx_category_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct buyers per category id and month."""
    shop = Shop.at(spark, source)
    orders = shop["customer_orders"].select(
        col("id").alias("order_id"),
        "customer_id",
        month_of("created_at").alias("month"),
    )
    products = shop["products"].select(col("id").alias("product_id"), "category_id")
    lines = lookup(
        shop["order_items"], products.dropna().distinct(), "product_id", how="inner"
    )
    return (
        lookup(lines, orders.dropna().distinct(), "order_id", how="inner")
        .groupBy("category_id", "month")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("customer_id", HLL_LOG_REGISTERS)).alias(
                "buyers"
            )
        )
    )


def daily_customer_sketches(logins: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` per ``day`` of the customers who logged in successfully."""
    return (
        successes(logins)
        .groupBy(day_of("attempted_at").alias("day"))
        .agg(hll_sketch_agg("customer_id", HLL_LOG_REGISTERS).alias("sketch"))
    )


def active_customers_by_period(
    sketches: DataFrame, grains: tuple[str, ...] = GRAINS
) -> DataFrame:
    """Estimate distinct customers per period by merging daily sketches. Weeks start on Monday."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            (col("day") if grain == "day" else trunc("day", grain)).alias(
                "period_start"
            ),
        )
        for grain in grains
    ]
    return (
        sketches.select(inline(array(*periods)), "sketch")
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"))
    )


def approx_active_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``daily_customer_sketches`` and use them to estimate active customers per day, week, month and year."""
    sketches = daily_customer_sketches(Shop.at(spark, source)["login_attempts"])
    sketch_table = (
        Warehouse(spark, target).table("daily_customer_sketches").replace(sketches)
    )
    return active_customers_by_period(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month, excluding orders without lines."""
    shop = Shop.at(spark, source)
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        col("revenue").cast("double"), list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        facts.dated_orders(shop)
        .join(facts.order_revenue(shop), "order_id")
        .groupBy(month_of("created_at").alias("month"))
        .agg(
            count("*").alias("orders"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def frequent_products(
    lines: DataFrame, top_n: int, tracked: int = TRACKED_PRODUCTS
) -> DataFrame:
    """Estimate the ``top_n`` products by order line count in a single scan, using a Misra-Gries summary per task.

    When a summary overflows, it keeps the ``tracked`` products with the highest ``credit`` and subtracts the largest
    evicted credit from each. Counts are therefore underestimated by at most the line count divided by ``tracked``.
    """
    tracked = max(tracked, top_n)

    def summarise_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.DataFrame(
            {"credit": [], "count": []}, pd.Index([], "int64"), dtype="int64"
        )
        for batch in batches:
            counts = batch["product_id"].value_counts(sort=False)
            counters = (
                pd.concat([counters, pd.DataFrame({"credit": counts, "count": counts})])
                .groupby(level=0)
                .sum()
            )
            if len(counters) > 2 * tracked:
                counters = counters.sort_values(
                    "credit", ascending=False, kind="stable"
                )
                counters = counters.assign(
                    credit=counters["credit"] - counters["credit"].iloc[tracked]
                ).head(tracked)
        yield counters["count"].rename_axis("product_id").reset_index()

    summaries = (
        lines.select("product_id")
        .dropna()
        .mapInPandas(summarise_partition, "product_id bigint, count bigint")
    )
    merged = summaries.groupBy("product_id").agg(F.sum("count").alias("count"))
    top_products = merged.orderBy(desc("count"), "product_id").limit(top_n)
    sorted_products = sort_array(
        collect_list(struct(-col("count"), "product_id", "count"))
    )
    return (
        top_products.agg(sorted_products.alias("top"))
        .select(posexplode("top"))
        .select(
            "col.product_id",
            (col("pos") + 1).alias("place"),
            col("col.count").alias("lines"),
        )
    )


def approx_frequent_products(
    spark: SparkSession, source: str, top_n: int = 100
) -> DataFrame:
    """Estimate the ``top_n`` products by order line count, with bounded memory and bounded count error."""
    return frequent_products(Shop.at(spark, source)["order_items"], top_n)
