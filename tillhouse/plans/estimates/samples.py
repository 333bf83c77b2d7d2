"""Deterministic samples of complete orders, for exploration and test warehouses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.joins import lookup
from tillhouse.operators.versions import copies, distinct_ids
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.shop import Shop


def is_sampled(key: str, fraction: float, seed: int) -> Column:
    """Return a sampling predicate that hashes only the key and seed, so it is consistent across tables and runs."""
    normalized_hash = (
        shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), key), 11) / 2**53
    )
    return col(key).isNotNull() & (normalized_hash < fraction)


def sample_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    fraction: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Write a sample of orders with all their rows and lines, and return both counts per sampled order."""
    shop = Shop.at(spark, source)
    warehouse = Warehouse(spark, target)
    orders = shop["customer_orders"].filter(is_sampled("id", fraction, seed))
    sampled_lines = shop["order_items"].filter(is_sampled("order_id", fraction, seed))
    lines = lookup(
        sampled_lines, distinct_ids(orders, "order_id"), "order_id", how="left_semi"
    )
    orders, lines = warehouse.replace_together(
        {"sample_orders": orders, "sample_order_items": lines}
    )
    return (
        copies(orders, "order_id", "order_rows")
        .join(lines.groupBy("order_id").count(), "order_id", "left")
        .select("order_id", "order_rows", coalesce_zero("count").alias("lines"))
    )
