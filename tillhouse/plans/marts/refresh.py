"""Full and incremental refreshes of materialized marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, equal_null

from tillhouse.functions.money import cast_decimals_to_double, coalesce_zero, total
from tillhouse.functions.times import month_of
from tillhouse.operators.joins import semi_join_null_safe, lookup_null_safe
from tillhouse.plans.changes.batches import (
    LoadPeriod,
    get_consumed_counts,
    count_loads,
    load_periods,
)
from tillhouse.plans.marts.build import store_mart
from tillhouse.plans.marts.definitions import lines_with_orders
from tillhouse.session import materialize
from tillhouse.sinks.warehouse import Table, Warehouse
from tillhouse.sources.shop import Shop

FACT_TABLES = ("customer_orders", "order_items")


def refresh_stale_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built_at: str = "2024-06-01",
) -> DataFrame:
    """Refresh ``dim_supplier`` and return the suppliers that are new or whose metrics changed.

    If the mart does not exist yet, the baseline for the comparison is built as of ``built_at``.
    """
    shop = Shop.at(spark, source)
    warehouse = Warehouse(spark, target)
    join_keys = ["supplier_id", "supplier_name"]
    old = store_mart("dim_supplier", shop.loaded_before(built_at), warehouse)
    new = store_mart("dim_supplier", shop, warehouse, refresh=True)
    joined = lookup_null_safe(
        new.toDF(*join_keys, "new_products", "new_money"),
        old.toDF(*join_keys, "old_products", "old_money"),
        *join_keys
    )
    is_unchanged = equal_null("old_products", "new_products") & equal_null(
        "old_money", "new_money"
    )
    return cast_decimals_to_double(
        joined.filter(~is_unchanged).select(
            *join_keys, "old_products", "new_products", "old_money", "new_money"
        )
    )


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month", month_of("created_at"))


def append_new_loads(mart: Table, shop: Shop, period: LoadPeriod) -> None:
    """Append the rows missing from the order line mart whose order or line was loaded in ``period``."""

    def build_mart_rows(orders: DataFrame, lines: DataFrame) -> DataFrame:
        return _with_month(
            lines_with_orders(shop.using(customer_orders=orders, order_items=lines))
        )

    orders = shop["customer_orders"]
    lines = shop["order_items"]
    # Materialize the increments so Spark knows their size and can broadcast small ones, only scanning the large tables.
    new_orders = materialize(period.of(orders))
    new_lines = materialize(period.of(lines))
    if period.is_partly_seen:
        # Part of this period is already in the mart, so diff the affected orders against it to avoid duplicates.
        affected_ids = materialize(
            new_lines.select("order_id").union(new_orders.select("id")).distinct()
        )
        expected_rows = build_mart_rows(
            semi_join_null_safe(orders, affected_ids.toDF("id"), "id"),
            semi_join_null_safe(lines, affected_ids, "order_id"),
        )
        new_rows = expected_rows.exceptAll(
            semi_join_null_safe(mart.read(), affected_ids, "order_id")
        )
    else:
        new_rows = build_mart_rows(orders, new_lines).union(
            build_mart_rows(new_orders, lines.filter(~period.holds()))
        )
    mart.append(new_rows, get_consumed_counts(mart) | period.tally)


def order_dimension_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built_at: str = "2024-06-01",
) -> DataFrame:
    """Append unprocessed loads to the month-partitioned order line mart, and report each month's growth.

    Only partitions with new rows get new files. The mart's bookmark tracks processed loads, so reruns are idempotent.
    If no compatible mart exists yet, it is first built as of ``built_at``.
    """
    shop = Shop.at(spark, source)
    mart = Warehouse(spark, target).table("order_dimension", partition_by=["month"])
    version = mart.current()
    if (
        version is None
        or version.partition_by != mart.partition_by
        or not isinstance(version.mark, dict)
    ):
        snapshot = shop.loaded_before(built_at)
        mart.replace(
            _with_month(lines_with_orders(snapshot)),
            count_loads([snapshot[name] for name in FACT_TABLES]),
        )
    before = mart.read().groupBy("month").agg(count("*").alias("rows_before"))
    for period in load_periods(
        [shop[name] for name in FACT_TABLES], 1, get_consumed_counts(mart)
    ):
        append_new_loads(mart, shop, period)
    after = (
        mart.read()
        .groupBy("month")
        .agg(count("*").alias("rows_after"), total("amount").alias("units_after"))
    )
    return lookup_null_safe(after, before, "month").select(
        "month",
        coalesce_zero("rows_before").alias("rows_before"),
        "rows_after",
        "units_after",
        (coalesce_zero("rows_before") != col("rows_after")).alias("touched"),
    )
