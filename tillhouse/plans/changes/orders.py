"""Upsert a delivery of new and corrected orders into the orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from tillhouse import schemas
from tillhouse.operators.versions import latest
from tillhouse.plans.changes.batches import quarantine_null_ids
from tillhouse.plans.ingest import feeds
from tillhouse.plans.ingest.loads import write_issues
from tillhouse.schemas import ORDER_DETAILS
from tillhouse.session import materialize
from tillhouse.sinks.warehouse import Table, Warehouse
from tillhouse.sources.landing import open_landing
from tillhouse.sources.shop import Shop


def get_order_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the orders to insert or update. Incoming nulls do not overwrite existing values."""
    before = existing.select("id", struct(*ORDER_DETAILS).alias("before"))
    after = struct(
        *[coalesce(name, col("before")[name]).alias(name) for name in ORDER_DETAILS]
    )
    action = when(col("before").isNull(), "inserted").otherwise("updated")
    return (
        incoming.join(before, "id", "left")
        .withColumn("after", after)
        .filter(~col("after").eqNullSafe(col("before")))
        .select("id", "after.*", action.alias("action"))
    )


def merge_delivery(table: Table, files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge the order files into ``table``, writing only new or changed rows, and return those rows.

    Duplicate records for an order are resolved in favour of the most recently arrived file.
    """
    with feeds.ORDERS.read(files).read_once() as delivery:
        write_issues(table.name, delivery.issues(), warehouse)
        incoming = delivery.declared_rows("file_name", "arrived_at")
        quarantine_null_ids(incoming, warehouse, table.name)
        latest_orders = latest(incoming, "id", "arrived_at", *ORDER_DETAILS)
        changes = materialize(get_order_upserts(table.read(), latest_orders))
    table.upsert(changes.drop("action"))
    return changes


def merge_order_delivery(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge ``order_*.parquet`` into ``orders_merged``, and return it with what happened to each order.

    If the table does not exist yet, it starts from each order's latest load.
    """
    orders = Shop.at(spark, source)["customer_orders"]
    warehouse = Warehouse(spark, target)
    table = warehouse.table("orders_merged", key=["id"])
    table.store(
        lambda: latest(orders, "id", "loaded_at", *ORDER_DETAILS).select(*schemas.ORDER)
    )
    actions = merge_delivery(table, open_landing(spark, source), warehouse).select(
        "id", "action"
    )
    return table.read().join(actions, "id", "left").fillna({"action": "kept"})
