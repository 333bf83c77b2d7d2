"""Streaming marts. They hold the same rows as the batch marts, in tables named ``live_<mart>``.

Order lines are joined inside each micro-batch rather than by stream-static joins, because in a stateful query
Spark cannot split a skewed join key (the best-selling product) across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.operators.joins import semi_join_null_safe, union_all
from tillhouse.plans.marts import definitions
from tillhouse.session import materialize, setting
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.shop import Shop
from tillhouse.streaming.ledger import unseen
from tillhouse.streaming.live import NUM_BATCHES, LiveTable

LOGIN_SUMMARY_SCHEMA = {
    "day": "string",
    "waktu": "string",
    "successful_logins": "bigint",
    "unsuccessful_logins": "bigint",
}
SOLD_PRODUCT_SCHEMA = {
    "supplier_id": "bigint",
    "supplier_name": "string",
    "product_id": "bigint",
}


class LiveLoginSummary(LiveTable):
    """A streaming aggregation of logins, with at most one state row per day of the month and daypart."""

    output_mode = "complete"

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("live_login_attempts_summary").create(
            LOGIN_SUMMARY_SCHEMA
        )

    def follow(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        # Tasks partially aggregate before the shuffle, so one state partition is enough for any number of logins.
        with setting(stream_df.sparkSession, "spark.sql.shuffle.partitions", "1"):
            return super().follow(definitions.logins_per_daypart(stream_df), **trigger)

    def apply(self, batch_df: DataFrame, number: int) -> None:
        # Each batch is the full summary. Omit the idempotency key: Spark commits state only if the batch is consumed.
        self.table.replace(batch_df)


class LiveCategorySummary(LiveTable):
    """Adds the category totals from each batch of order lines to the stored totals."""

    def __init__(self, warehouse: Warehouse, shop: Shop):
        self._shop = shop
        columns = dict(definitions.category_units(shop).dtypes)
        self.table = warehouse.table("live_product_order_summary").create(columns)

    def apply(self, batch_df: DataFrame, number: int) -> None:
        batch_totals_df = definitions.category_units(
            self._shop.using(order_items=batch_df)
        )
        self.table.replace(
            definitions.sum_category_units(self.read().unionByName(batch_totals_df)),
            number,
        )


class LiveSupplierSummary(LiveTable):
    """Upserts supplier totals from each batch of order lines, and tracks which products have been counted.

    The order, product and supplier lookups are materialized once, at initialization.
    """

    def __init__(self, warehouse: Warehouse, shop: Shop):
        self._lookups = definitions.SupplierLookups(
            *map(materialize, definitions.SupplierLookups.of(shop))
        )
        columns = dict(definitions.supplier_revenue(shop).dtypes)
        self.table = warehouse.table(
            "live_dim_supplier", key=["supplier_id", "supplier_name"]
        ).create(columns)
        self._sold = warehouse.table("live_dim_supplier_products").create(
            SOLD_PRODUCT_SCHEMA
        )

    def apply(self, batch_df: DataFrame, number: int) -> None:
        key_cols = self.table.key
        orders_df = semi_join_null_safe(self._lookups.orders, batch_df, "order_id")
        revenue_df = materialize(
            self._lookups._replace(orders=orders_df).product_revenue(batch_df)
        )
        new_products_df = unseen(
            revenue_df.select(*SOLD_PRODUCT_SCHEMA),
            self._sold.read(),
            *SOLD_PRODUCT_SCHEMA
        )
        partial_dfs = [
            semi_join_null_safe(self.read(), revenue_df, *key_cols),
            new_products_df.select(*key_cols, lit(1).alias("total_products_sold")),
            revenue_df.select(*key_cols, col("money").alias("total_money_received")),
        ]
        agg_exprs = [
            F.sum(name).alias(name)
            for name in ("total_products_sold", "total_money_received")
        ]
        # Write the mart first, so a retry after a partial failure still treats the products as new.
        self.table.upsert(
            union_all(partial_dfs).groupBy(*key_cols).agg(*agg_exprs), number
        )
        self._sold.append(new_products_df, number).fold()


def stream_login_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Incrementally update the login mart from the stream of login attempts."""
    logins_df = Shop.at(spark, source)["login_attempts"]
    return (
        LiveLoginSummary(Warehouse(spark, target))
        .replay(logins_df, batches=batches)
        .read()
    )


def stream_category_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Incrementally update the category mart from the stream of order lines."""
    shop = Shop.at(spark, source)
    mart = LiveCategorySummary(Warehouse(spark, target), shop)
    return mart.replay(shop["order_items"], batches=batches).read()


def stream_supplier_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Incrementally update the supplier mart, including its exact distinct product count, from the order lines."""
    shop = Shop.at(spark, source)
    mart = LiveSupplierSummary(Warehouse(spark, target), shop)
    return cast_decimals_to_double(
        mart.replay(shop["order_items"], batches=batches).read()
    )
