"""The shop's tables as source DataFrames for marts, audits and reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import schemas, storage
from tillhouse.functions.times import timestamp_literal
from tillhouse.sinks.warehouse import Warehouse

TABLES = {
    "customers": schemas.CUSTOMER | schemas.LOAD_METADATA,
    "customer_orders": schemas.ORDER | schemas.LOAD_METADATA,
    "order_items": schemas.ORDER_LINE | schemas.LOAD_METADATA,
    "login_attempts": schemas.LOGIN | schemas.LOAD_METADATA,
    "products": schemas.PRODUCT,
    "product_categories": schemas.CATEGORY,
    "suppliers": schemas.SUPPLIER,
    "coupons": schemas.COUPON,
    "order_payments": schemas.PAYMENT,
    "dataset_manifest": schemas.MANIFEST,
}
# Tables that the load jobs write to the warehouse under a different name.
STORED_NAMES = {
    "customer_orders": "orders",
    "order_items": "order_item",
    "login_attempts": "login_attempts_history",
    "products": "product",
    "suppliers": "supplier",
    "coupons": "discount_data",
}


def get_warehouse_table_name(table: str) -> str:
    """Return the warehouse name of a shop table."""
    return STORED_NAMES.get(table, table)


class Shop:
    """Lazy access to the tables in ``TABLES`` by name: ``shop["order_items"]``.

    Key constraints are declared but not enforced. Any value can be null, rows and ids can be duplicated,
    and any foreign key can be orphaned.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Shop":
        """Create a shop backed by a warehouse, or by a folder with a ``<name>.parquet`` file or dataset per table."""

        def open_table(name: str) -> DataFrame:
            path = f"{folder}/{name}.parquet"
            if storage.exists(spark, path):
                return spark.read.schema(schemas.ddl(TABLES[name])).parquet(path)
            return (
                Warehouse(spark, folder)
                .table(get_warehouse_table_name(name))
                .read()
                .select(*TABLES[name])
            )

        return cls(open_table)

    def using(self, **overrides: DataFrame) -> "Shop":
        """Return a shop with the given tables overridden, for example by a streaming micro-batch."""
        return Shop(lambda name: overrides[name] if name in overrides else self[name])

    def loaded_before(self, cutoff: str) -> "Shop":
        """Return a view of the rows loaded before ``cutoff``. Tables without ``loaded_at`` are not filtered."""

        def open_table(name: str) -> DataFrame:
            df = self[name]
            return (
                df.filter(col("loaded_at") < timestamp_literal(cutoff))
                if "loaded_at" in df.columns
                else df
            )

        return Shop(open_table)
