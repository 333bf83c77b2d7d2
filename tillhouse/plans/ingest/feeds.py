"""Feed definitions for the eight base tables: their landing files and declared schemas."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse import schemas
from tillhouse.functions import file_names
from tillhouse.sources.delivery import Delivery, Layout
from tillhouse.sources.formats import read_delivery, read_records


@dataclass(frozen=True)
class Feed:
    """A table's landing files, selected by the file name predicate ``takes`` and read by ``reader`` with ``layout``."""

    table: str
    takes: Callable[[Column], Column]
    reader: str
    layout: Layout = Layout()

    @classmethod
    def of_pattern(cls, table: str, pattern: str, layout: Layout = Layout()) -> "Feed":
        """Create a feed for files matching the glob ``pattern``, inferring the format from its extension."""
        reader = file_names.get_reader_format(pattern)
        return cls(
            table, lambda name: file_names.matches_glob(name, pattern), reader, layout
        )

    def select(self, files: DataFrame) -> DataFrame:
        return files.filter(self.takes(col("file_name")))

    def records(self, files: DataFrame) -> DataFrame:
        return read_records(self.select(files), self.reader)

    def read(self, files: DataFrame) -> Delivery:
        return read_delivery(self.select(files), self.reader, self.layout)


COUPONS = Feed.of_pattern("discount_data", "coupons*.json", Layout(schemas.COUPON))
CUSTOMERS = Feed.of_pattern("customers", "customer_*.csv", Layout(schemas.CUSTOMER))
LOGINS = Feed.of_pattern(
    "login_attempts_history",
    "login_attempts_*.json",
    Layout(
        schemas.LOGIN,
        aliases={"login_successful": "login_success"},
        epoch_millis=("attempted_at",),
    ),
)
ORDER_LINES = Feed.of_pattern(
    "order_item", "order_item_*.avro", Layout(schemas.ORDER_LINE)
)
ORDERS = Feed.of_pattern("orders", "order_*.parquet", Layout(schemas.ORDER))
PRODUCTS = Feed("product", file_names.feeds_products, "excel", Layout(schemas.PRODUCT))
CATEGORIES = Feed(
    "product_categories", file_names.feeds_categories, "excel", Layout(schemas.CATEGORY)
)
SUPPLIERS = Feed(
    "supplier", file_names.feeds_suppliers, "excel", Layout(schemas.SUPPLIER)
)

CATALOG = (PRODUCTS, CATEGORIES, SUPPLIERS)
ALL = (COUPONS, CUSTOMERS, LOGINS, ORDER_LINES, ORDERS, *CATALOG)
