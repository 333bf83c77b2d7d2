"""Orders, products and priced order lines shared by all reports and models.

Unlike in the marts, joins here never fan out. Each row of ``order_items`` is one order line. The other tables
are deduplicated by id, taking the maximum non-null value of each column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.money import coalesce_zero, percent_of
from tillhouse.operators.joins import lookup
from tillhouse.operators.versions import collapse_by_id
from tillhouse.sources.shop import Shop


def orders(shop: Shop) -> DataFrame:
    """Return one row per ``order_id`` with its ``customer_id`` and ``created_at``."""
    return collapse_by_id(
        shop["customer_orders"], "order_id", "customer_id", "created_at"
    )


def dated_orders(shop: Shop) -> DataFrame:
    return orders(shop).filter(col("created_at").isNotNull())


def products(shop: Shop) -> DataFrame:
    """Return one row per ``product_id``."""
    columns = ("name", "price", "category_id", "supplier_id")
    return collapse_by_id(shop["products"], "product_id", *columns).withColumnRenamed(
        "name", "product_name"
    )


def categories(shop: Shop) -> DataFrame:
    return collapse_by_id(
        shop["product_categories"], "category_id", "name"
    ).withColumnRenamed("name", "category")


def coupons(shop: Shop) -> DataFrame:
    return collapse_by_id(shop["coupons"], "coupon_id", "discount_percent")


def priced_lines(shop: Shop, known_products_only: bool = False) -> DataFrame:
    """Join order lines to products and add ``revenue``: amount times price, or 0 if either is null."""
    how = "inner" if known_products_only else "left"
    lines = lookup(shop["order_items"], products(shop), "product_id", how=how)
    return lines.withColumn("revenue", coalesce_zero(col("amount") * col("price")))


def with_discount(lines: DataFrame, shop: Shop) -> DataFrame:
    """Add the coupon ``discount`` amount to priced order lines, defaulting to 0 if it is unknown."""
    discount = coalesce_zero(percent_of(col("revenue"), col("discount_percent")))
    return lookup(lines, coupons(shop), "coupon_id").withColumn("discount", discount)


def order_revenue(shop: Shop) -> DataFrame:
    """Return total ``revenue`` for each ``order_id`` that has order lines."""
    return priced_lines(shop).groupBy("order_id").agg(F.sum("revenue").alias("revenue"))


def orders_with_revenue(shop: Shop) -> DataFrame:
    """Return all orders with their ``revenue``, defaulting to 0 for orders without lines."""
    return (
        orders(shop)
        .join(order_revenue(shop), "order_id", "left")
        .withColumn("revenue", coalesce_zero("revenue"))
    )


def product_sales(shop: Shop) -> DataFrame:
    """Return known products that have order lines, with their total ``units`` and ``revenue``."""
    units = (
        shop["order_items"]
        .groupBy("product_id")
        .agg(coalesce_zero(F.sum("amount")).alias("units"))
    )
    sold_products = products(shop).join(units, "product_id")
    return sold_products.withColumn(
        "revenue", coalesce_zero(col("units") * col("price"))
    )
