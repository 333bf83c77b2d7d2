"""Definitions of the five data marts.

Source rows are not deduplicated: a duplicate order, product or coupon fans out the order lines that it
joins to. Where only totals are needed, duplicates are counted first and applied as a multiplier, which
avoids the join fan-out.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillhouse.functions.money import percent_of, whole_percent_of
from tillhouse.functions.times import day_of_month, daypart
from tillhouse.operators.joins import lookup
from tillhouse.operators.versions import copies
from tillhouse.sources.shop import Shop


def discounted_lines(shop: Shop, exact: bool = False) -> DataFrame:
    """Return order lines with their coupon's ``discount_percent`` and the resulting ``discount_units``.

    The discount is a percentage of the units, not of the price, truncated to whole units unless ``exact``.
    It is 0 for lines without a coupon and null for lines with an unknown coupon.
    """
    coupons = shop["coupons"].select(col("id").alias("coupon_id"), "discount_percent")
    coupon_discount = (percent_of if exact else whole_percent_of)(
        col("amount"), col("discount_percent")
    )
    discount = when(col("coupon_id").isNull(), 0).otherwise(coupon_discount)
    return lookup(shop["order_items"], coupons, "coupon_id").withColumn(
        "discount_units", discount
    )


def category_units(shop: Shop, exact: bool = False) -> DataFrame:
    """Sum ordered and discounted units per category name."""
    product_totals = (
        discounted_lines(shop, exact)
        .groupBy("product_id")
        .agg(
            F.sum("amount").alias("ordered"), F.sum("discount_units").alias("discount")
        )
    )
    products = (
        shop["products"].groupBy(col("id").alias("product_id"), "category_id").count()
    )
    categories = shop["product_categories"].select(
        col("id").alias("category_id"), "name"
    )
    joined = lookup(products, categories, "category_id", how="inner").join(
        product_totals, "product_id"
    )
    return sum_category_units(
        joined.select(
            col("name").alias("category"),
            (col("ordered") * col("count")).alias("total_ordered"),
            (col("discount") * col("count")).alias("total_discount"),
        )
    )


def sum_category_units(partial_totals: DataFrame) -> DataFrame:
    """Sum partial totals per category. ``total_amount`` is the units plus, not minus, the discount."""
    return (
        partial_totals.groupBy("category")
        .agg(
            F.sum("total_ordered").alias("total_ordered"),
            F.sum("total_discount").alias("total_discount"),
        )
        .withColumn("total_amount", col("total_ordered") + col("total_discount"))
    )


def lines_with_orders(shop: Shop) -> DataFrame:
    """Join order lines to their orders, adding the customer, status and creation time."""
    orders = shop["customer_orders"].select(
        col("id").alias("order_id"), "customer_id", "status", "created_at"
    )
    lines = shop["order_items"].select(
        "order_id",
        col("id").alias("order_item_id"),
        "product_id",
        "amount",
        "coupon_id",
    )
    return orders.join(lines, "order_id")


class SupplierLookups(NamedTuple):
    """Order, price and supplier lookup tables for the supplier mart, each pre-aggregated to one row per key."""

    orders: DataFrame
    prices: DataFrame
    suppliers: DataFrame

    @classmethod
    def of(cls, shop: Shop) -> "SupplierLookups":
        products = shop["products"].groupBy(
            col("id").alias("product_id"), "supplier_id"
        )
        suppliers = shop["suppliers"].groupBy(
            col("id").alias("supplier_id"), col("name").alias("supplier_name")
        )
        return cls(
            copies(shop["customer_orders"], "order_id", "order_rows"),
            products.agg(F.sum("price").alias("prices")),
            suppliers.agg(count("*").alias("supplier_rows")),
        )

    def product_revenue(self, lines: DataFrame) -> DataFrame:
        """Compute gross revenue (``money``) per supplier id, supplier name and product, for lines of known orders."""
        units_sold = (
            lookup(lines, self.orders, "order_id", how="inner")
            .groupBy("product_id")
            .agg(F.sum(col("amount") * col("order_rows")).alias("units"))
        )
        revenue = col("units") * col("supplier_rows") * col("prices")
        return lookup(
            self.prices.join(units_sold, "product_id"),
            self.suppliers,
            "supplier_id",
            how="inner",
        ).select("supplier_id", "supplier_name", "product_id", revenue.alias("money"))


def supplier_revenue(shop: Shop) -> DataFrame:
    """Compute distinct products sold and gross revenue per supplier, ignoring coupons and order status."""
    return (
        SupplierLookups.of(shop)
        .product_revenue(shop["order_items"])
        .groupBy("supplier_id", "supplier_name")
        .agg(
            count("*").alias("total_products_sold"),
            F.sum("money").alias("total_money_received"),
        )
    )


def lines_per_day_of_month(shop: Shop) -> DataFrame:
    """Count order lines (not units) per day of the month, aggregated across all months."""
    line_counts = (
        shop["order_items"].groupBy("order_id").agg(count("id").alias("lines"))
    )
    orders = shop["customer_orders"].select(col("id").alias("order_id"), "created_at")
    return (
        lookup(orders, line_counts, "order_id", how="inner")
        .groupBy(day_of_month("created_at").alias("day"))
        .agg(F.sum("lines").alias("total_products_sold"))
    )


def logins_per_daypart(logins: DataFrame) -> DataFrame:
    """Count successful and failed logins per day of the month and daypart. Also supports streaming DataFrames."""
    return logins.groupBy(
        day_of_month("attempted_at").alias("day"),
        daypart("attempted_at").alias("waktu"),
    ).agg(
        count_if("login_successful").alias("successful_logins"),
        count_if(~col("login_successful")).alias("unsuccessful_logins"),
    )
