"""Star schema with a sales fact table and date, customer and product dimensions.

Each dimension has an unknown member with key 0, so every fact joins to exactly one row in each.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    year,
)

from tillhouse.functions.money import cast_decimals_to_double, coalesce_zero
from tillhouse.functions.times import date_key, day_of
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.ranking import with_row_number
from tillhouse.operators.versions import collapse_by_id
from tillhouse.plans.sales import facts
from tillhouse.schemas import CUSTOMER_DETAILS
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.shop import Shop
from tillhouse.steps import run_each


def _with_unknown_member(members: DataFrame, key_column: str) -> DataFrame:
    unknown = members.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias(key_column)
    )
    return union_all([unknown, members])


def date_dimension(shop: Shop) -> DataFrame:
    """Build the date dimension, with one row per calendar day from the first order to the last."""
    date_range = sequence(day_of(F.min("created_at")), day_of(F.max("created_at")))
    days = (
        shop["customer_orders"]
        .agg(date_range.alias("days"))
        .select(explode("days").alias("date"))
    )
    members = days.select(
        date_key("date").alias("date_key"),
        "date",
        year("date").alias("year"),
        quarter("date").alias("quarter"),
        month("date").alias("month"),
        dayofmonth("date").alias("day"),
        (weekday("date") + 1).alias("iso_weekday"),
    )
    return _with_unknown_member(members, "date_key")


def customer_dimension(shop: Shop) -> DataFrame:
    """Build the customer dimension, assigning surrogate keys from 1 in id order."""
    members = collapse_by_id(shop["customers"], "customer_id", *CUSTOMER_DETAILS)
    return _with_unknown_member(
        with_row_number(members, ["customer_id"], "customer_key"), "customer_key"
    )


def product_dimension(shop: Shop) -> DataFrame:
    """Build the product dimension with category and supplier names, assigning surrogate keys from 1 in id order."""
    suppliers = collapse_by_id(
        shop["suppliers"], "supplier_id", "name"
    ).withColumnRenamed("name", "supplier_name")
    members = with_row_number(facts.products(shop), ["product_id"], "product_key")
    members = lookup(
        lookup(members, facts.categories(shop), "category_id"), suppliers, "supplier_id"
    )
    return _with_unknown_member(members, "product_key")


DIMENSIONS = {
    "dim_date": date_dimension,
    "dim_customer": customer_dimension,
    "dim_product": product_dimension,
}


def sales_facts(
    shop: Shop, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build one fact row per order line, with foreign keys to the date, customer and product dimensions."""
    orders = lookup(
        facts.orders(shop),
        dim_customer.select("customer_id", "customer_key"),
        "customer_id",
    )
    orders = orders.select(
        "order_id", date_key("created_at").alias("date_key"), "customer_key"
    )
    lines = lookup(shop["order_items"], orders, "order_id")
    return lookup(
        lines, dim_product.select("product_id", "product_key", "price"), "product_id"
    ).select(
        col("id").alias("order_item_id"),
        "order_id",
        *[
            coalesce_zero(key).alias(key)
            for key in ("date_key", "customer_key", "product_key")
        ],
        "amount",
        (col("amount") * col("price")).alias("revenue"),
    )


def sales_star_schema(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``dim_date``, ``dim_customer``, ``dim_product`` and ``fact_sales``, and return the fact table.

    Surrogate keys are regenerated on every run, so no table is committed until all four are staged.
    """
    shop = Shop.at(spark, source)
    warehouse = Warehouse(spark, target)
    dim_date, dim_customer, dim_product = run_each(
        spark,
        lambda name: warehouse.table(name).stage(DIMENSIONS[name](shop)),
        DIMENSIONS,
    )
    fact_sales = warehouse.table("fact_sales").stage(
        sales_facts(shop, dim_customer.read(), dim_product.read())
    )
    for staged in (dim_date, dim_customer, dim_product, fact_sales):
        staged.commit()
    return cast_decimals_to_double(fact_sales.read())
