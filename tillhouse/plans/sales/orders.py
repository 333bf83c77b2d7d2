"""Reports on order status, order timing and payment methods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lower,
    try_divide,
    upper,
)

from tillhouse import schemas
from tillhouse.functions.cells import finite_or_null
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.functions.text import trim_or_default
from tillhouse.functions.times import day_of, day_of_month, daypart, month_of
from tillhouse.operators.joins import lookup_null_safe
from tillhouse.operators.ranking import distribution, median
from tillhouse.operators.versions import latest
from tillhouse.plans.sales import facts
from tillhouse.sources.shop import Shop


def order_status_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly order counts and shares by current status, ignoring case and surrounding spaces."""
    latest_orders = latest(
        Shop.at(spark, source)["customer_orders"],
        "id",
        "loaded_at",
        *schemas.ORDER_DETAILS
    )
    status_counts = latest_orders.groupBy(
        month_of("created_at").alias("month"),
        trim_or_default(upper("status"), "UNKNOWN").alias("status"),
    ).agg(count("*").alias("orders"))
    monthly_totals = status_counts.groupBy("month").agg(
        F.sum("orders").alias("month_orders")
    )
    return lookup_null_safe(status_counts, monthly_totals, "month").select(
        "month",
        "status",
        "orders",
        (col("orders") / col("month_orders")).alias("share"),
    )


def sales_by_day_of_month(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate orders and revenue by day of month, with revenue per date so the 31st is comparable to other days."""
    sales_by_day = (
        facts.orders_with_revenue(Shop.at(spark, source))
        .groupBy(day_of_month("created_at").alias("day"))
        .agg(
            count_distinct(day_of("created_at")).alias("dates"),
            count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return cast_decimals_to_double(sales_by_day).withColumn(
        "revenue_per_date", try_divide("revenue", "dates")
    )


def sales_by_daypart(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by month and daypart, using the same labels as the login mart."""
    return cast_decimals_to_double(
        facts.orders_with_revenue(Shop.at(spark, source))
        .groupBy(
            month_of("created_at").alias("month"), daypart("created_at").alias("waktu")
        )
        .agg(
            count("*").alias("orders"),
            count_distinct("customer_id").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
    )


def payment_type_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise payments by type and installment count, including the sum and exact median of finite values."""
    group_keys = ["payment_type", "payment_installments"]
    payments = Shop.at(spark, source)["order_payments"].withColumns(
        {
            "payment_type": trim_or_default(lower("payment_type"), "unknown"),
            "paid": finite_or_null(col("payment_value").cast("double")),
        }
    )
    totals = payments.groupBy(*group_keys).agg(
        count("*").alias("payments"),
        count_distinct("order_id").alias("orders"),
        count_if(col("paid").isNull()).alias("unvalued"),
        F.sum("paid").alias("total_value"),
    )
    medians = (
        distribution(payments, col("paid"), group_keys)
        .groupBy(*group_keys)
        .agg(median().alias("median_value"))
    )
    return lookup_null_safe(totals, medians, *group_keys)
