"""Revenue aggregations by order, month, day and their combinations. All order statuses are included."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    get,
    grouping_id,
    lag,
    least,
    lit,
    posexplode,
    rank,
    row_number,
    sequence,
    when,
    year,
)

from tillhouse.functions.money import cast_decimals_to_double, coalesce_zero, total
from tillhouse.functions.times import day_of, month_of
from tillhouse.operators.joins import lookup
from tillhouse.operators.layout import preaggregate_hot_keys, repartition_by_size
from tillhouse.plans.sales import facts
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop

TREND_DAYS = 7


def order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return line counts, units, gross, coupon discount and net per order; all are 0 for an order without lines."""
    shop = Shop.at(spark, source)
    aggregations = {
        "lines": count("*"),
        "unpriced_lines": count_if(col("amount").isNull() | col("price").isNull()),
        "units": F.sum("amount"),
        "gross": F.sum("revenue"),
        "discount": F.sum("discount"),
    }
    order_totals_df = (
        facts.with_discount(facts.priced_lines(shop), shop)
        .groupBy("order_id")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    return cast_decimals_to_double(
        facts.orders(shop)
        .join(order_totals_df, "order_id", "left")
        .withColumns({name: coalesce_zero(name) for name in aggregations})
        .withColumn("net", col("gross") - col("discount"))
    )


def category_monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return units, gross, discount and net per category name and month, with the previous month's net."""
    shop = Shop.at(spark, source)
    lines_df = facts.with_discount(
        facts.priced_lines(shop, known_products_only=True), shop
    )
    order_months_df = facts.dated_orders(shop).select(
        "order_id", month_of("created_at").alias("month")
    )
    category_totals_df = (
        lookup(lines_df, order_months_df, "order_id", how="inner")
        .groupBy("category_id", "month")
        .agg(
            total("amount").alias("units"),
            total("revenue").alias("gross"),
            total("discount").alias("discount"),
        )
    )
    category_window = Window.partitionBy("category").orderBy("month")
    is_consecutive_month = lag("month").over(category_window) == add_months("month", -1)
    return cast_decimals_to_double(
        category_totals_df.join(facts.categories(shop), "category_id")
        .groupBy("category", "month")
        .agg(*[F.sum(name).alias(name) for name in ("units", "gross", "discount")])
        .withColumn("net", col("gross") - col("discount"))
        .withColumn(
            "previous_net", when(is_consecutive_month, lag("net").over(category_window))
        )
    )


def daily_sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return order count and revenue per calendar day, with a seven-day moving average and a year-to-date total."""
    daily_df = materialize(
        facts.orders_with_revenue(Shop.at(spark, source))
        .filter(col("created_at").isNotNull())
        .groupBy(day_of("created_at").alias("day"))
        .agg(count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    calendar_df = daily_df.agg(
        sequence(F.min("day"), F.max("day")).alias("days")
    ).select(posexplode("days").alias("days_before", "day"))
    is_current_day = col("offset") == 0
    rolling_df = (
        daily_df.withColumn("offset", explode(lit(list(range(TREND_DAYS)))))
        .groupBy(date_add("day", "offset").alias("day"))
        .agg(
            F.sum(when(is_current_day, col("orders"))).alias("orders"),
            F.sum(when(is_current_day, col("revenue"))).alias("revenue"),
            F.sum("revenue").alias("trailing"),
        )
    )
    days_in_window = least(col("days_before") + 1, lit(TREND_DAYS))
    return cast_decimals_to_double(
        calendar_df.join(rolling_df, "day", "left").select(
            "day",
            coalesce_zero("orders").alias("orders"),
            coalesce_zero("revenue").alias("revenue"),
            (coalesce_zero("trailing").cast("double") / days_in_window).alias(
                "revenue_7d"
            ),
            coalesce_zero(
                F.sum("revenue").over(Window.partitionBy(year("day")).orderBy("day"))
            ).alias("revenue_ytd"),
        )
    )


def _lines_by_order(shop: Shop) -> DataFrame:
    """Return the lines of known orders and products with their ``month``, partitioned by ``order_id``."""
    keys = ["order_id", "category_id", "supplier_id"]
    measures = ["amount", "revenue"]
    lines_df = preaggregate_hot_keys(
        facts.priced_lines(shop, known_products_only=True).select(*keys, *measures),
        shop["order_items"].select("order_id"),
        lambda skewed_df: skewed_df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in measures]
        ),
    )
    order_months_df = facts.orders(shop).select(
        "order_id", month_of("created_at").alias("month")
    )
    n_rows = max(shop["order_items"].count(), shop["customer_orders"].count())
    return repartition_by_size(lines_df, n_rows, "order_id").join(
        repartition_by_size(order_months_df, n_rows, "order_id").hint("merge"),
        "order_id",
    )


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Return distinct order count, units and revenue for every combination of month, category and supplier.

    Rolled-up dimensions are null. ``level`` is the grouping ID bitmask: 4 if month is rolled up, 2 for category
    and 1 for supplier.
    """
    dimensions = ["month", "category_id", "supplier_id"]
    order_window = Window.partitionBy("order_id").orderBy("category_id")
    order_supplier_window = Window.partitionBy("order_id", "supplier_id").orderBy(
        "category_id"
    )
    # For levels 0 to 3, flag each order's first line in its group. Distinct order counts then become plain sums, even
    # across months, as an order belongs to one month. Subtotals can thus use the base aggregate instead of the lines.
    first_line_flags = {
        "orders_0": row_number().over(order_supplier_window)
        == rank().over(order_supplier_window),
        "orders_1": row_number().over(order_window) == rank().over(order_window),
        "orders_2": row_number().over(order_supplier_window) == 1,
        "orders_3": row_number().over(order_window) == 1,
    }
    base_agg_df = (
        _lines_by_order(Shop.at(spark, source))
        .withColumns(
            {name: is_first.cast("int") for name, is_first in first_line_flags.items()}
        )
        .groupBy(*dimensions)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (*first_line_flags, "amount", "revenue")
            ]
        )
    )
    cube_df = base_agg_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        array(*map(F.sum, first_line_flags)).alias("orders"),
        total("amount").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    order_count = get("orders", col("level") % len(first_line_flags)).alias("orders")
    return cast_decimals_to_double(
        cube_df.select("level", *dimensions, order_count, "units", "revenue")
    )
