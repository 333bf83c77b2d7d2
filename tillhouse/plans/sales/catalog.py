"""Product, supplier and coupon performance reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from tillhouse.functions.money import cast_decimals_to_double, coalesce_zero, percent_of
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.operators.versions import distinct_ids
from tillhouse.plans.sales import facts
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop

# A supplier is in class A or B if higher-ranked suppliers account for less than this percentage of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_products_per_category(
    spark: SparkSession, source: str, places: int = 10
) -> DataFrame:
    """Return the top products by revenue per category name, breaking ties by lowest product id."""
    shop = Shop.at(spark, source)
    # Spark also applies the rank limit before the shuffle, so large categories do not cause skew.
    revenue_window = Window.partitionBy("category").orderBy(
        desc("revenue"), "product_id"
    )
    return cast_decimals_to_double(
        lookup(
            facts.product_sales(shop),
            facts.categories(shop),
            "category_id",
            how="inner",
        )
        .withColumn("place", row_number().over(revenue_window))
        .filter(col("place") <= places)
        .select("category", "place", "product_id", "product_name", "units", "revenue")
    )


def supplier_revenue_share(spark: SparkSession, source: str) -> DataFrame:
    """Rank suppliers with positive revenue and compute their share, cumulative share and ABC class."""
    suppliers = (
        facts.product_sales(Shop.at(spark, source))
        .groupBy("supplier_id")
        .agg(F.sum("revenue").alias("revenue"))
        .filter(col("supplier_id").isNotNull() & (col("revenue") > 0))
    )
    weights = {"place": lit(1), "cumulative": col("revenue")}
    revenue, cumulative_revenue, total_revenue = map(
        col, ("revenue", "cumulative", "cumulative_overall")
    )
    preceding_revenue_x100 = (cumulative_revenue - revenue) * 100
    return running_totals(suppliers, [desc("revenue"), "supplier_id"], weights).select(
        "supplier_id",
        "place",
        revenue.cast("double"),
        (revenue.cast("double") / total_revenue.cast("double")).alias("share"),
        (cumulative_revenue.cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        when(preceding_revenue_x100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue_x100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def coupon_effectiveness(spark: SparkSession, source: str) -> DataFrame:
    """Report each coupon's usage, cost and lift in mean units per line over the no-coupon baseline (the null row)."""
    shop = Shop.at(spark, source)
    usage = materialize(
        facts.priced_lines(shop)
        .groupBy("coupon_id")
        .agg(
            count("*").alias("lines"),
            count_distinct("order_id").alias("orders"),
            F.sum("revenue").alias("gross"),
            avg("amount").alias("mean_units"),
        )
    )
    baseline_units = (
        usage.filter(col("coupon_id").isNull()).agg(F.max("mean_units")).scalar()
    )
    return cast_decimals_to_double(
        usage.join(facts.coupons(shop), "coupon_id", "left").select(
            "coupon_id",
            "discount_percent",
            "lines",
            "orders",
            "gross",
            coalesce_zero(percent_of(col("gross"), col("discount_percent"))).alias(
                "discount"
            ),
            "mean_units",
            try_divide("mean_units", baseline_units).alias("units_lift"),
        )
    )


def unsold_products(
    spark: SparkSession, source: str, since: str = "2024-04-01"
) -> DataFrame:
    """Return products not sold at or after ``since``. A sale is a line with positive units on a timestamped order."""
    shop = Shop.at(spark, source)
    lines = (
        shop["order_items"]
        .filter(col("amount") > 0)
        .select("product_id", "order_id")
        .distinct()
    )
    sales = (
        lookup(lines, facts.dated_orders(shop), "order_id", how="inner")
        .groupBy("product_id")
        .agg(F.max("created_at").alias("last_sold_at"), count("*").alias("past_orders"))
    )
    return (
        distinct_ids(shop["products"], "product_id")
        .join(sales, "product_id", "left")
        .filter(
            col("last_sold_at").isNull()
            | (col("last_sold_at") < timestamp_literal(since))
        )
        .withColumn("past_orders", coalesce_zero("past_orders"))
    )
