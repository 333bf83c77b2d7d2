"""Value metrics per customer and segment. All order statuses are included, and revenue is before coupons."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    count,
    count_if,
    datediff,
    lit,
    months_between,
    struct,
    when,
)

from tillhouse.functions.money import cast_decimals_to_double, coalesce_zero, total
from tillhouse.functions.times import day_of, month_of
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import distribution
from tillhouse.operators.versions import distinct_ids, latest
from tillhouse.plans.sales import facts
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop

SCORE_BUCKETS = 5


def buyers(shop: Shop) -> DataFrame:
    """Aggregate dated orders per customer: ``orders``, ``revenue`` and ``recency_days`` as of the shop's last order."""
    per_buyer = materialize(
        facts.orders_with_revenue(shop)
        .filter(col("customer_id").isNotNull() & col("created_at").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(day_of("created_at")).alias("last_day"),
            count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    recency = datediff(per_buyer.agg(F.max("last_day")).scalar(), "last_day")
    return per_buyer.select(
        "customer_id", recency.alias("recency_days"), "orders", "revenue"
    )


def customer_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, by the fraction of buyers ranked lower."""
    buyer_metrics = buyers(Shop.at(spark, source))
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("orders"),
        "m_score": col("revenue"),
    }
    unpivoted = buyer_metrics.withColumns(measures).unpivot(
        [], list(measures), "measure", "merit"
    )
    num_lower = col("position") - col("frequency")
    score = 1 + call_function("div", SCORE_BUCKETS * num_lower, col("position_overall"))
    # Safe to collect: at most one row per measure and score, holding the minimum value for that score.
    thresholds = (
        distribution(unpivoted, col("merit"), ["measure"])
        .groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def compute_score(measure: str) -> Column:
        scores = [
            when(measures[measure] >= row.least, row.score)
            for row in thresholds
            if row.measure == measure
        ]
        return array_max(array(lit(1), *scores))

    return cast_decimals_to_double(
        buyer_metrics.withColumns(
            {measure: compute_score(measure) for measure in measures}
        )
    )


def customer_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per customer with their orders, revenue, top category and login activity."""
    shop = Shop.at(spark, source)
    orders = facts.orders(shop)
    order_stats = orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    category_sort_key = when(
        col("category_id").isNotNull(), struct(-col("lines"), "category_id")
    )
    revenue_stats = (
        lookup(
            facts.priced_lines(shop, known_products_only=True),
            orders,
            "order_id",
            how="inner",
        )
        .groupBy("customer_id", "category_id")
        .agg(count("*").alias("lines"), F.sum("revenue").alias("revenue"))
        .groupBy("customer_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.min(category_sort_key)["category_id"].alias("top_category_id"),
        )
    )
    is_successful = col("login_successful")
    login_stats = (
        shop["login_attempts"]
        .groupBy("customer_id")
        .agg(
            count_if(is_successful).alias("successful_logins"),
            count_if(~is_successful).alias("failed_logins"),
            F.max(when(is_successful, col("attempted_at"))).alias("last_login_at"),
        )
    )
    return cast_decimals_to_double(
        distinct_ids(shop["customers"], "customer_id")
        .join(order_stats, "customer_id", "left")
        .join(revenue_stats, "customer_id", "left")
        .join(login_stats, "customer_id", "left")
        .withColumns(
            {
                name: coalesce_zero(name)
                for name in ("orders", "revenue", "successful_logins", "failed_logins")
            }
        )
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Group customers into cohorts by first order month and return the fraction ordering in each later month."""
    active_months = (
        Shop.at(spark, source)["customer_orders"]
        .filter(col("customer_id").isNotNull() & col("created_at").isNotNull())
        .select("customer_id", month_of("created_at").alias("month"))
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar month.
    return (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort",
            months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def sales_by_zip_gender(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate customers, buyers, orders and revenue by current zip code and gender, without normalizing either."""
    shop = Shop.at(spark, source)
    customer_totals = (
        facts.orders_with_revenue(shop)
        .groupBy("customer_id")
        .agg(count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    return cast_decimals_to_double(
        latest(shop["customers"], "customer_id", "loaded_at", "zip_code", "gender")
        .join(customer_totals, "customer_id", "left")
        .groupBy("zip_code", "gender")
        .agg(
            count("*").alias("customers"),
            count("orders").alias("buyers"),
            total("orders").alias("orders"),
            total("revenue").alias("revenue"),
        )
    )
