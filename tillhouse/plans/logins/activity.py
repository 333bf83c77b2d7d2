"""Reports on sessions, suspicious logins and active customers.

To avoid data skew, no report requires all of a high-volume account's attempts in a single task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tillhouse import schemas
from tillhouse.functions.money import total
from tillhouse.functions.times import day_of, seconds_between
from tillhouse.operators.asof import earliest_at_or_after, latest_at_or_before
from tillhouse.operators.sessions import merge_spans, to_spans
from tillhouse.plans.sales import facts
from tillhouse.sources.shop import Shop

SESSION_GAP = timedelta(minutes=30)
SESSION_COUNTS = ("attempts", "successes", "failures")
SESSION_COLUMNS = ("customer_id", "session_start", "session_end", *SESSION_COUNTS)
ACTIVITY_DAYS = (1, 7, 30)


def placed(logins: DataFrame) -> DataFrame:
    """Filter to rows with a non-null ``customer_id`` and ``attempted_at``."""
    return logins.filter(
        col("customer_id").isNotNull() & col("attempted_at").isNotNull()
    )


def attempts(logins: DataFrame) -> DataFrame:
    """Return deduplicated login attempts that have a customer id and a timestamp."""
    return placed(logins).select(*schemas.LOGIN).distinct()


def successes(logins: DataFrame) -> DataFrame:
    """Return successful logins that have a customer id and a timestamp, including duplicates."""
    return placed(logins).filter("login_successful")


def attempt_spans(distinct_attempts: DataFrame) -> DataFrame:
    """Pre-aggregate attempts into short time spans for ``sessionize`` to merge."""
    succeeded = col("login_successful")
    count_exprs = dict(
        zip(SESSION_COUNTS, (count("*"), count_if(succeeded), count_if(~succeeded)))
    )
    return to_spans(
        distinct_attempts, "customer_id", "attempted_at", SESSION_GAP, count_exprs
    )


def sessionize(spans: DataFrame) -> DataFrame:
    """Merge attempt spans or existing sessions into numbered sessions."""
    return merge_spans(spans, "customer_id", SESSION_GAP, SESSION_COUNTS)


def login_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's numbered sessions, split on gaps over 30 minutes, with the idle time before each."""
    sessions = sessionize(
        attempt_spans(attempts(Shop.at(spark, source)["login_attempts"]))
    )
    previous_end = lag("session_end").over(
        Window.partitionBy("customer_id").orderBy("session_no")
    )
    idle_seconds = seconds_between(previous_end, col("session_start"))
    return sessions.select(
        *SESSION_COLUMNS, "session_no", idle_seconds.alias("seconds_away")
    )


def logins_after_failures(
    spark: SparkSession, source: str, min_failures: int = 5
) -> DataFrame:
    """Find successful logins after at least ``min_failures`` consecutive failures, a sign of a brute-force attack."""
    logins = Shop.at(spark, source)["login_attempts"]
    failed_logins = attempts(logins.filter(~col("login_successful")))
    successful_logins = successes(logins).withColumnRenamed(
        "attempted_at", "success_at"
    )
    return (
        earliest_at_or_after(
            failed_logins,
            "attempted_at",
            successful_logins,
            "success_at",
            "customer_id",
        )
        .filter(col("success_at").isNotNull())
        .groupBy("customer_id", "success_at")
        .agg(
            count("*").alias("failures"),
            F.min("attempted_at").alias("first_failure_at"),
        )
        .filter(col("failures") >= min_failures)
    )


def login_to_order(spark: SparkSession, source: str) -> DataFrame:
    """As-of join each order to its customer's latest successful login, and flag orders placed within an hour of it."""
    shop = Shop.at(spark, source)
    logins = successes(shop["login_attempts"]).withColumnRenamed(
        "attempted_at", "login_at"
    )
    return (
        latest_at_or_before(
            facts.orders(shop), "created_at", logins, "login_at", "customer_id"
        )
        .withColumn("wait_seconds", seconds_between(col("login_at"), col("created_at")))
        .withColumn("within_hour", coalesce(col("wait_seconds") < 3600, lit(False)))
    )


def rolling_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact distinct counts of customers who logged in over rolling 1-, 7- and 30-day windows.

    Only a customer's latest login counts toward a given day, so each active day starts an interval that ends
    before their next one. These intervals do not overlap, so distinct counts can be computed as sums.
    """
    logins = successes(Shop.at(spark, source)["login_attempts"])
    next_active_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    intervals = (
        logins.select("customer_id", day_of("attempted_at").alias("day"))
        .distinct()
        .withColumn(
            "days", least(datediff(next_active_day, "day"), lit(max(ACTIVITY_DAYS)))
        )
        .groupBy("day", "days")
        .count()
    )
    active_counts = [
        total(when(col("age") < days, col("count"))).alias(f"active_{days}d")
        for days in ACTIVITY_DAYS
    ]
    return (
        intervals.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(*active_counts)
        .filter(col("active_1d") > 0)
        .withColumn("stickiness", col("active_1d") / col("active_30d"))
    )
