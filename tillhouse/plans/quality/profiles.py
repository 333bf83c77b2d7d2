"""Column profiling and ingestion latency reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.money import coalesce_zero, total
from tillhouse.functions.times import day_of, seconds_between
from tillhouse.operators.joins import union_labelled
from tillhouse.operators.ranking import distribution, percentile
from tillhouse.sources.shop import Shop

PROFILED_TABLES = (
    "customers",
    "customer_orders",
    "order_items",
    "login_attempts",
    "products",
)
EVENT_TIME_COLUMNS = {"customer_orders": "created_at", "login_attempts": "attempted_at"}


def profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, mode frequency and string length range in one scan."""
    frequencies = df.groupingSets([[name] for name in df.columns], *df.columns).agg(
        count("*").alias("_rows")
    )
    row_count = call_function("div", total("_rows"), lit(len(df.columns)))

    def build_column_stats(name: str, data_type: str):
        # A column is null in every other column's grouping set, so the non-null filter selects only its own values.
        value_count = when(col(name).isNotNull(), col("_rows"))
        length = F.length(name) if data_type == "string" else lit(None).cast("int")
        return struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - total(value_count)).alias("null_count"),
            count(name).alias("distinct_count"),
            coalesce_zero(F.max(value_count)).alias("top_count"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        )

    column_stats = array(
        *[build_column_stats(name, data_type) for name, data_type in df.dtypes]
    )
    return frequencies.agg(column_stats.alias("columns")).select(inline("columns"))


def column_profile(
    spark: SparkSession, source: str, tables: tuple[str, ...] = PROFILED_TABLES
) -> DataFrame:
    """Profile nulls, cardinality, skew and string lengths per column, by default for the large tables."""
    shop = Shop.at(spark, source)
    return union_labelled(
        {table: profile(shop[table]) for table in tables}, "table_name"
    )


def late_arrivals(
    spark: SparkSession, source: str, late_after_seconds: int = 172_800
) -> DataFrame:
    """Report late row counts and exact ingestion latency percentiles, in seconds, per feed and event date."""
    shop = Shop.at(spark, source)
    delays = {
        feed: shop[feed].select(
            day_of(time_col).alias("event_day"),
            seconds_between(col(time_col), col("loaded_at")).alias("delay"),
        )
        for feed, time_col in EVENT_TIME_COLUMNS.items()
    }
    return (
        distribution(
            union_labelled(delays, "feed"), col("delay"), ["feed", "event_day"]
        )
        .groupBy("feed", "event_day")
        .agg(
            F.sum("frequency").alias("row_count"),
            total(when(col("value") > late_after_seconds, col("frequency"))).alias(
                "late_rows"
            ),
            percentile(50).alias("median_delay"),
            percentile(95).alias("p95_delay"),
            F.max("value").alias("max_delay"),
        )
    )
