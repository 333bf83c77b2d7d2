"""Query landing files in place, without writing any tables. Rows include their source ``file_name``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillhouse.functions import file_names
from tillhouse.functions.cells import epoch_millis
from tillhouse.operators.joins import union_all, union_labelled
from tillhouse.plans.ingest import feeds
from tillhouse.sources import records
from tillhouse.sources.conform import Conformed
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.delivery import Layout
from tillhouse.sources.formats import read_matching, read_supported
from tillhouse.sources.json_files import has_column_layout
from tillhouse.sources.landing import open_landing


def scan_csv(
    spark: SparkSession, source: str, pattern: str = "order_export_*.csv"
) -> DataFrame:
    """Read CSV files with no declared schema, keeping all columns and inferring types that fit every value."""
    return Conformed(read_matching(open_landing(spark, source), pattern)).rows(
        "file_name"
    )


def scan_csv_shards(spark: SparkSession, source: str) -> DataFrame:
    """Read the customer shards into one typed DataFrame, aligning columns by header name."""
    return feeds.CUSTOMERS.read(open_landing(spark, source)).declared_rows("file_name")


def scan_csv_text(spark: SparkSession, source: str) -> DataFrame:
    """Read the customer shards as raw strings, keeping empty fields as empty strings."""
    shards = read_csv(
        feeds.CUSTOMERS.select(open_landing(spark, source)), null_values=()
    )
    return Conformed(
        shards, Layout(dict.fromkeys(feeds.CUSTOMERS.layout.columns, "string"))
    ).declared_rows("file_name")


def scan_json_columns(spark: SparkSession, source: str) -> DataFrame:
    """Read login attempts from the column-oriented JSON shards."""
    return feeds.LOGINS.read(
        open_landing(spark, source).filter(has_column_layout())
    ).declared_rows("file_name")


def scan_json_records(spark: SparkSession, source: str) -> DataFrame:
    """Read login attempts from the JSON shards that are arrays of records."""
    return feeds.LOGINS.read(
        open_landing(spark, source).filter(~has_column_layout())
    ).declared_rows("file_name")


def scan_json_shards(spark: SparkSession, source: str) -> DataFrame:
    """Read login attempts from all JSON shards, regardless of layout."""
    return feeds.LOGINS.read(open_landing(spark, source)).declared_rows("file_name")


def scan_parquet(spark: SparkSession, source: str) -> DataFrame:
    """Read orders from the Parquet landing files."""
    return feeds.ORDERS.read(open_landing(spark, source)).declared_rows("file_name")


def scan_avro(spark: SparkSession, source: str) -> DataFrame:
    """Read order lines from the Avro landing files."""
    return feeds.ORDER_LINES.read(open_landing(spark, source)).declared_rows(
        "file_name"
    )


def scan_by_extension(spark: SparkSession, source: str) -> DataFrame:
    """Return each valid record of every readable file as a JSON object of strings, for searching across formats."""
    return (
        read_supported(open_landing(spark, source))
        .filter(records.is_valid_record())
        .select(
            "file_name",
            file_names.reader(col("file_name")).alias("reader"),
            "record_no",
            records.as_json_object().alias("record"),
        )
    )


def delivered_orders(spark: SparkSession, source: str) -> DataFrame:
    """Union the orders from the Parquet feed and the CSV exports, keeping the extra columns of both."""
    files = open_landing(spark, source)
    shards = (
        read_matching(files, pattern)
        for pattern in ("order_*.parquet", "order_export_*.csv")
    )
    return Conformed(union_all(shards), feeds.ORDERS.layout).rows("file_name")


def values_lost_on_load(spark: SparkSession, source: str) -> DataFrame:
    """Dry-run all loads and count the values that would become null, per table, column and value."""
    files = open_landing(spark, source)
    return (
        union_labelled(
            {feed.table: feed.read(files).issues() for feed in feeds.ALL}, "table_name"
        )
        .filter(col("value").isNotNull())
        .groupBy("table_name", "column_name", "value")
        .agg(count("*").alias("cells"), count_distinct("file_name").alias("files"))
    )


def login_shard_periods(spark: SparkSession, source: str) -> DataFrame:
    """Return each login shard's attempt count, time range and number of invalid epoch millisecond values."""
    raw_timestamp = records.get_column_value("cells", "attempted_at")
    return (
        feeds.LOGINS.records(open_landing(spark, source))
        .filter(records.is_valid_record())
        .select(
            "file_name",
            raw_timestamp.alias("written"),
            epoch_millis(raw_timestamp).alias("time"),
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("attempts"),
            F.min("time").alias("first_at"),
            F.max("time").alias("last_at"),
            (count("written") - count("time")).alias("invalid_times"),
        )
    )
