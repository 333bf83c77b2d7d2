"""Full refreshes of the base tables from a delivery.

A load keeps every readable record, including duplicates, with its extra columns, its ``file_name`` and
the file's arrival time as ``loaded_at``. Rejected data is recorded in the table ``<name>_issues``: unreadable
files, records with too many fields, and values that cannot be cast to their column's type.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    unix_millis,
)

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.functions.times import from_epoch_millis
from tillhouse.operators.joins import union_labelled
from tillhouse.plans.ingest import feeds
from tillhouse.plans.ingest.feeds import Feed
from tillhouse.sinks.warehouse import Bookmark, Version, Warehouse
from tillhouse.sources.datasets import open_dataset
from tillhouse.sources.delivery import Delivery, Layout
from tillhouse.sources.landing import open_landing
from tillhouse.sources.records import UNREADABLE_FILE
from tillhouse.sources.shop import TABLES, get_warehouse_table_name
from tillhouse.steps import run_each

log = logging.getLogger(__name__)


class MissingInputFilesError(Exception):
    """Raised when missing input files would cause a load to empty its table."""


@dataclass(frozen=True)
class StagedLoad:
    """A written but uncommitted load, together with its source delivery."""

    delivery: Delivery
    issues: Version
    rows: Version

    def commit(self) -> None:
        self.issues.commit()
        self.rows.commit()


@contextmanager
def _log_issue_counts(name: str, issues: DataFrame) -> Iterator[DataFrame]:
    """Yield ``issues`` for the caller to write inside the block, then log the observed issue counts."""
    observation = Observation()
    yield issues.hint("rebalance").observe(
        observation,
        count_if(col("problem").startswith(UNREADABLE_FILE)).alias("unreadable files"),
        F.count("cells").alias("rejected records"),
        F.count("value").alias("values that became null"),
    )
    if any(observation.get.values()):
        log.warning(
            "Not everything fitted %s, see the table %s_issues: %s",
            name,
            name,
            observation.get,
        )


def write_issues(name: str, issues: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the table ``<name>_issues``."""
    with _log_issue_counts(name, issues) as observed_issues:
        warehouse.table(f"{name}_issues").replace(observed_issues)


def stage_delivery(
    name: str,
    delivery: Delivery,
    warehouse: Warehouse,
    get_rows: Callable[[Delivery], DataFrame],
    bookmark: Bookmark = None,
) -> StagedLoad:
    """Write a table and its issues without committing either."""
    table = warehouse.table(name)
    with delivery.read_once():
        if not delivery.found_columns and table.exists() and not table.read().isEmpty():
            raise MissingInputFilesError(f"No readable file feeds {name}")
        with _log_issue_counts(name, delivery.issues()) as issues:
            tables = {f"{name}_issues": issues, name: get_rows(delivery)}
            return StagedLoad(delivery, *warehouse.stage_together(tables, bookmark))


def stage_load(
    feed: Feed, files: DataFrame, warehouse: Warehouse, bookmark: Bookmark = None
) -> StagedLoad:
    """Write a feed's table and its issues without committing either."""
    audit_columns = ("file_name", col("arrived_at").alias("loaded_at"))
    return stage_delivery(
        feed.table,
        feed.read(files),
        warehouse,
        lambda delivery: delivery.rows(*audit_columns),
        bookmark,
    )


def load_feed_group(
    feed_group: Sequence[Feed],
    files: DataFrame,
    warehouse: Warehouse,
    bookmark: Bookmark = None,
) -> None:
    """Overwrite the tables of the given feeds, committing only after all of them are staged successfully."""
    for staged in run_each(
        warehouse.spark,
        lambda feed: stage_load(feed, files, warehouse, bookmark),
        feed_group,
    ):
        staged.commit()


def require_files(feed_group: Sequence[Feed], files: DataFrame) -> None:
    """Raise ``MissingInputFilesError`` if any feed has no matching file."""
    file_counts = files.agg(
        *[count_if(feed.takes(col("file_name"))) for feed in feed_group]
    ).first()
    if missing := [
        feed.table for feed, count in zip(feed_group, file_counts) if not count
    ]:
        raise MissingInputFilesError(f"No file feeds {', '.join(missing)}")


def read_feed_table(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Read the declared columns of a feed's table."""
    return warehouse.table(feed.table).read().select(*feed.layout.columns)


def _load(
    feed: Feed, spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    stage_load(feed, open_landing(spark, source), warehouse).commit()
    return read_feed_table(feed, warehouse)


def load_coupons(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the JSON files ``coupons*.json`` into the table ``discount_data``."""
    return _load(feeds.COUPONS, spark, source, target)


def load_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the CSV shards ``customer_*.csv``, aligned by column name, into the table ``customers``."""
    return _load(feeds.CUSTOMERS, spark, source, target)


def load_logins(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load ``login_attempts_*.json`` into ``login_attempts_history``, with epoch milliseconds as times."""
    return _load(feeds.LOGINS, spark, source, target)


def load_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the Avro files ``order_item_*.avro`` into the table ``order_item``; a NaN coupon is no coupon."""
    return _load(feeds.ORDER_LINES, spark, source, target)


def load_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the Parquet files ``order_*.parquet`` into the table ``orders``."""
    return _load(feeds.ORDERS, spark, source, target)


def load_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the Excel workbooks, routed by name, into ``product``, ``product_categories`` and ``supplier``."""
    files = open_landing(spark, source)
    warehouse = Warehouse(spark, target)
    require_files(feeds.CATALOG, files)
    load_feed_group(feeds.CATALOG, files, warehouse)
    tables = {feed.table: read_feed_table(feed, warehouse) for feed in feeds.CATALOG}
    return cast_decimals_to_double(union_labelled(tables, "table_name"))


def load_dataset(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: str = "order_items",
    files: str | None = None,
    line_breaks_in_cells: bool = False,
) -> DataFrame:
    """Overwrite a base table with a large, well-formed extract, using Spark's native splittable readers.

    ``files`` is a file, directory or glob in ``source`` (default ``<table>.parquet``) whose extension determines
    the format. Column matching, extra columns and issue reporting work as in the table's feed load, and a null
    ``loaded_at`` defaults to the current timestamp. The load fails on a corrupt file or an extract with no
    columns. With ``line_breaks_in_cells`` (multiline CSV), each file is read by a single task.
    """

    def get_rows(extract: Delivery) -> DataFrame:
        if "loaded_at" not in TABLES[table]:
            return extract.rows()
        now = from_epoch_millis(unix_millis(current_timestamp()))
        return extract.rows().withColumn("loaded_at", coalesce("loaded_at", now))

    layouts = {feed.table: feed.layout for feed in feeds.ALL}
    layout = replace(
        layouts.get(get_warehouse_table_name(table), Layout()), columns=TABLES[table]
    )
    extract = open_dataset(
        spark,
        f"{source}/{files or f'{table}.parquet'}",
        layout,
        None,
        line_breaks_in_cells,
    )
    staged = stage_delivery(
        get_warehouse_table_name(table), extract, Warehouse(spark, target), get_rows
    )
    staged.commit()
    return staged.rows.read()
