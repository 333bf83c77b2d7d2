"""Load datasets with no declared schema from a manifest of table names and file patterns."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tillhouse.functions import file_names
from tillhouse.plans.ingest.feeds import Feed
from tillhouse.plans.ingest.loads import stage_load
from tillhouse.session import create_local_df
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.landing import list_landing
from tillhouse.sources.shop import Shop
from tillhouse.steps import run_each

log = logging.getLogger(__name__)

REPORT_SCHEMA = "table_name string, status string, file_count bigint, row_count bigint, column_names string"


def load_entries(
    patterns: dict[str, str], files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load each table from the files that match its glob pattern, and return one report row per table.

    The status is 'loaded', 'unsupported' (no reader for the extension), 'missing' (no file) or 'failed'.
    A table changes only if its entry loads successfully, and a failed entry does not block the others.
    """
    count_exprs = [
        count_if(file_names.matches_glob(col("file_name"), pattern))
        for pattern in patterns.values()
    ]
    file_counts = (
        dict(zip(patterns, files.agg(*count_exprs).first())) if patterns else {}
    )

    def load_entry(name: str) -> tuple[str, int | None, str | None]:
        try:
            feed = Feed.of_pattern(name, patterns[name])
        except ValueError:
            return "unsupported", None, None
        if not file_counts[name]:
            return "missing", None, None
        try:
            staged = stage_load(feed, files, warehouse)
            staged.commit()
        except Exception:
            log.exception("Loading %s failed; its table stays as it was", name)
            return "failed", None, None
        return (
            "loaded",
            warehouse.table(name).read().count(),
            ",".join(staged.delivery.column_names()),
        )

    results = zip(patterns, run_each(warehouse.spark, load_entry, patterns))
    report = [
        (name, status, file_counts[name], row_count, columns)
        for name, (status, row_count, columns) in results
    ]
    return create_local_df(warehouse.spark, report, REPORT_SCHEMA)


def load_manifest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Load every entry of the table ``dataset_manifest`` into its own table, inferring the schema from the files.

    Files are read from the ``landing`` directory if given, otherwise from ``source``.
    """
    patterns = dict(Shop.at(spark, source)["dataset_manifest"].collect())
    return load_entries(
        patterns, list_landing(spark, landing or source), Warehouse(spark, target)
    )
