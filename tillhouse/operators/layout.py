"""Partition sizing by row count, so the data per task stays bounded as tables grow."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

MIN_TASK_ROWS, MAX_TASK_ROWS = 50_000, 1_000_000
CROWDED_ROWS = 100_000


def task_count(
    spark: SparkSession, n_rows: int, max_task_rows: int | None = None
) -> int:
    """Return the task count: one per core given enough rows, and more only to stay within ``max_task_rows``."""
    usable_cores = min(
        -(-n_rows // MIN_TASK_ROWS), spark.sparkContext.defaultParallelism
    )
    return max(usable_cores, -(-n_rows // (max_task_rows or MAX_TASK_ROWS)), 1)


def repartition_by_size(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition about ``n_rows`` rows into bounded partitions. Grouping by ``keys`` then needs no further shuffle."""
    return rows.repartition(task_count(rows.sparkSession, n_rows), *keys)


def preaggregate_hot_keys(
    rows: DataFrame, keys: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate`` only to rows whose key occurs more than ``CROWDED_ROWS`` times in ``keys``.

    This spreads a hot key's rows across many tasks, while other rows skip a shuffle that would barely reduce them.
    """
    hot_keys = materialize(
        keys.groupBy(*keys.columns).count().filter(col("count") > CROWDED_ROWS).dropna()
    )
    if hot_keys.isEmpty():
        return rows
    hot_rows, non_hot_rows = (
        lookup(rows, hot_keys, *keys.columns, how=how)
        for how in ("left_semi", "left_anti")
    )
    return non_hot_rows.unionByName(aggregate(hot_rows))
