"""Table-backed state for streaming deduplication with unbounded lateness.

Feeds resend rows weeks later with no guaranteed limit, so no watermark could safely evict them from Spark's state
store. State is kept in a table instead, and each micro-batch reads only the month partitions it has rows for.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from tillhouse import schemas
from tillhouse.functions.times import month_of
from tillhouse.operators.joins import semi_join_null_safe, not_among
from tillhouse.sinks.warehouse import Bookmark, Warehouse


def unseen(batch_df: DataFrame, seen_df: DataFrame, *keys: str) -> DataFrame:
    """Anti-join ``batch_df`` to ``seen_df`` on ``keys``. For a small batch, ``seen_df`` is scanned but not shuffled."""
    return not_among(batch_df, semi_join_null_safe(seen_df, batch_df, *keys), *keys)


def collect_partition_months(
    df: DataFrame, *time_columns: Column | str
) -> list[date | None]:
    """Collect the distinct months in ``time_columns``. There are few, and as literals they enable partition pruning."""
    return [
        month
        for (month,) in df.select(explode(array(*map(month_of, time_columns))))
        .distinct()
        .collect()
    ]


class DeduplicatedTable:
    """A table with one row per combination of ``keys``, partitioned by the month of the key column ``time``."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: schemas.Columns,
        keys: Sequence[str],
        time: str,
    ):
        self.table = warehouse.table(name, partition_by=["month"]).create(
            {**columns, "month": "date"}
        )
        self._keys, self._time = keys, time

    def read(self) -> DataFrame:
        return self.table.read().drop("month")

    def in_months_of(self, df: DataFrame, *time_columns: Column | str) -> DataFrame:
        """Read only the partitions for months that occur in any of the ``time_columns`` of ``df``."""
        months = collect_partition_months(df, *time_columns)
        month_col = col("month")
        partition_filter = month_col.isin([month for month in months if month])
        return self.table.read(
            partition_filter | month_col.isNull()
            if None in months
            else partition_filter
        ).drop("month")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not in the table yet. Duplicates within ``df`` are not removed."""
        return unseen(df, self.in_months_of(df, self._time), *self._keys)

    def add(self, unseen_df: DataFrame, bookmark: Bookmark) -> None:
        self.table.append(
            unseen_df.withColumn("month", month_of(self._time)), bookmark
        ).fold()
