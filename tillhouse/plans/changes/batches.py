"""Find unprocessed loads so that a job can catch up in batches and resume after an interruption.

A load can arrive in parts or out of order, so a high-water mark on ``loaded_at`` cannot track progress. Instead, a job
checkpoints *load counts*: the number of rows consumed from each source table per ``loaded_at`` hour. The checkpoint
grows with the time range covered, not with data volume.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit

from tillhouse.functions.times import EPOCH, timestamp_literal, seconds_between
from tillhouse.operators.joins import not_among, union_all
from tillhouse.sinks.warehouse import Table, Warehouse

LoadCounts = dict[str, list[int]]


@dataclass(frozen=True)
class LoadPeriod:
    """A batch of loads, defined by ``spans``: inclusive ranges of hours since the Unix epoch.

    ``tally`` holds the load counts for these hours only. ``is_partly_seen`` is true if rows from any of them were
    already consumed. ``is_late`` is true if any of them is at or before the latest consumed hour.
    """

    spans: list[tuple[int, int]]
    tally: LoadCounts
    is_partly_seen: bool
    is_late: bool

    def holds(self) -> Column:
        def hour_sql(hour: int) -> str:
            return f"timestampadd(HOUR, {hour}, TIMESTAMP_NTZ'{EPOCH}')"

        filters = (
            f"loaded_at >= {hour_sql(first)} AND loaded_at < {hour_sql(last + 1)}"
            for first, last in self.spans
        )
        return expr(" OR ".join(filters))

    def of(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.holds())


def count_loads(tables: Sequence[DataFrame]) -> LoadCounts:
    """Count the rows currently in each table per ``loaded_at`` hour."""
    load_times = union_all(
        df.select("loaded_at", lit(index).alias("table"))
        for index, df in enumerate(tables)
    )
    hour = floor(seconds_between(timestamp_literal(EPOCH), col("loaded_at")) / 3600)
    table_counts = [
        F.sum((col("table") == index).cast("int") * col("count"))
        for index in range(len(tables))
    ]
    hourly_counts = (
        load_times.dropna()
        .groupBy("loaded_at", "table")
        .count()
        .groupBy(hour)
        .agg(*table_counts)
        .collect()
    )
    return {str(hour): counts for hour, *counts in sorted(hourly_counts)}


def get_consumed_counts(table: Table) -> LoadCounts:
    """Return the load counts from the table's bookmark, which is committed together with its rows."""
    bookmark = table.mark()
    return bookmark if isinstance(bookmark, dict) else {}


def load_periods(
    tables: Sequence[DataFrame], batches: int, consumed: LoadCounts | None = None
) -> Iterator[LoadPeriod]:
    """Yield up to ``batches`` periods, oldest first, covering the hours that are new or whose row counts changed."""
    current, consumed = count_loads(tables), consumed or {}
    pending = [hour for hour, counts in current.items() if counts != consumed.get(hour)]
    for index in range(batches):
        if hours := pending[
            -(-len(pending) * index // batches) : -(
                -len(pending) * (index + 1) // batches
            )
        ]:
            load_counts = {hour: current[hour] for hour in hours}
            runs = [
                list(map(int, run))
                for in_batch, run in groupby(current, load_counts.__contains__)
                if in_batch
            ]
            is_late = any(int(hour) >= runs[0][0] for hour in consumed)
            yield LoadPeriod(
                [(run[0], run[-1]) for run in runs],
                load_counts,
                not load_counts.keys().isdisjoint(consumed),
                is_late,
            )


def quarantine_null_ids(rows: DataFrame, warehouse: Warehouse, name: str) -> None:
    """Append rows with a null id to ``<name>_quarantine``, skipping those already quarantined."""
    table = warehouse.table(f"{name}_quarantine")
    rejected = rows.filter(col("id").isNull())
    if table.exists():
        rejected = not_among(rejected, table.read(), *rows.columns)
    table.append(rejected.hint("rebalance"))
