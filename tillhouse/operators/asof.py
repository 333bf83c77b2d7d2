"""As-of joins: match each row to the timestamp of the nearest event with the same key.

A range join would pair every row with every event for its key. Instead, rows and events are sorted into one
timeline per key in a single shuffle. The few hot keys too large for one task are also partitioned by day.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, desc_nulls_first

from tillhouse.functions.times import day_of
from tillhouse.operators.joins import semi_join_null_safe, lookup, not_among, union_all
from tillhouse.session import materialize

# A key with more rows and events than this is treated as a hot key and split across tasks.
BUSY_ROWS = 50_000


def latest_at_or_before(
    rows: DataFrame, time: str, events: DataFrame, event_time: str, key: str
) -> DataFrame:
    """Add ``event_time`` from the latest event at or before each row's ``time``, or null if there is none."""
    return _SearchDirection(key, time, event_time, F.max, asc_nulls_first).run(
        rows, events
    )


def earliest_at_or_after(
    rows: DataFrame, time: str, events: DataFrame, event_time: str, key: str
) -> DataFrame:
    """Add ``event_time`` from the earliest event at or after each row's ``time``, or null if there is none."""
    return _SearchDirection(key, time, event_time, F.min, desc_nulls_first).run(
        rows, events
    )


@dataclass(frozen=True)
class _SearchDirection:
    """A backward or forward as-of join that sorts by ``order`` and aggregates preceding events with ``nearest``."""

    key: str
    time: str
    event_time: str
    nearest: Callable[[str], Column]
    order: Callable[[str], Column]

    def run(self, rows: DataFrame, events: DataFrame) -> DataFrame:
        events = events.select(
            self.key, col(self.event_time).alias(self.time), self.event_time
        ).dropna()
        timeline = union_all([rows, events]).withColumn(
            "_is_row", col(self.event_time).isNull()
        )
        hot_keys = materialize(
            timeline.groupBy(self.key).count().filter(col("count") > BUSY_ROWS)
        )
        if hot_keys.isEmpty():
            result = self._walk(timeline, self.key)
        else:
            non_hot_rows = self._walk(not_among(timeline, hot_keys, self.key), self.key)
            hot_matches = self._walk_by_day(
                semi_join_null_safe(timeline, hot_keys, self.key)
            )
            result = union_all(
                [
                    non_hot_rows,
                    lookup(
                        semi_join_null_safe(rows, hot_keys, self.key),
                        hot_matches,
                        self.key,
                        self.time,
                    ),
                ]
            )
        return result.select(*rows.columns, self.event_time)

    def _walk(self, timeline: DataFrame, *partition_cols: str) -> DataFrame:
        """Return the timeline's non-event rows, each with the nearest event time in its window partition."""
        events_first = Window.partitionBy(*partition_cols).orderBy(
            self.order(self.time), "_is_row"
        )
        running_window = events_first.rowsBetween(Window.unboundedPreceding, 0)
        return timeline.withColumn(
            self.event_time, self.nearest(self.event_time).over(running_window)
        ).filter("_is_row")

    def _walk_by_day(self, timeline: DataFrame) -> DataFrame:
        """Return the match per key and timestamp. Each window covers one day's distinct times or one row per day."""
        timestamps = (
            timeline.filter(col(self.time).isNotNull())
            .select(
                self.key,
                self.time,
                self.event_time,
                "_is_row",
                day_of(self.time).alias("_day"),
            )
            .distinct()
        )
        preceding_days = (
            Window.partitionBy(self.key)
            .orderBy(self.order("_day"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        daily_carryover = (
            timestamps.groupBy(self.key, "_day")
            .agg(self.nearest(self.event_time).alias("_carried"))
            .withColumn("_carried", self.nearest("_carried").over(preceding_days))
        )
        return (
            self._walk(timestamps, self.key, "_day")
            .join(daily_carryover, [self.key, "_day"])
            .select(
                self.key,
                self.time,
                coalesce(self.event_time, "_carried").alias(self.event_time),
            )
        )
