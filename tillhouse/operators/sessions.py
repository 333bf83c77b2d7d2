"""Sessionization: group each key's events into sessions, starting a new one when the inactivity gap is exceeded."""

from collections.abc import Iterable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.times import window_start


def to_spans(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    count_exprs: Mapping[str, Column],
) -> DataFrame:
    """Pre-aggregate events into one span per key and tumbling window, with the aggregates in ``count_exprs``.

    The window length equals the gap, so events in one window always belong to the same session. The number of
    spans per key is therefore bounded by the number of windows, regardless of its event count.
    """
    return (
        events.groupBy(key, window_start(col(time_col), gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, count_cols: Iterable[str]
) -> DataFrame:
    """Merge spans or sessions that overlap or are at most ``gap`` apart, numbering them per key in ``session_no``."""
    key_window = Window.partitionBy(key).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("session_start") - max_previous_end <= lit(gap)
    return (
        spans.withColumn("_opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("_opens").over(key_window))
        .groupBy(key, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
    )
