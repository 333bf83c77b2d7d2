"""Exact ranks, running totals and percentiles without sorting a whole table or group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.money import coalesce_zero
from tillhouse.session import materialize


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each weight's inclusive running total, and its group total as ``<name>_overall``.

    A weight of 1 gives row numbers. ``order_by`` must have no ties. Rows are range-partitioned roughly evenly,
    each partition is summed independently, and only the partition totals are accumulated across partitions.
    """
    weighted = df.withColumns(
        {**weights, "_group": struct(lit(0).alias("_all"), *group_cols)}
    )
    # Materialize because range boundaries are sampled and must be identical for both uses below.
    partitioned = materialize(
        weighted.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*[F.sum(name).alias(name) for name in weights])
        .select(
            "_group",
            "_range",
            struct(
                *[F.sum(name).over(preceding_ranges).alias(name) for name in weights]
            ).alias("_before"),
            *[
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in weights
            ],
        )
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumns(
            {name: F.sum(name).over(running_window) for name in weights}
        )
        .join(offsets, ["_group", "_range"])
        .withColumns(
            {name: col(name) + coalesce_zero(col("_before")[name]) for name in weights}
        )
        .drop("_group", "_range", "_before")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1."""
    return running_totals(df, order_by, {name: lit(1)}).drop(f"{name}_overall")


def distribution(df: DataFrame, value: Column, group_cols: Sequence[str]) -> DataFrame:
    """Return a cumulative frequency table with one row per group and distinct non-null ``value``.

    ``frequency`` is the value's row count, ``position`` is the cumulative count in ascending order, and
    ``position_overall`` is the number of values in the group.
    """
    frequencies = (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value.alias("value"))
        .agg(count("*").alias("frequency"))
    )
    return running_totals(
        frequencies, ["value"], {"position": col("frequency")}, group_cols
    )


def value_at(position: Column) -> Column:
    """Aggregate a ``distribution`` to the value at the 1-based ``position``."""
    return F.min(when(col("position") >= position, col("value")))


def percentile(percent: int) -> Column:
    """Aggregate a ``distribution`` to the given percentile using the nearest-rank method."""
    return value_at(
        call_function("div", col("position_overall") * percent + 99, lit(100))
    )


def median() -> Column:
    """Aggregate a ``distribution`` to its median, averaging the two middle values if the count is even."""
    return (percentile(50) + value_at(shiftright("position_overall", 1) + 1)) / 2
