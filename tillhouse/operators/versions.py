"""Deduplication strategies that produce one row per id.

All use aggregations rather than window functions, so rows are partially aggregated before the shuffle and
a heavily skewed id costs no more than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct


def _aggregate_by_id(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    return (
        df.filter(col("id").isNotNull()).groupBy(col("id").alias(key)).agg(*agg_exprs)
    )


def distinct_ids(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null ids in a column named ``key``."""
    return df.filter(col("id").isNotNull()).select(col("id").alias(key)).distinct()


def copies(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return the row count per id (renamed to ``key``), which is the fan-out of a join on that id."""
    return _aggregate_by_id(df, key, count("*").alias(count_col))


def collapse_by_id(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per id (renamed to ``key``) with the maximum non-null value of each column."""
    return _aggregate_by_id(df, key, *[F.max(name).alias(name) for name in columns])


def latest(df: DataFrame, key: str, time_col: str, *columns: str) -> DataFrame:
    """Return the latest record by ``time_col`` for each id (renamed to ``key``).

    Ties are broken by taking the greatest row, comparing ``columns`` from left to right with nulls lowest,
    so the result is deterministic regardless of input order.
    """
    return _aggregate_by_id(
        df, key, F.max(struct(time_col, *columns)).alias("winner")
    ).select(key, "winner.*")
