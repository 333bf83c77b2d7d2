"""Join and union helpers that stay balanced under key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit


def _join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Equi-join on ``keys`` using a plan that lets adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed partition only if both join inputs come directly from a shuffle. An input that was
    just aggregated by the join key is not reshuffled, which silently disables skew join optimization.
    Joining on a computed copy of its key restores that shuffle. It also gives Spark the input's actual size,
    so it can switch to a broadcast join if the input is small enough.
    """
    key_aliases = {key: f"_joined_{key}" for key in keys}
    other = other.withColumns(
        {alias: greatest(key, key) for key, alias in key_aliases.items()}
    ).drop(*keys)
    condition = [
        col(key).eqNullSafe(col(alias)) if nulls_match else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    return rows.join(other, condition, how).drop(*key_aliases.values())


def lookup(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys``. Null keys never match."""
    return _join(rows, table, keys, how, nulls_match=False)


def lookup_null_safe(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Like ``lookup``, but null keys match each other, as they do in a ``groupBy``."""
    return _join(rows, table, keys, how, nulls_match=True)


def semi_join_null_safe(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``other``, using a null-safe semi join."""
    return lookup_null_safe(
        rows, other.select(*keys).distinct(), *keys, how="left_semi"
    )


def not_among(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` do not occur in ``other``, using a null-safe anti join."""
    return lookup_null_safe(
        rows, other.select(*keys).distinct(), *keys, how="left_anti"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like ``union_all``, but prepend ``label_col`` with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
