"""Fuzzy matching of strings at edit distance 1, without comparing all pairs that share a blocking key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    equal_null,
    explode,
    expr,
    greatest,
    least,
    left,
    length,
    lit,
    right,
    sequence,
    split,
    struct,
    xxhash64,
    zip_with,
)

# Strings are split into single characters, or into this many segments if they are longer.
MAX_SEGMENTS = 32


def find_one_edit_pairs(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Return pairs of distinct rows with the same ``block_col`` whose texts have a Levenshtein distance of 1.

    Each pair appears once, with its rows as the structs ``a`` and ``b``. Such strings are identical outside one
    segment of the shorter string, so candidates come from a self-join on keys built by deleting each segment
    in turn. This finds every pair without matching strings that merely share a prefix.
    """
    row_hash = xxhash64(block_col, text_col)
    deletion_keys = (
        df.withColumn("surplus", explode(lit([0, 1])))
        .withColumn("length", (length(text_col) - col("surplus")).cast("bigint"))
        .withColumn("stretches", greatest(least("length", lit(MAX_SEGMENTS)), lit(1)))
        .withColumn("stretch", explode(sequence(lit(0), col("stretches") - 1)))
        .select(
            xxhash64(block_col, "length", "stretch", *_split_around_segment(text_col)),
            row_hash,
            "surplus",
        )
    )
    # Shuffle only hashes, then join the strings back to the few candidates for an exact comparison.
    # Force sort-merge joins: Spark's size estimates ignore the explodes, so it would broadcast these inputs.
    candidate_pairs = (
        deletion_keys.toDF("key", "hash_a", "surplus_a")
        .filter(col("surplus_a") == 0)
        .join(deletion_keys.toDF("key", "hash_b", "surplus_b").hint("merge"), "key")
        .filter((col("surplus_b") == 1) | (col("hash_a") < col("hash_b")))
        .select("hash_a", "hash_b")
        .distinct()
    )
    rows_by_hash = df.select(row_hash, struct("*")).hint("merge")
    a = col("a")
    b = col("b")
    return (
        candidate_pairs.join(rows_by_hash.toDF("hash_a", "a"), "hash_a")
        .join(rows_by_hash.toDF("hash_b", "b"), "hash_b")
        .filter((a[block_col] == b[block_col]) & _is_one_edit(a[text_col], b[text_col]))
        .select("a", "b")
    )


def _split_around_segment(text_col: str) -> tuple[Column, Column]:
    """Return the prefix and suffix around one segment, using the boundaries for a string of ``length`` characters."""
    start = expr("length * stretch div stretches")
    end = expr("length * (stretch + 1) div stretches")
    return left(text_col, start), right(text_col, col("length") - end)


def _is_one_edit(a: Column, b: Column) -> Column:
    """Check for one edit by comparing suffixes after the first mismatch. Spark's ``levenshtein`` would be quadratic."""
    first_mismatch = array_position(
        zip_with(split(a, ""), split(b, ""), equal_null), False
    )
    suffix_length = greatest(length(a), length(b)) - first_mismatch
    return (
        (a != b)
        & (F.abs(length(a) - length(b)) <= 1)
        & (right(a, suffix_length) == right(b, suffix_length))
    )
