"""Exact deduplication using a Golomb-coded fingerprint exchange. Only candidate duplicate texts are shuffled."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
)

from tillhouse.llm import fingerprints
from tillhouse.llm.arrays import bytes_and_offsets
from tillhouse.llm.blocks import map_blocks
from tillhouse.llm.corpus import packed
from tillhouse.session import materialize

WHITE_SPACE = " \t\n\v\f\r"
OUTPUT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")
# Salting spreads each duplicate group over up to this many tasks to limit skew.
NUM_SALT_BUCKETS = 4096


def mark_duplicates(docs: DataFrame, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Return ``columns`` for every row, adding ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are equal after removing ASCII whitespace, and ``text_sha256`` is the digest of that
    normalised text. Exactly one row per group is ``kept``: the longest in code points, with ties broken by smallest id.

    Null text is treated as empty, so null, empty and blank texts form one group. Null ids sort last in ties. Identical
    rows are all counted and returned, and at most one of them is kept. Output columns replace input columns with the
    same names, and empty input gives empty output.
    """
    flagged = flag_duplicate_candidates(
        docs, packed(docs.select(*columns), *OUTPUT_COLUMNS)
    )
    unique = flagged.filter(col("suspect_text").isNull()).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    verified = _verify_candidates(flagged.filter(col("suspect_text").isNotNull()))
    return unique.select("row.*", *OUTPUT_COLUMNS).union(
        verified.select("row.*", *OUTPUT_COLUMNS)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``mark_duplicates``, preserving the input columns."""
    wrapped = docs.select("doc_id", "text", packed(docs).alias("original"))
    return mark_duplicates(wrapped, ["original"]).filter("kept").select("original.*")


def flag_duplicate_candidates(docs: DataFrame, payload: Column) -> DataFrame:
    """Flag candidate duplicates by fingerprint exchange. ``suspect_text`` is null for rows with a unique fingerprint.

    The result is materialized so that the unique and candidate branches read the same flags.
    """
    digests = docs.select(
        payload.alias("row"),
        "doc_id",
        "text",
        sha2(_remove_whitespace(col("text")), 256).alias("text_sha256"),
    )
    hashes = unhex(substring("text_sha256", 1, 16))
    with fingerprints.exchange(
        digests.select(hashes), _as_uint64, docs.count()
    ) as replies:

        def flag_block(block: pa.Array) -> dict:
            repeated = replies.commonness(_as_uint64(block))
            return {
                "suspect": (
                    np.ones(len(block), bool) if repeated is None else repeated > 0
                )
            }

        candidate_text = when(
            map_blocks(hashes, flag_block, "suspect boolean")["suspect"],
            coalesce("text", lit("")),
        )
        flagged = digests.withColumns(
            {
                "suspect_text": candidate_text,
                "row_no": monotonically_increasing_id(),
                "salt": spark_partition_id() % NUM_SALT_BUCKETS,
            }
        )
        return materialize(flagged.drop("text"), compression="zstd")


def _remove_whitespace(text: Column) -> Column:
    return reduce(
        lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, coalesce(text, lit(""))
    )


def _as_uint64(hashes: pa.Array) -> np.ndarray:
    return bytes_and_offsets(hashes)[0].view(np.uint64)


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Confirm duplicates by grouping on the exact normalised text, pre-aggregating per partition before the shuffle."""
    sort_key = struct(
        (-length("suspect_text")).alias("shortness"),
        col("doc_id").isNull().alias("has_no_id"),
        "doc_id",
        "row_no",
    )
    candidates = candidates.select(
        "row",
        "salt",
        "text_sha256",
        _remove_whitespace(col("suspect_text")).alias("squeezed"),
        sort_key.alias("rank"),
    )
    salted_keys = ["text_sha256", "squeezed", "salt"]
    window = Window.partitionBy("text_sha256", "squeezed")
    group_stats = (
        candidates.groupBy(*salted_keys)
        .agg(F.min("rank").alias("best"), count("*").alias("size"))
        .select(
            *salted_keys,
            F.min("best").over(window).alias("best"),
            F.sum("size").over(window).alias("size")
        )
    )
    return candidates.join(group_stats, salted_keys).withColumns(
        {
            "keep_id": col("best.doc_id"),
            "group_size": col("size"),
            "kept": col("rank.row_no") == col("best.row_no"),
        }
    )
