"""Exact item co-occurrence counts and frequent itemsets for baskets of any size.

Enumerating a basket's pairs is quadratic in its size, so the cost is bounded in two ways. The few largest
baskets are never enumerated: each item has a bitmask with one bit per such basket, and their contribution to a
count is computed from the bitmasks. Any other large basket is split into bounded tiles spread across tasks.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillhouse.functions.money import coalesce_zero, total
from tillhouse.operators.joins import lookup
from tillhouse.operators.layout import preaggregate_hot_keys, repartition_by_size
from tillhouse.operators.reach import Reach
from tillhouse.session import materialize

LARGE_BASKET_SIZE = 500
TILE_SIZE = 200
# Number of bits in a long, excluding the sign bit.
MAX_LARGE_BASKETS = 63
# Maximum number of frequent items or itemsets to broadcast during candidate generation.
BROADCAST_SETS = 2_000_000


class Baskets:
    """The sets of distinct non-null items per non-null basket."""

    def __init__(
        self,
        rows: DataFrame,
        basket: str,
        item: str,
        giant_size: int = LARGE_BASKET_SIZE,
        tile_size: int = TILE_SIZE,
    ):
        self._giant_size = giant_size
        self._tile_size = tile_size
        members = rows.select(col(basket).alias("basket"), col(item).alias("item"))
        members = members.filter(col("basket").isNotNull() & col("item").isNotNull())
        preaggregated = preaggregate_hot_keys(
            members, members.select("basket"), lambda hot_rows: hot_rows.distinct()
        )
        size = F.count("*").over(Window.partitionBy("basket"))
        self.members = materialize(
            repartition_by_size(preaggregated, members.count(), "basket")
            .distinct()
            .withColumn("size", size)
        )

    def count(self) -> int:
        """Return the number of baskets, derived from the member count for each basket size."""
        counts_by_size = self.members.groupBy("size").count()
        return counts_by_size.agg(total(expr("count div size"))).first()[0]

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        return self._item_counts

    @cached_property
    def _item_counts(self) -> DataFrame:
        return materialize(
            self.members.groupBy("item").agg(F.count("*").alias("baskets"))
        )

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return the pairs ``item_1`` < ``item_2`` found in at least ``min_support`` baskets, with their counts."""
        return next(
            self._levels(
                min_support,
            )
        )

    def frequent_sets(self, min_support: int) -> list[DataFrame]:
        """Like ``frequent_pairs``, but return one DataFrame per itemset size, from two up to the largest possible."""
        levels = []
        for itemsets in self._levels(
            min_support,
        ):
            levels.append(itemsets)
            # Apriori property: an itemset of the next size is frequent only if all of its subsets are.
            if len(itemsets.take(len(levels) + 2)) < len(levels) + 2:
                break
        return levels

    def neighbour_counts(self) -> DataFrame:
        """Return each ``item`` that co-occurs with another, with its number of distinct ``neighbours``."""
        # Bitmaps only help for large baskets. In smaller ones, most items occupy a separate bitmap word.
        is_small = col("size") <= self._giant_size
        pairs, n_pairs = self._pairs(self.members.filter(is_small), [], "a", "b")
        pairs = repartition_by_size(
            pairs.select("a", "b"), n_pairs, "a", "b"
        ).distinct()
        bitmap_index = Reach(self.members.filter(~is_small), self._tile_size)
        endpoints = bitmap_index.without_known(pairs).select(
            explode(array("a", "b")).alias("item"), lit(1)
        )
        return (
            bitmap_index.neighbour_counts()
            .union(endpoints)
            .groupBy("item")
            .agg(F.sum("neighbours").alias("neighbours"))
        )

    def _levels(self, min_support: int) -> Iterator[DataFrame]:
        """Yield frequent itemsets by size, building each from two itemsets of the previous size in the same basket."""
        # Exclude fewer than min_support baskets, so every frequent itemset occurs in at least one remaining basket.
        members, bitmasks = self._set_giants_aside(
            min(min_support - 1, MAX_LARGE_BASKETS)
        )
        frequent_items = self.item_counts().filter(col("baskets") >= min_support)
        # Pruning infrequent items does not affect the result and is not worth shuffling all members by item.
        if frequent_items.count() <= BROADCAST_SETS:
            members = lookup(
                members, broadcast(frequent_items), "item", how="left_semi"
            )
        pairs = None
        for size in count(2):
            *prefix, first_col, second_col = items = [
                f"item_{position}" for position in range(1, size + 1)
            ]
            candidates, n_candidates = self._pairs(
                members, prefix, first_col, second_col
            )
            if pairs is not None:
                candidates = materialize(
                    _filter_candidates(candidates, pairs.toDF(first_col, second_col))
                )
                n_candidates = candidates.count()
            # Most candidates occur only once, so map-side aggregation would just waste memory.
            support_counts = (
                repartition_by_size(candidates, n_candidates, *items)
                .groupBy(*items)
                .agg(F.count("*").alias("baskets"))
            )
            if bitmasks is not None:
                total_support = (col("baskets") + col("shared_giants")).alias("baskets")
                support_counts = _with_shared_large_baskets(
                    support_counts, items, bitmasks
                ).select(*items, total_support)
            frequent_itemsets = materialize(
                support_counts.filter(col("baskets") >= min_support)
            )
            yield frequent_itemsets
            pairs = frequent_itemsets.select(*items) if pairs is None else pairs
            extendable = _filter_candidates(
                candidates, frequent_itemsets.select(*items)
            )
            members = materialize(extendable.withColumnRenamed(second_col, "item"))

    def _set_giants_aside(self, max_baskets: int) -> tuple[DataFrame, DataFrame | None]:
        """Split off the largest baskets, returning the remaining members and per-item ``bits`` (None if no split)."""
        large_baskets = (
            self.members.filter(col("size") > self._giant_size)
            .select("basket", "size")
            .distinct()
        )
        largest_ids = [
            row.basket
            for row in large_baskets.orderBy(desc("size"), "basket").take(max_baskets)
        ]
        if not largest_ids:
            return self.members, None
        in_largest = col("basket").isin(largest_ids)
        bit = coalesce(
            *[
                when(col("basket") == basket_id, 1 << position)
                for position, basket_id in enumerate(largest_ids)
            ]
        )
        bitmasks = (
            self.members.filter(in_largest)
            .groupBy("item")
            .agg(bit_or(bit.cast("bigint")).alias("bits"))
        )
        return self.members.filter(~in_largest), materialize(bitmasks)

    def _pairs(
        self, members: DataFrame, prefix: Sequence[str], first_col: str, second_col: str
    ) -> tuple[DataFrame, int]:
        """Return the item pairs ``first_col`` < ``second_col`` per basket and ``prefix``, and the total pair count.

        Tiles are materialized as item lists, so their pairs can be enumerated repeatedly without a join.
        """
        group_cols = ["basket", "size", *prefix]
        n_buckets = ceil(col("size") / self._tile_size)
        members = members.filter(col("size") >= len(prefix) + 2)
        # Hash each basket's items into buckets (usually just one). A tile pairs a bucket with another or with itself.
        bucket = pmod(xxhash64("item"), n_buckets)
        other_bucket = col("other_part")
        tiled = members.withColumn(
            "other_part", explode(sequence(lit(0), n_buckets - 1))
        ).select(
            *group_cols,
            "item",
            least(bucket, other_bucket).alias("row"),
            greatest(bucket, other_bucket).alias("column"),
            (bucket <= other_bucket).alias("in_row"),
        )
        keys = [*group_cols, "row", "column"]
        is_diagonal = col("row") == col("column")
        n_row_items = col("in_row")
        n_column_items = F.size("items") - col("in_row")
        n_pairs = when(is_diagonal, expr("in_row * (in_row - 1) div 2")).otherwise(
            n_row_items * n_column_items
        )
        tiles = materialize(
            _build_tiles(
                repartition_by_size(
                    tiled, members.agg(total(n_buckets)).first()[0], *keys
                ),
                keys,
            ).filter(n_pairs > 0)
        )
        paired_items = when(is_diagonal, F.slice("items", 1, "place")).otherwise(
            F.slice("items", n_row_items + 1, n_column_items)
        )
        # Size the partitions by pair count, since tiles are far smaller than the pairs they explode into.
        total_pairs = tiles.agg(total(n_pairs)).first()[0]
        pairs = (
            repartition_by_size(tiles, total_pairs, *keys)
            .select(
                "*", posexplode(F.slice("items", 1, n_row_items)).alias("place", "item")
            )
            .select(*group_cols, "item", explode(paired_items).alias("partner"))
            .select(
                *group_cols,
                least("item", "partner").alias(first_col),
                greatest("item", "partner").alias(second_col),
            )
        )
        return pairs, total_pairs


def _build_tiles(tiled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each tile's ``items`` into a list whose first ``in_row`` entries come from the tile's row bucket.

    ``tiled`` must be in bounded partitions by ``keys``. Arrow builds many short lists faster than ``collect_list``.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            rows = pa.Table.from_batches(partition).sort_by([("in_row", "descending")])
            grouped = rows.group_by(keys, use_threads=False).aggregate(
                [("item", "list"), ("in_row", "sum")]
            )
            tiles = grouped.select(keys).append_column("items", grouped["item_list"])
            yield from tiles.append_column(
                "in_row", grouped["in_row_sum"].cast(pa.int64())
            ).to_batches()

    schema = (
        tiled.select(*keys)
        .schema.add("items", ArrayType(tiled.schema["item"].dataType))
        .add("in_row", "long")
    )
    return tiled.mapInArrow(aggregate_partition, schema)


def _filter_candidates(candidates: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Semi-join the candidates to the materialized ``itemsets`` on all of its columns."""
    can_broadcast = itemsets.count() <= BROADCAST_SETS
    return lookup(
        candidates,
        itemsets.hint("broadcast" if can_broadcast else "merge"),
        *itemsets.columns,
        how="left_semi",
    )


def _with_shared_large_baskets(
    itemsets: DataFrame, items: Sequence[str], bitmasks: DataFrame
) -> DataFrame:
    """Add ``shared_giants``, the number of bitmask-encoded large baskets that contain all of a row's items."""
    for item in items:
        itemsets = lookup(itemsets, bitmasks.toDF(item, f"{item}_bits"), item)
    shared_bits = reduce(
        lambda acc, mask: acc.bitwiseAND(mask), [col(f"{item}_bits") for item in items]
    )
    return itemsets.withColumn("shared_giants", coalesce_zero(bit_count(shared_bits)))
