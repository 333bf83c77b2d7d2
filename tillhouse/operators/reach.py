"""Item co-occurrence in large baskets, computed with bitmaps instead of enumerating pairs.

Items in exactly the same baskets form an equivalence *class* and have the same neighbours. Items are numbered by
class, so each basket is a sparse bitmap of few words. A class's neighbourhood is the OR of its baskets' bitmaps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_row_number
from tillhouse.session import materialize

# A bitmap tile holds this many times as many items per side as a pair tile, since one word encodes up to 64 items.
TILE_FACTOR = 8


class Reach:
    def __init__(self, members: DataFrame, tile_size: int):
        """Build bitmaps from ``members``, which has one row per ``basket`` and ``item``, with the basket's ``size``."""
        # Two independent hash sums give a fixed-size fingerprint of each item's set of baskets.
        hash_sums = [
            F.sum(xxhash64(lit(seed), "basket").cast("decimal(38,0)")).alias(
                f"sum_{seed}"
            )
            for seed in (1, 2)
        ]
        items = with_row_number(
            members.groupBy("item").agg(*hash_sums),
            ["sum_1", "sum_2", "item"],
            "number",
        )
        self._items = materialize(
            lookup(
                items,
                items.groupBy("sum_1", "sum_2").agg(F.min("number").alias("class")),
                "sum_1",
                "sum_2",
            ).select(
                "item",
                "class",
                (col("number") == col("class")).alias("is_first"),
                shiftright("number", 6).alias("word"),
                expr("shiftleft(1L, int(number % 64))").alias("bit"),
            )
        )
        members = materialize(lookup(members, self._items, "item"))
        n_buckets = ceil(col("size") / (TILE_FACTOR * tile_size))
        all_buckets = explode(sequence(lit(0), n_buckets - 1))

        def hash_bucket(col_name: str) -> Column:
            return pmod(xxhash64(col_name), n_buckets)

        classes = members.filter("is_first").select(
            "basket",
            "class",
            hash_bucket("class").alias("row"),
            all_buckets.alias("column"),
        )
        bitmaps = members.groupBy("basket", "size", "word").agg(
            bit_or("bit").alias("bits")
        )
        bitmaps = bitmaps.select(
            "basket",
            "word",
            "bits",
            all_buckets.alias("row"),
            hash_bucket("word").alias("column"),
        )
        tiles = classes.join(bitmaps.hint("merge"), ["basket", "row", "column"])
        self._reached = materialize(
            tiles.groupBy("class", "word").agg(bit_or("bits").alias("bits"))
        )

    def neighbour_counts(self) -> DataFrame:
        """Return each ``item`` with its number of ``neighbours`` in the indexed baskets."""
        counts = self._reached.groupBy("class").agg(
            (F.sum(bit_count("bits")) - 1).alias("neighbours")
        )
        return lookup(self._items, counts, "class").select("item", "neighbours")

    def without_known(self, pairs: DataFrame) -> DataFrame:
        """Return the item pairs (``a``, ``b``) that do not co-occur in any indexed basket."""
        pairs = lookup(pairs, self._items.select(col("item").alias("a"), "class"), "a")
        pairs = lookup(
            pairs, self._items.select(col("item").alias("b"), "word", "bit"), "b"
        )
        pairs = lookup(pairs, self._reached, "class", "word")
        return pairs.filter(
            coalesce_zero(col("bits").bitwiseAND(col("bit"))) == 0
        ).select("a", "b")
