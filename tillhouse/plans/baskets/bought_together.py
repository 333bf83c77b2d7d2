"""Market basket analysis. A basket is the set of distinct products in an order, regardless of quantity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.pagerank import basket_pagerank
from tillhouse.sources.shop import Shop


def order_baskets(shop: Shop) -> Baskets:
    return Baskets(shop["order_items"], "order_id", "product_id")


def product_pairs(spark: SparkSession, source: str, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with lift and confidence in both directions."""
    baskets = order_baskets(Shop.at(spark, source))
    pairs = baskets.frequent_pairs(min_baskets).toDF(
        "product_a", "product_b", "baskets"
    )
    pairs = lookup(
        pairs, baskets.item_counts().toDF("product_a", "baskets_a"), "product_a"
    )
    pairs = lookup(
        pairs, baskets.item_counts().toDF("product_b", "baskets_b"), "product_b"
    )
    count_ab, count_a, count_b = (
        col(name).cast("double") for name in ("baskets", "baskets_a", "baskets_b")
    )
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        (count_ab / count_a).alias("confidence_ab"),
        (count_ab / count_b).alias("confidence_ba"),
        (count_ab * baskets.count() / (count_a * count_b)).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, source: str, min_baskets: int = 30
) -> DataFrame:
    """Return bundle candidates: all itemsets of two or more products found in at least ``min_baskets`` baskets."""

    def format_itemsets(itemsets: DataFrame) -> DataFrame:
        item_columns = itemsets.drop("baskets").columns
        return itemsets.select(
            concat_ws(",", *item_columns).alias("product_ids"),
            lit(len(item_columns)).alias("set_size"),
            "baskets",
        )

    return union_all(
        map(
            format_itemsets,
            order_baskets(Shop.at(spark, source)).frequent_sets(min_baskets),
        )
    )


def product_rank(
    spark: SparkSession, source: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each product's neighbour count and weighted PageRank in the co-purchase graph."""
    baskets = order_baskets(Shop.at(spark, source))
    ranked = baskets.neighbour_counts().join(
        basket_pagerank(baskets, iterations, damping), "item"
    )
    return ranked.withColumnRenamed("item", "product_id")
