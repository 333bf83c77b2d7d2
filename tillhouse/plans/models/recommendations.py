"""Product recommendations based on the purchases of similar customers.

Implicit matrix factorisation embeds each customer, and k-means groups the embeddings into taste clusters. Each
cluster ranks every product its customers have bought. Customers get the top-ranked products they have not bought,
with shop-wide best sellers as a fallback. All purchases are used, without enumerating product pairs.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
)

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.joins import lookup
from tillhouse.operators.layout import task_count
from tillhouse.operators.ranking import running_totals
from tillhouse.plans.sales import facts
from tillhouse.session import enable_checkpoints, materialize
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.shop import Shop

TASTE_CLUSTERS = 48
FACTORS = 32
PASSES = 6
CONFIDENCE = 10.0
REGULARISATION = 1.0
MAX_BLOCK_PURCHASES = 4_000_000
RANKS_PER_TASK = 10_000
PAIR_KEYS = ["customer_id", "product_id"]


def assign_taste_clusters(purchases: DataFrame, tastes: int) -> DataFrame:
    """Return each ``customer_id`` with its cluster (``taste``) and number of purchased products (``owned``)."""
    customers = purchases.groupBy("customer_id").agg(count("*").alias("owned"))
    if not (n_purchases := purchases.count()):
        return customers.withColumn("taste", lit(0))
    # ALS requires 32-bit ids. Hash collisions are rare and only cause the affected ids to share latent factors.
    ratings = purchases.select(
        F.hash("customer_id").alias("user"), F.hash("product_id").alias("item")
    )
    # Use a few large blocks, since each iteration copies the factors to every block that needs them.
    n_blocks = task_count(purchases.sparkSession, n_purchases, MAX_BLOCK_PURCHASES)
    als = ALS(
        rank=FACTORS,
        maxIter=PASSES,
        implicitPrefs=True,
        alpha=CONFIDENCE,
        regParam=REGULARISATION,
    )
    # Checkpointing frees the user factor copies immediately; item factor copies are left to Spark's ContextCleaner.
    enable_checkpoints(purchases.sparkSession)
    als.setCheckpointInterval(1)
    factors = (
        als.setNumBlocks(n_blocks)
        .setSeed(0)
        .fit(ratings.withColumn("rating", lit(1.0)))
        .userFactors
    )
    normalizer = Normalizer(inputCol="factors", outputCol="features")
    embeddings = materialize(
        normalizer.transform(
            factors.select("id", array_to_vector("features").alias("factors"))
        )
    )
    # Spark's k-means fails unless it is initialised with k distinct points.
    points = embeddings.select("features").distinct()
    if (tastes := points.limit(tastes).count()) < 2:
        return customers.withColumn("taste", lit(0))
    clustered = (
        KMeans(k=tastes, initMode="random", predictionCol="taste", seed=0)
        .fit(points)
        .transform(embeddings)
    )
    return lookup(
        customers.withColumn("id", F.hash("customer_id")),
        clustered.select("id", "taste"),
        "id",
    ).drop("id")


def _generate_candidates(
    purchases: DataFrame, customers: DataFrame, places: int
) -> DataFrame:
    """Return enough top-ranked products per customer to leave ``places`` after excluding past purchases.

    Both inputs must have a ``taste`` column. The result includes each product's ``rank`` within that cluster.
    """
    buyer_counts = purchases.groupBy("taste", "product_id").count()
    ranking = running_totals(
        buyer_counts, [desc("count"), "product_id"], {"rank": lit(1)}, ["taste"]
    )
    max_rank = col("owned") + places
    chunk_start = col("first")
    candidate_ranks = (
        customers.withColumn(
            "first", explode(sequence(lit(1), max_rank, lit(RANKS_PER_TASK)))
        )
        .repartition("customer_id", "first")
        .withColumn(
            "rank",
            explode(
                sequence(chunk_start, least(chunk_start + RANKS_PER_TASK - 1, max_rank))
            ),
        )
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast candidate_ranks.
    return lookup(
        candidate_ranks, ranking.hint("merge"), "taste", "rank", how="inner"
    ).select(*PAIR_KEYS, "rank")


def _top_k_per_customer(candidates: DataFrame, places: int) -> DataFrame:
    """Keep the top ``places`` per customer. Spark also limits pre-shuffle, so no task sorts all of their rows."""
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    )
    return candidates.select(
        "customer_id", rank.alias("place"), "product_id", "score"
    ).filter(col("place") <= places)


def recommend(lines: DataFrame, places: int, tastes: int = TASTE_CLUSTERS) -> DataFrame:
    """Recommend products each customer has not bought, given order lines with ``customer_id`` and ``product_id``.

    The score is the reciprocal rank within the customer's cluster, or the negated rank for best-seller fallbacks.
    """
    purchases = materialize(lines.select(*PAIR_KEYS).distinct())
    customers = materialize(assign_taste_clusters(purchases, tastes))
    candidates = _generate_candidates(
        lookup(purchases, customers.hint("merge"), "customer_id"), customers, places
    )
    unpurchased = candidates.join(purchases.hint("merge"), PAIR_KEYS, "left_anti")
    cluster_recs = materialize(
        _top_k_per_customer(unpurchased.withColumn("score", 1 / col("rank")), places)
    )
    needs_fallback = customers.join(
        cluster_recs.filter(col("place") == places), "customer_id", "left_anti"
    )
    if needs_fallback.isEmpty():
        return cluster_recs
    fallback = _generate_candidates(
        *(df.withColumn("taste", lit(0)) for df in (purchases, needs_fallback)), places
    )
    fallback = fallback.join(
        purchases.union(cluster_recs.select(*PAIR_KEYS)), PAIR_KEYS, "left_anti"
    )
    return _top_k_per_customer(
        cluster_recs.drop("place").union(fallback.select(*PAIR_KEYS, -col("rank"))),
        places,
    )


def recommend_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: str = "2024-04-01",
    places: int = 10,
    tastes: int = TASTE_CLUSTERS,
) -> DataFrame:
    """Write each customer's top ``places`` products not bought before ``cutoff`` to ``recommendations``."""
    shop = Shop.at(spark, source)
    past_orders = facts.orders(shop).filter(
        col("created_at") < timestamp_literal(cutoff)
    )
    lines = (
        lookup(shop["order_items"], past_orders, "order_id", how="inner")
        .select(*PAIR_KEYS)
        .dropna()
    )
    return (
        Warehouse(spark, target)
        .table("recommendations")
        .replace(recommend(lines, places, tastes))
        .read()
    )
