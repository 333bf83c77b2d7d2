"""PageRank on the item co-occurrence graph, with edges weighted by the number of shared baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from tillhouse.functions.money import total
from tillhouse.operators.basket_blocks import basket_blocks
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import lookup
from tillhouse.operators.layout import task_count
from tillhouse.session import materialize

# Baskets with up to this many items are aggregated in one task; larger ones are spread across tasks.
WINDOW_ITEMS = 100_000
# For those oversized baskets, broadcast the shares of up to this many items; otherwise use a shuffle join.
BROADCAST_ITEMS = 2_000_000
MEMBERS_PER_TASK = 4_000_000
ITERATIONS_PER_PLAN = 5


def basket_pagerank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Return the PageRank ``score`` of each ``item`` that shares a basket with another. Scores sum to 1.

    Item-to-item edges are never built. Each item contributes a share of its score to its baskets and receives
    the other members' contributions, so an iteration is linear in the number of basket members.
    """
    members = baskets.members.filter(col("size") > 1)
    weight = F.sum(col("size") - 1).alias("weight")
    items = materialize(
        members.groupBy("item").agg(
            weight, count("*").alias("baskets"), F.max("size").alias("size")
        )
    )
    n_items, n_members, has_oversized = items.agg(
        count("*"), total("baskets"), F.max("size") > WINDOW_ITEMS
    ).first()
    uniform_score = 1 / max(n_items, 1)
    scores = items.withColumn("score", lit(uniform_score))
    next_score = (1 - damping) * uniform_score + damping * col("received")
    regular = members.filter(col("size") <= WINDOW_ITEMS)
    oversized = members.filter(col("size") > WINDOW_ITEMS)
    n_blocks = task_count(members.sparkSession, n_members, MEMBERS_PER_TASK)
    with basket_blocks(regular, n_blocks) as exchange_messages:
        for iteration in range(1, iterations + 1):
            shares = scores.select(
                "item", (col("score") / col("weight")).alias("share")
            )
            received = exchange_messages(shares)
            if has_oversized:
                contributions = lookup(
                    oversized,
                    broadcast(shares) if n_items <= BROADCAST_ITEMS else shares,
                    "item",
                )
                sums = [F.sum(name).alias(name) for name in ("weight", "received")]
                received = (
                    received.union(_sum_neighbour_contributions(contributions))
                    .groupBy("item")
                    .agg(*sums)
                )
            scores = received.select("item", "weight", next_score.alias("score"))
            if (
                has_oversized
                or iteration % ITERATIONS_PER_PLAN == 0
                or iteration == iterations
            ):
                scores = materialize(scores)
    return scores.select("item", "score")


def _sum_neighbour_contributions(paid: DataFrame) -> DataFrame:
    """Return each member's item, the number of other members in its basket, and the sum of their shares."""
    with_basket_totals = lookup(
        paid, paid.groupBy("basket").agg(F.sum("share").alias("pot")), "basket"
    )
    return with_basket_totals.select("item", col("size") - 1, col("pot") - col("share"))
