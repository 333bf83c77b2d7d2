"""Iterative message passing between items in the same basket, without reshuffling the baskets.

Baskets are hash-partitioned into *blocks* and items into *owners*. The members of each (block, owner) pair form a tile,
which is packed into arrays once. Each iteration then shuffles one value per distinct tile item to the block and back.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.session import cached, materialize

TILE_SCHEMA = "block int, owner int, items array<{item}>, weights binary, item_places binary, basket_places binary"
ROUTE_SCHEMA = "owner int, items array<{item}>, weights binary, blocks array<int>, places array<binary>"
MESSAGE_SCHEMA = "block int, owner int, values binary"
RECEIVED_SCHEMA = "item {item}, weight bigint, received double"


@contextmanager
def basket_blocks(
    members: DataFrame, blocks: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Pack (``basket``, ``item``) rows into tiles and yield a function that runs one round of message passing.

    The function takes the ``share`` of every ``item``. For each item in ``members``, it returns the number of other
    members across its baskets as ``weight`` and the sum of their shares as ``received``.
    """
    item_type = members.schema["item"].dataType.simpleString()

    def hash_partition_id(col_name: str) -> Column:
        return pmod(xxhash64(col_name), lit(blocks)).cast("int")

    def partition_and_sort(df: DataFrame, key: str) -> DataFrame:
        return df.repartitionById(blocks, key).sortWithinPartitions(key)

    def apply_cogrouped(
        cached_df: DataFrame, messages: DataFrame, key: str, func: Callable, schema: str
    ) -> DataFrame:
        return (
            cached_df.groupBy(key)
            .cogroup(partition_and_sort(messages, key).groupBy(key))
            .applyInArrow(func, schema)
        )

    assigned = members.select(
        hash_partition_id("basket").alias("block"),
        hash_partition_id("item").alias("owner"),
        "basket",
        "item",
    )
    packed = materialize(
        partition_and_sort(assigned, "block")
        .groupBy("block")
        .applyInArrow(_pack_tiles, TILE_SCHEMA.format(item=item_type))
    )
    tiles_by_owner = partition_and_sort(
        packed.drop("item_places", "basket_places"), "owner"
    ).groupBy("owner")
    routing_table = materialize(
        tiles_by_owner.applyInArrow(
            _build_routing_table, ROUTE_SCHEMA.format(item=item_type)
        )
    )
    with cached(
        partition_and_sort(packed.drop("items", "weights"), "block")
    ) as tiles, cached(partition_and_sort(routing_table, "owner")) as routes:
        # Populate the caches first: only then does Spark know their partitioning and avoid reshuffling them.
        tiles.count()
        routes.count()

        def exchange_messages(shares: DataFrame) -> DataFrame:
            sent = apply_cogrouped(
                routes,
                shares.withColumn("owner", hash_partition_id("item")),
                "owner",
                _send,
                MESSAGE_SCHEMA,
            )
            replies = apply_cogrouped(
                tiles, sent, "block", _compute_block_messages, MESSAGE_SCHEMA
            )
            return apply_cogrouped(
                routes,
                replies,
                "owner",
                _receive,
                RECEIVED_SCHEMA.format(item=item_type),
            )

        yield exchange_messages


def _encoded(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the dictionary and the indices into it."""
    encoded = values.combine_chunks().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _deserialize_arrays(serialized: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype) for value in serialized]


def _serialize_arrays(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def _pack_tiles(members: pa.Table) -> pa.Table:
    """Build one block's tiles, encoding each member as indices into the tile's items and the block's baskets."""
    order = pc.sort_indices(members["owner"]).to_numpy()
    baskets, members = _encoded(members["basket"])[1][order], members.drop_columns(
        "basket"
    ).take(order)
    neighbour_counts = np.bincount(baskets) - 1
    starts = np.flatnonzero(np.diff(members["owner"].to_numpy(), prepend=-1))
    basket_indices = np.split(baskets, starts[1:])
    items, item_indices = zip(
        *(
            _encoded(members["item"].slice(start, len(basket_idx)))
            for start, basket_idx in zip(starts, basket_indices)
        )
    )
    return pa.table(
        {
            "block": members["block"].take(starts),
            "owner": members["owner"].take(starts),
            "items": pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, items)]), pa.concat_arrays(items)
            ),
            "weights": _serialize_arrays(
                [
                    np.bincount(item_idx, neighbour_counts[basket_idx])
                    for item_idx, basket_idx in zip(item_indices, basket_indices)
                ]
            ),
            "item_places": _serialize_arrays(item_indices),
            "basket_places": _serialize_arrays(basket_indices),
        }
    )


def _build_routing_table(tiles: pa.Table) -> pa.Table:
    """Build one owner's routing table: its items, their weights, and the indices of the items each block needs."""
    tiles = tiles.sort_by("block")
    items, item_indices = _encoded(pc.list_flatten(tiles["items"]))
    ends = np.cumsum(pc.list_value_length(tiles["items"]).to_numpy())
    list_cols = {
        "items": items,
        "blocks": tiles["block"].combine_chunks(),
        "places": _serialize_arrays(np.split(item_indices, ends[:-1])),
    }
    return pa.table(
        {
            "owner": tiles["owner"][:1],
            "weights": _serialize_arrays(
                [
                    np.bincount(
                        item_indices,
                        np.concatenate(
                            _deserialize_arrays(tiles["weights"], np.float64)
                        ),
                    )
                ]
            ),
            **{
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_cols.items()
            },
        }
    )


def _send(route: pa.Table, shares: pa.Table) -> pa.Table:
    """Build a message from one owner to each of its blocks, containing the shares of that tile's items."""
    owner_shares = (
        shares["share"]
        .take(pc.index_in(pc.list_flatten(route["items"]), shares["item"]))
        .to_numpy()
    )
    values = _serialize_arrays(
        [
            owner_shares[item_idx]
            for item_idx in _deserialize_arrays(
                pc.list_flatten(route["places"]), np.int32
            )
        ]
    )
    owner = pa.repeat(shares["owner"][0], len(values))
    return pa.table(
        {"block": pc.list_flatten(route["blocks"]), "owner": owner, "values": values}
    )


def _compute_block_messages(tiles: pa.Table, sent: pa.Table) -> pa.Table:
    """Build one block's reply to each owner: per item, the sum of the other members' shares in the block's baskets."""
    tiles = tiles.sort_by("owner")
    shares = _deserialize_arrays(sent.sort_by("owner")["values"], np.float64)
    item_indices = _deserialize_arrays(tiles["item_places"], np.int32)
    basket_indices = _deserialize_arrays(tiles["basket_places"], np.int32)
    contributions = [share[item_idx] for share, item_idx in zip(shares, item_indices)]
    basket_totals = np.bincount(
        np.concatenate(basket_indices), np.concatenate(contributions)
    )
    neighbour_sums = [
        np.bincount(item_idx, basket_totals[basket_idx] - share)
        for item_idx, basket_idx, share in zip(
            item_indices, basket_indices, contributions
        )
    ]
    return pa.table(
        {
            "block": tiles["block"],
            "owner": tiles["owner"],
            "values": _serialize_arrays(neighbour_sums),
        }
    )


def _receive(route: pa.Table, replies: pa.Table) -> pa.Table:
    """Sum the replies from all blocks for each of one owner's items."""
    item_indices = np.concatenate(
        _deserialize_arrays(pc.list_flatten(route["places"]), np.int32)
    )
    received = np.bincount(
        item_indices,
        np.concatenate(
            _deserialize_arrays(replies.sort_by("block")["values"], np.float64)
        ),
    )
    (weights,) = _deserialize_arrays(route["weights"], np.float64)
    return pa.table(
        {
            "item": pc.list_flatten(route["items"]),
            "weight": weights.astype(np.int64),
            "received": received,
        }
    )
