"""Distributed duplicate detection: tell each partition which of its hashes repeat, for about two bytes per hash.

Each block of a partition truncates its hashes to fingerprints, sorts them, and sends the Golomb-coded deltas to
the owners of their ranges. An owner replies with a bitmap in message order. Replies are written to the shared
folder by partition and read during a second pass over the same rows, so the rows are never shuffled.

A terabyte-scale corpus has more owners than a block has fingerprints, so per-message overhead would far exceed the
payload. Above ``FAN_OUT`` owners, blocks therefore send wide ranges to relays, which merge them, split them into
narrower ranges, and later route the replies back. This keeps messages large and gives each task an owner-sized load.

See Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data Problems" (2013).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillhouse import storage
from tillhouse.llm import golomb
from tillhouse.llm.arrays import lengths_to_offsets, pack_bits, unpack_bits
from tillhouse.llm.blocks import blocks
from tillhouse.session import (
    materialize,
    shared_folder,
    short_lived_steps,
    shuffle_partitions,
)

# At most one unique hash in 2**SPARE_BITS is falsely reported as a duplicate. There are no false negatives.
SPARE_BITS = 8
HASHES_PER_OWNER = 2_000_000
FAN_OUT = 2048
# A relay's id is the ``owner`` of its incoming messages and the ``partition`` of its outgoing messages.
MESSAGE_SCHEMA = "partition int, block long, owner int, gaps binary, repeats binary"
REPLY_SCHEMA = "partition int, block long, owner int, size int, bitmap binary"


class Replies:
    """Reader for the owners' replies, used inside second-pass tasks."""

    def __init__(self, uri: str, fingerprint_bits: int, reply_bits: int):
        self._uri = uri
        self._fingerprint_bits = fingerprint_bits
        self._reply_bits = reply_bits
        self._inbox: dict[int, dict[int, dict]] | None = None

    def commonness(self, hashes: np.ndarray) -> np.ndarray | None:
        """Return ``ceil(log2(corpus count))`` for each hash in a block; 0 means unique.

        Blocks are identified by content. Returns None if there is no reply for the block because Spark
        partitioned the rows differently in this pass.
        """
        if not len(hashes):
            return np.zeros(0, np.uint8)
        fingerprints, inverse = np.unique(
            _truncate_hashes(hashes, self._fingerprint_bits), return_inverse=True
        )
        by_owner = self._open_inbox().get(_block_id(fingerprints))
        return (
            None
            if by_owner is None
            else _decode_replies(by_owner.values(), self._reply_bits)[inverse]
        )

    def _open_inbox(self) -> dict[int, dict[int, dict]]:
        if self._inbox is None:
            filesystem, root = FileSystem.from_uri(self._uri)
            selector = FileSelector(
                f"{root}/partition={TaskContext.get().partitionId()}",
                allow_not_found=True,
            )
            self._inbox = {}
            for file in filesystem.get_file_info(selector):
                if file.extension == "parquet":
                    for reply in (
                        pq.ParquetFile(file.path, filesystem=filesystem)
                        .read(use_threads=False)
                        .to_pylist()
                    ):
                        self._inbox.setdefault(reply["block"], {})[
                            reply["owner"]
                        ] = reply
        return self._inbox


@contextmanager
def exchange(
    values: DataFrame,
    hashes_of: Callable[[pa.LargeBinaryArray], np.ndarray],
    expected: int,
    reply_bits: int = 1,
) -> Iterator[Replies]:
    """Exchange the unsigned 64-bit hashes that ``hashes_of`` computes for each block of a single binary column.

    ``expected`` is the approximate hash count, used to size the fingerprints and owner ranges. One reply bit gives
    a duplicate bitmap; more bits also encode hash frequency. The replies are available until the context exits.
    """
    spark = values.sparkSession
    bits = min(max(expected.bit_length() + SPARE_BITS, 24), 56)
    n_owners = max(shuffle_partitions(spark), -(-expected // HASHES_PER_OWNER))
    hops = _plan_hops(bits, n_owners)

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        for block_idx, block in enumerate(blocks(batch.column(0) for batch in batches)):
            fingerprints, counts = np.unique(
                _truncate_hashes(hashes_of(block), bits), return_counts=True
            )
            yield hops[0].messages(
                fingerprints, counts, partition, turn=hash((partition, block_idx))
            )

    def build_replies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if received := list(batches):
            yield from _ReceivedMessages(pa.Table.from_batches(received)).answer(
                reply_bits
            ).to_batches()

    messages = values.mapInArrow(build_messages, MESSAGE_SCHEMA)
    with storage.temporary_folder(
        spark, shared_folder(spark), "tillhouse-replies"
    ) as folder:
        with short_lived_steps(spark):
            if len(hops) == 1:
                replies = messages.repartitionById(n_owners, "owner").mapInArrow(
                    build_replies, REPLY_SCHEMA
                )
            else:
                replies = _relay_messages(messages, hops, reply_bits)
            writer = replies.repartition("partition").write.partitionBy("partition")
            writer.parquet(f"{folder}/inbox", compression="zstd")
        yield Replies(storage.arrow_uri(spark, f"{folder}/inbox"), bits, reply_bits)


class _Hop(NamedTuple):
    """One routing step. Each range is shared by a group of ``team_size`` receivers; an owner is a group of one."""

    range_size: int
    team_size: int

    def start_of(self, receiver: int) -> int:
        return receiver // self.team_size * self.range_size

    def messages(
        self, fingerprints: np.ndarray, counts: np.ndarray, sender: int, turn: int
    ) -> pa.RecordBatch:
        """Build one message per range, addressed to the receiver that ``turn`` selects from its group.

        Each fingerprint is sent once with its count, so hot keys do not overload a receiver.
        """
        range_ids, sizes = np.unique(
            fingerprints // self.range_size, return_counts=True
        )
        offsets = lengths_to_offsets(sizes).tolist()
        gaps, repeats = [], []
        for range_id, start, stop in zip(range_ids.tolist(), offsets, offsets[1:]):
            gaps.append(
                golomb.encode(
                    np.diff(
                        fingerprints[start:stop], prepend=range_id * self.range_size
                    )
                )
            )
            repeats.append(golomb.encode(counts[start:stop] - 1))
        return pa.record_batch(
            {
                "partition": np.full(len(range_ids), sender, np.int32),
                "block": np.full(len(range_ids), _block_id(fingerprints), np.int64),
                "owner": (range_ids * self.team_size + turn % self.team_size).astype(
                    np.int32
                ),
                "gaps": pa.array(gaps, pa.binary()),
                "repeats": pa.array(repeats, pa.binary()),
            }
        )


class _ReceivedMessages:
    """All messages for one receiver. ``fingerprints`` holds the distinct values, relative to its range start."""

    def __init__(self, messages: pa.Table):
        decoded = [
            np.cumsum(golomb.decode(gaps)) for gaps in messages["gaps"].to_pylist()
        ]
        self._messages = messages
        self._sizes = [len(fingerprints) for fingerprints in decoded]
        decoded = np.concatenate(decoded)
        self.fingerprints, self._places = np.unique(decoded, return_inverse=True)

    def counts(self) -> np.ndarray:
        partial_counts = np.concatenate(
            [
                golomb.decode(repeats) + 1
                for repeats in self._messages["repeats"].to_pylist()
            ]
        )
        return np.bincount(self._places, partial_counts).astype(np.int64)

    def answer(self, reply_bits: int) -> pa.Table:
        """Build the replies for an owner, whose counts cover the whole corpus."""
        log_counts = np.minimum(np.ceil(np.log2(self.counts())), (1 << reply_bits) - 1)
        return self.replies(log_counts.astype(np.uint8), reply_bits)

    def replies(self, log_counts: np.ndarray, reply_bits: int) -> pa.Table:
        """Build one reply per message from the log count of each distinct fingerprint."""
        by_message = np.split(
            log_counts[self._places], lengths_to_offsets(self._sizes)[1:-1]
        )
        bitmaps = pa.array(
            [pack_bits(values, reply_bits) for values in by_message], pa.binary()
        )
        headers = self._messages.select(["partition", "block", "owner"])
        return headers.append_column(
            "size", pa.array(self._sizes, pa.int32())
        ).append_column("bitmap", bitmaps)


def _plan_hops(bits: int, n_owners: int) -> list[_Hop]:
    """Plan the fewest hops that reach at least ``n_owners`` owners with at most ``FAN_OUT`` receivers per sender."""
    n_hops = max(math.ceil(math.log(n_owners, FAN_OUT)), 1)
    fan_out = math.ceil(n_owners ** (1 / n_hops))
    owner_range_size = -(-(1 << bits) // fan_out**n_hops)
    return [
        _Hop(owner_range_size * fan_out**hops_left, fan_out**hops_left)
        for hops_left in reversed(range(n_hops))
    ]


def _relay_messages(
    messages: DataFrame, hops: list[_Hop], reply_bits: int
) -> DataFrame:
    """Route messages addressed to the first hop's receivers through ``hops`` and return their replies."""

    def forward_messages(received: pa.Table) -> pa.Table:
        merged = _ReceivedMessages(received)
        relay = received["owner"][0].as_py()
        return pa.table(
            hops[1].messages(
                merged.fingerprints + hops[0].start_of(relay),
                merged.counts(),
                relay,
                turn=relay,
            )
        )

    def route_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
        return _ReceivedMessages(received).replies(
            _decode_replies(replies.to_pylist(), reply_bits), reply_bits
        )

    if len(hops) == 1:
        return messages.groupBy("owner").applyInArrow(
            lambda received: _ReceivedMessages(received).answer(reply_bits),
            REPLY_SCHEMA,
        )
    by_relay = materialize(messages).groupBy("owner")
    downstream_replies = _relay_messages(
        by_relay.applyInArrow(forward_messages, MESSAGE_SCHEMA), hops[1:], reply_bits
    )
    return by_relay.cogroup(downstream_replies.groupBy("partition")).applyInArrow(
        route_replies, REPLY_SCHEMA
    )


def _decode_replies(replies: Iterable[dict], reply_bits: int) -> np.ndarray:
    """Decode all replies to a block or relay into one log count per fingerprint, in ascending fingerprint order."""
    sorted_replies = sorted(replies, key=itemgetter("owner"))
    log_counts = [
        unpack_bits(reply["bitmap"], reply_bits, reply["size"])
        for reply in sorted_replies
    ]
    return np.concatenate(log_counts).astype(np.uint8)


def _truncate_hashes(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _block_id(fingerprints: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(fingerprints) >> 1
