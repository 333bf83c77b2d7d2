"""Test the fingerprint exchange against exact hash counts, with both direct and multi-hop routing."""

from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import create_df
from tests.support.rows import assert_same_rows
from tillhouse.llm import fingerprints
from tillhouse.llm.arrays import bytes_and_offsets
from tillhouse.llm.blocks import map_blocks

REPLY_BITS = 4
# Set high so that the fingerprints are wide enough to avoid collisions in these tests.
EXPECTED_HASH_COUNT = 2**47


def compute_frequency_levels(spark, hashes: np.ndarray):
    def to_uint64(block):
        return bytes_and_offsets(block)[0].view(np.uint64)

    hashes_df = create_df(
        spark,
        [(hash_value.tobytes(),) for hash_value in hashes],
        "hash binary",
        partitions=5,
    )
    with fingerprints.exchange(
        hashes_df, to_uint64, EXPECTED_HASH_COUNT, REPLY_BITS
    ) as replies:
        frequency = map_blocks(
            col("hash"),
            lambda block: {"level": replies.commonness(to_uint64(block))},
            "level int",
        )
        return spark.createDataFrame(
            hashes_df.select("hash", frequency["level"].alias("level")).toArrow()
        )


@pytest.mark.parametrize(
    "fan_out", [64, 5, 3], ids=["directly", "two hops", "three hops"]
)
def test_every_partition_receives_global_frequency_levels(
    strained_spark, monkeypatch, fan_out
):
    monkeypatch.setattr(fingerprints, "HASHES_PER_OWNER", EXPECTED_HASH_COUNT // 20)
    monkeypatch.setattr(fingerprints, "FAN_OUT", fan_out)
    rng = np.random.default_rng(0)
    distinct_hashes = np.append(
        rng.integers(0, 2**64, 1000, np.uint64), np.array([0, 2**64 - 1], np.uint64)
    )
    counts = np.append(rng.choice([1, 1, 1, 2, 3, 9], 1000), [1500, 2])
    levels = {
        hash_value: (int(count) - 1).bit_length()
        for hash_value, count in zip(distinct_hashes, counts)
    }
    hashes = rng.permutation(np.repeat(distinct_hashes, counts))
    expected = [(hash_value.tobytes(), levels[hash_value]) for hash_value in hashes]
    assert_same_rows(compute_frequency_levels(strained_spark, hashes), expected)


def test_multi_hop_exchange_handles_empty_input(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "HASHES_PER_OWNER", EXPECTED_HASH_COUNT // 5000)
    assert compute_frequency_levels(spark, np.zeros(0, np.uint64)).isEmpty()


@pytest.mark.parametrize("owners", [1, 211, 2048, 2049, 2048**2, 10**7])
def test_hop_plan_covers_all_fingerprints_with_bounded_fan_out(owners):
    hops = fingerprints._plan_hops(56, owners)
    range_sizes = [2**56, *(hop.range_size for hop in hops)]
    assert all(
        parent_size <= child_size * fingerprints.FAN_OUT
        for parent_size, child_size in pairwise(range_sizes)
    )
    assert (
        hops[-1].team_size == 1
        and owners <= -(-(2**56) // range_sizes[-1]) <= 1.05 * owners
    )
