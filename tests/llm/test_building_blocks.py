"""The codes and data structures that run inside tasks, against their definitions."""

from fractions import Fraction
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm import addressable_codes, golomb, sorted_runs, words
from tillhouse.llm.blocks import blocks
from tillhouse.llm.prefix_tree import PrefixTree, Sets

hypothesis_settings = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(st.lists(st.integers(0, 2**56 - 1) | st.integers(0, 3)))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == values


def test_sorted_fingerprints_take_little_more_than_their_spare_bits():
    gaps = np.diff(np.sort(np.random.default_rng(0).integers(0, 1 << 28, 1 << 20)))
    assert len(golomb.encode(gaps)) * 8 / len(gaps) < 8 + 1.7


@hypothesis_settings
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 40), min_size=1, max_size=60),
    st.data(),
)
def test_any_stretch_of_addressable_codes_can_be_read(values, data):
    values = np.tile(np.array(values, np.uint32), 32)
    code = addressable_codes.encode(values)
    start = data.draw(st.integers(0, len(values) - 1))
    count = data.draw(st.integers(1, len(values) - start))
    reader = addressable_codes.Reader(lambda offset, size: code[offset : offset + size])
    assert (
        reader.values(start, count).tolist() == values[start : start + count].tolist()
    )


def test_one_value_of_a_million_takes_a_few_bytes_to_read():
    def read(offset, size):
        sizes.append(size)
        return code[offset : offset + size]

    values = np.minimum(np.random.default_rng(0).zipf(1.2, 1 << 20), 49_000).astype(
        np.uint32
    )
    sizes = []
    code = addressable_codes.encode(values)
    place = int(np.flatnonzero(values == 49_000)[-1])
    assert addressable_codes.Reader(read).values(place, 1).tolist() == [49_000]
    assert (
        sum(sizes) < 400
        and len(code) < 1.5 * len(values)
        and len(addressable_codes.optimal_chunk_widths(values)) > 1
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4).map(bytes)
        ),
        max_size=7,
    )
)
def test_a_loser_tree_merges_front_coded_runs_and_knows_the_common_prefixes(runs):
    arrays = [np.frombuffer(b"".join(sorted(run)), "S4") for run in runs]
    coded = [
        sorted_runs.front_code(array, sorted_runs.common_prefix_lengths(array))
        for array in arrays
    ]
    expected = sorted(string for run in runs for string in run)
    common = [len(commonprefix(pair)) for pair in zip([b"", *expected], expected)]
    merged = sorted_runs.merge_runs(
        [sorted_runs.read_run(pages, 4) for pages in coded], 4
    )
    assert list(merged) == list(zip(expected, common))


padded_sets = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


@hypothesis_settings
@given(
    padded_sets,
    padded_sets,
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_a_prefix_tree_prunes_no_match(stored, probes, threshold):
    def as_sets(listed):
        sizes = np.array([len(elements) + unlisted for elements, unlisted in listed])
        return Sets([np.array(sorted(elements)) for elements, _ in listed], sizes)

    found = PrefixTree(as_sets(stored)).join(as_sets(probes), threshold)
    assert {
        (number, *match) for number, *matches in found for match in zip(*matches)
    } == {
        (number, probe, len(own & other))
        for number, (own, unlisted) in enumerate(stored)
        for probe, (other, other_unlisted) in enumerate(probes)
        if len(own & other)
        >= threshold * (len(own | other) + unlisted + other_unlisted)
    }


@hypothesis_settings
@given(st.lists(st.binary(max_size=200)), st.integers(1, 9))
def test_blocks_do_not_depend_on_how_values_arrive(values, step):
    whole = pa.array(values, pa.binary())
    pieces = [whole[start : start + step] for start in range(0, len(whole), step)]
    cut = [block.to_pylist() for block in blocks(pieces, 300)]
    assert (
        cut == [block.to_pylist() for block in blocks([whole], 300)]
        and sum(cut, []) == values
    )


def test_a_full_memo_forgets_words_but_still_answers(monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED_WORDS", 5)
    memo = words.WordCache(
        lambda fresh: pa.array([int(word) for word in fresh.to_pylist()], pa.int64())
    )
    for numbers in ([1, 2, 1], range(20), [19, 0, 7, 30]):
        assert memo(
            pa.array([b"%d" % number for number in numbers], pa.large_binary())
        ).to_pylist() == list(numbers)
