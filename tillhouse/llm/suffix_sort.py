"""A distributed merge sort of suffixes that finds duplicate text spans.

Tasks sort runs, range-partition them at splitters and shuffle them front-coded; reducers merge them with loser
trees. With more ranges than ``fan_out``, the shuffle takes multiple stages so that runs do not fragment into single
suffixes.

Suffixes are deduplicated at every stage: later occurrences are recorded as spans and dropped. A heavily duplicated
passage therefore reaches the final merge only once per run. A passage that recurs in many different contexts is a
hot key that would skew one range, so its suffixes are sorted as individual windows, which spread across all ranges.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.arrays import binary_array, run_start_mask, merge_spans
from tillhouse.llm.corpus import KEY_BYTES
from tillhouse.llm.sorted_runs import (
    Run,
    as_matrix,
    common_prefix_lengths,
    front_code,
    merge_runs,
    read_run,
)
from tillhouse.llm.suffixes import SuffixLayout

SAMPLES_PER_RANGE = 16
HOT_KEY_SAMPLES = 4
RUN_BYTES = 16 << 20
SPAN_DTYPE = np.dtype([("key", f"S{KEY_BYTES}"), ("start", "<u4"), ("stop", "<u4")])
# Each shuffle record holds either a segment of a sorted run or spans already identified as duplicates.
SHUFFLE_SCHEMA = "task int, pages array<binary>, spans binary"
SHUFFLE_ARROW_SCHEMA = pa.schema(
    {"task": pa.int32(), "pages": pa.list_(pa.binary()), "spans": pa.binary()}
)

Batches = Iterator[pa.RecordBatch]
SortedSuffixes = tuple[np.ndarray, np.ndarray]


class SuffixSort:
    def __init__(
        self,
        spark: SparkSession,
        layout: SuffixLayout,
        sample: np.ndarray,
        fan_out: int,
    ):
        """Derive hot keys and range splitters from ``sample`` and broadcast them.

        ``sample`` holds the suffixes of ``SAMPLES_PER_RANGE`` random windows per range. It only affects load balancing.
        """
        cores, counts = np.unique(layout.cores(sample), return_counts=True)
        hot_keys = cores[counts >= HOT_KEY_SAMPLES]
        is_hot_key = np.isin(layout.cores(sample), hot_keys)
        # Splitters are whole cores or whole windows, so suffixes that must be compared land in the same range.
        splitters = [
            np.sort(layout.cores(sample[~is_hot_key]))[
                SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
            ]
        ]
        splitters += layout.windows(sample[is_hot_key], layout.window)
        splitters = np.unique(np.concatenate(splitters).astype(f"S{1 + layout.window}"))
        self._layout = layout
        self._fan_out = fan_out
        self._n_ranges = len(splitters) + 1
        self._crowded, self._splitters = (
            spark.sparkContext.broadcast(array) for array in (hot_keys, splitters)
        )
        self.run_length = RUN_BYTES // layout.string.itemsize

    def repeated_spans(
        self,
        rows: DataFrame,
        extract_suffixes: Callable[[Batches], Iterator[np.ndarray]],
    ) -> DataFrame:
        """Sort the suffixes of ``rows`` and return each duplicate's ``key`` and ``span`` (``start << 32 | stop``)."""
        group_sizes = [1]
        while group_sizes[0] * self._fan_out < self._n_ranges:
            group_sizes.insert(0, group_sizes[0] * self._fan_out)
        shuffle_df = rows.mapInArrow(
            partial(self._make_runs, extract_suffixes, group_sizes[0]), SHUFFLE_SCHEMA
        )
        for size in group_sizes[1:]:
            shuffle_df = shuffle_df.repartitionById(self._n_ranges, "task").mapInArrow(
                partial(self._pass_on, size), SHUFFLE_SCHEMA
            )
        return shuffle_df.repartitionById(self._n_ranges, "task").mapInArrow(
            self._finish, "key binary, span long"
        )

    def _make_runs(
        self, extract_suffixes: Callable, group_size: int, batches: Batches
    ) -> Batches:
        repeats = []

        def split_hot_keys() -> Iterator[np.ndarray]:
            for suffixes in self._in_runs(extract_suffixes(batches)):
                suffixes, _ = self._without_repeats(*_sort_suffixes(suffixes), repeats)
                cores = self._layout.cores(suffixes)
                hot_keys = self._crowded.value
                is_hot_key = np.searchsorted(
                    hot_keys, cores, "right"
                ) > np.searchsorted(hot_keys, cores)
                yield suffixes[~is_hot_key]
                yield from self._layout.windows(
                    suffixes[is_hot_key], self._layout.window
                )

        yield from self._send(
            map(_sort_suffixes, self._in_runs(split_hot_keys())), repeats, group_size
        )

    def _pass_on(self, group_size: int, batches: Batches) -> Batches:
        runs, repeats = self._receive(batches)
        yield from self._send(self._merge(runs), repeats, group_size)

    def _finish(self, batches: Batches) -> Batches:
        runs, repeats = self._receive(batches)
        for merged in self._merge(runs):
            suffixes, lcps = self._without_repeats(*merged, repeats)
            # Distinct suffixes can still share windows, but only within their longest common prefix (LCP) with a
            # suffix adjacent in sort order.
            match_lengths = np.maximum(lcps, np.append(lcps[1:], 0)) - 1
            is_candidate = (match_lengths >= self._layout.core) & (
                suffixes.view(self._layout.record)["is_window"] == 0
            )
            for windows in self._layout.windows(
                suffixes[is_candidate], match_lengths[is_candidate]
            ):
                self._without_repeats(*_sort_suffixes(windows), repeats)
            yield _spans_to_batch(_flush_spans(repeats))
        yield _spans_to_batch(_flush_spans(repeats))

    def _in_runs(self, arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        buffer, n_buffered = [], 0
        for array in arrays:
            if n_buffered and n_buffered + len(array) > self.run_length:
                run = np.concatenate(buffer)
                buffer = []
                n_buffered = 0
                yield run
            buffer.append(array)
            n_buffered += len(array)
        if n_buffered:
            yield np.concatenate(buffer)

    def _without_repeats(
        self, suffixes: np.ndarray, lcps: np.ndarray, repeats: list[np.ndarray]
    ) -> SortedSuffixes:
        """Deduplicate sorted suffixes, keeping first occurrences, and append the duplicates' spans to ``repeats``."""
        is_duplicate = lcps >= self._layout.content_bytes
        # A suffix whose position also matches is the same occurrence from a duplicate row, so it is not reported.
        duplicates = suffixes[is_duplicate & (lcps < suffixes.itemsize)].view(
            self._layout.record
        )
        spans = np.zeros(len(duplicates), SPAN_DTYPE)
        as_matrix(spans)[:, :KEY_BYTES] = duplicates["key"]
        spans["start"], spans["stop"] = (
            duplicates["offset"] - duplicates["n_before"],
            duplicates["offset"] + duplicates["n_suffix"],
        )
        repeats.append(spans)
        return suffixes[~is_duplicate], lcps[~is_duplicate]

    def _send(
        self, runs: Iterable[SortedSuffixes], repeats: list[np.ndarray], group_size: int
    ) -> Batches:
        """Partition runs into groups of ``group_size`` ranges and yield them as shuffle records.

        Any task in a group can merge that group's segments, so they are assigned round-robin.
        """
        splitters = self._splitters.value[group_size - 1 :: group_size]
        round_robin_idx = TaskContext.get().partitionId()
        for round_robin_idx, run in enumerate(runs, round_robin_idx):
            suffixes, lcps = self._without_repeats(*run, repeats)
            group_ids = np.searchsorted(
                splitters, suffixes.astype(splitters.dtype), "right"
            )
            boundaries = [
                *np.flatnonzero(run_start_mask(group_ids)).tolist(),
                len(group_ids),
            ]
            records = [
                {
                    "task": round_robin_idx % self._n_ranges,
                    "spans": _flush_spans(repeats).tobytes(),
                }
            ]
            for start, stop in zip(boundaries, boundaries[1:]):
                first_task = int(group_ids[start]) * group_size
                task = first_task + round_robin_idx % min(
                    group_size, self._n_ranges - first_task
                )
                records.append(
                    {
                        "task": task,
                        "pages": front_code(suffixes[start:stop], lcps[start:stop]),
                    }
                )
            yield pa.RecordBatch.from_pylist(records, SHUFFLE_ARROW_SCHEMA)
        final_record = {
            "task": round_robin_idx % self._n_ranges,
            "spans": _flush_spans(repeats).tobytes(),
        }
        yield pa.RecordBatch.from_pylist([final_record], SHUFFLE_ARROW_SCHEMA)

    def _receive(self, batches: Batches) -> tuple[list[Run], list[np.ndarray]]:
        runs, repeats = [], []
        for batch in batches:
            runs += [
                read_run(pages, self._layout.string.itemsize)
                for pages in batch["pages"].drop_null().to_pylist()
            ]
            repeats += [
                np.frombuffer(spans, SPAN_DTYPE)
                for spans in batch["spans"].drop_null().to_pylist()
            ]
        return runs, repeats

    def _merge(self, runs: list[Run]) -> Iterator[SortedSuffixes]:
        """Merge runs into chunks of about ``run_length`` suffixes, keeping suffixes with the same core together."""
        layout = self._layout
        suffixes = bytearray()
        lcps = []
        for suffix, lcp in merge_runs(runs, layout.string.itemsize):
            if len(lcps) >= self.run_length and (lcp <= layout.core or suffix[0]):
                yield np.frombuffer(suffixes, layout.string), np.array(lcps)
                suffixes, lcps = bytearray(), []
            suffixes += suffix
            lcps.append(lcp)
        if lcps:
            yield np.frombuffer(suffixes, layout.string), np.array(lcps)


def _sort_suffixes(suffixes: np.ndarray) -> SortedSuffixes:
    suffixes = suffixes[
        np.argsort(suffixes.view(f"V{suffixes.itemsize}"), kind="stable")
    ]
    return suffixes, common_prefix_lengths(suffixes)


def _flush_spans(repeats: list[np.ndarray]) -> np.ndarray:
    """Clear ``repeats`` and return its spans, merging overlapping or adjacent spans within each document."""
    spans = np.concatenate([np.zeros(0, SPAN_DTYPE), *repeats])
    repeats.clear()
    keys, doc_indices = np.unique(spans["key"], return_inverse=True)
    starts, stops = merge_spans(
        doc_indices << 32 | spans["start"], doc_indices << 32 | spans["stop"]
    )
    merged = np.zeros(len(starts), SPAN_DTYPE)
    merged["key"], merged["start"], merged["stop"] = (
        keys[starts >> 32],
        starts & 0xFFFFFFFF,
        stops & 0xFFFFFFFF,
    )
    return merged


def _spans_to_batch(spans: np.ndarray) -> pa.RecordBatch:
    keys = binary_array(
        as_matrix(spans)[:, :KEY_BYTES].flatten(), np.arange(len(spans) + 1) * KEY_BYTES
    )
    packed_spans = spans["start"].astype(np.int64) << 32 | spans["stop"]
    return pa.record_batch({"key": keys.cast(pa.binary()), "span": packed_spans})
