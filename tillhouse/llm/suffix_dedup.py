"""Exact substring deduplication via suffix sorting, keeping the first occurrence in the corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    collect_set,
    concat,
    explode,
    floor,
    length,
    lit,
    octet_length,
    rand,
    sequence,
    substring,
)

from tillhouse.llm import fingerprints
from tillhouse.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    list_array,
    merge_spans,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tillhouse.llm.blocks import blocks
from tillhouse.llm.corpus import (
    big_endian,
    document_key,
    packed,
    text_as_bytes,
    total_text_bytes,
)
from tillhouse.llm.suffix_sort import SAMPLES_PER_RANGE, SuffixSort
from tillhouse.llm.suffixes import HEADER_BYTES, SuffixLayout
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize, shuffle_partitions

WINDOW_BYTES = 100
PASSAGE_BYTES = 1 << 20
# Target bytes of input text per range partition. MAX_RANGES bounds the sample and the broadcast splitters.
RANGE_BYTES = 32 << 20
MIN_RANGE_BYTES = 64 << 10
MAX_RANGES = 1 << 16
FAN_OUT = 256
OUTPUT_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: long, stop: long>>"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    range_bytes: int = RANGE_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Deduplicate substrings across the corpus, adding ``kept_bytes`` and ``removed_spans`` to each row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``window_bytes`` bytes that also occurs earlier,
    either in a document with a smaller id or at a lower offset in the same document. Matches may overlap but never
    cross documents, and are all evaluated against the original input. ``removed_spans`` holds the maximal removed
    spans as zero-based, half-open byte ranges. A span may end mid-character, so the remaining text is returned as
    binary. ``range_bytes`` and ``fan_out`` tune the sort and do not affect the result.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by hash.
    Duplicate rows are treated as one document and get the same result. Existing columns with the same names as the
    added columns are overwritten, and empty input produces empty output.
    """
    spark = docs.sparkSession
    layout = SuffixLayout(window_bytes)
    total_bytes = total_text_bytes(docs)
    passages_df = _split_passages(docs, window_bytes)
    range_bytes = max(
        min(range_bytes, max(total_bytes / shuffle_partitions(spark), MIN_RANGE_BYTES)),
        total_bytes / MAX_RANGES,
    )
    sorter = SuffixSort(
        spark,
        layout,
        _sample_suffixes(passages_df, layout, SAMPLES_PER_RANGE / range_bytes),
        max(fan_out, 2),
    )
    expected_anchors = 2 * total_bytes // (layout.lead + 2)
    with fingerprints.exchange(
        passages_df, lambda block: layout.anchors(block).core_hashes, expected_anchors
    ) as frequency_lookup:

        def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            """Yield candidate suffixes. Those with a unique core cannot match, so they need not be shuffled."""
            for block in blocks(batch.column(0) for batch in batches):
                anchors = layout.anchors(block)
                frequencies = frequency_lookup.commonness(anchors.core_hashes)
                candidates = (
                    np.arange(len(anchors.places))
                    if frequencies is None
                    else np.flatnonzero(frequencies)
                )
                for start in range(0, len(candidates), sorter.run_length):
                    yield layout.suffixes(
                        block,
                        anchors.take(candidates[start : start + sorter.run_length]),
                    )

        spans = sorter.repeated_spans(passages_df, extract_suffixes)
        spans = materialize(
            spans.groupBy("key").agg(collect_set("span").alias("spans"))
        )
    keyed_df = docs.select(
        packed(docs, "kept_bytes", "removed_spans").alias("row"),
        document_key().alias("key"),
    )
    deduped_col = arrow_udf(
        _remove_spans_in_batches, OUTPUT_SCHEMA
    ).asNondeterministic()(text_as_bytes(), "spans")
    joined_df = lookup(keyed_df, spans, "key").withColumn("text", col("row.text"))
    return joined_df.select("row", deduped_col.alias("cut")).select("row.*", "cut.*")


def _split_passages(docs: DataFrame, window_bytes: int) -> DataFrame:
    """Split texts into bounded-length chunks that overlap so that each window lies in exactly one chunk."""
    eligible_df = docs.filter(octet_length("text") >= window_bytes)
    texts_df = eligible_df.select(
        document_key().alias("key"), text_as_bytes().alias("bytes")
    )
    offsets = explode(
        sequence(lit(0), length("bytes") - window_bytes, lit(PASSAGE_BYTES))
    )
    chunk = substring("bytes", col("offset") + 1, PASSAGE_BYTES + window_bytes - 1)
    passage = concat("key", big_endian(col("offset"), 4), chunk)
    return texts_df.withColumn("offset", offsets).select(passage.alias("passage"))


def _sample_suffixes(
    passages_df: DataFrame, layout: SuffixLayout, sample_rate: float
) -> np.ndarray:
    """Return the suffixes of randomly sampled windows, used to choose the sort's splitters."""
    n_windows = length("passage") - HEADER_BYTES - layout.window + 1
    sample_counts_df = passages_df.withColumn(
        "draws", floor(n_windows * sample_rate + rand(1)).cast("int")
    )
    start = HEADER_BYTES + 1 + floor(rand(2) * n_windows).cast("int")
    windows_df = sample_counts_df.withColumn(
        "draw", explode(array_repeat(lit(0), col("draws")))
    ).select(
        concat(lit(bytes(HEADER_BYTES)), substring("passage", start, layout.window))
    )
    sampled = [
        layout.suffixes(block, layout.anchors(block))
        for block in blocks(windows_df.toArrow().column(0).chunks)
    ]
    return np.concatenate([np.zeros(0, layout.string), *sampled])


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for block in blocks([texts]):
            block_spans = spans[: len(block)]
            spans = spans[len(block) :]
            yield _remove_spans(block, block_spans)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = bytes_and_offsets(texts)
    packed_spans = spans.flatten().to_numpy()
    row_indices = offsets_to_row_indices(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    starts, stops = merge_spans(
        row_indices << 32 | packed_spans >> 32,
        row_indices << 32 | packed_spans & 0xFFFFFFFF,
    )
    row_indices = starts >> 32
    starts = starts & 0xFFFFFFFF
    stops = stops & 0xFFFFFFFF
    boundaries = np.concatenate(
        [
            [0],
            (np.column_stack([starts, stops]) + offsets[row_indices, None]).ravel(),
            [len(data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    kept_bytes = binary_array(
        data[keep_mask], offsets - lengths_to_offsets(stops - starts)[span_offsets]
    ).cast(pa.binary())
    removed_spans = list_array(
        pa.StructArray.from_arrays([starts, stops], ["start", "stop"]), span_offsets
    )
    return pa.StructArray.from_arrays(
        [kept_bytes, removed_spans], ["kept_bytes", "removed_spans"]
    )
