"""Detect benchmark questions and answers in a corpus with a single-pass Aho-Corasick scan.

Both sides are normalised to words: runs of digits, letters and non-ASCII characters, with ASCII letters
lowercased. The automaton indexes every sliding window of words (n-gram) of every benchmark item.
"""

from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    lit,
    sha2,
    size,
    udf,
    unhex,
)

from tillhouse.llm.arrays import (
    bytes_and_offsets,
    list_array,
    merge_spans,
    lengths_to_offsets,
)
from tillhouse.llm.blocks import WorkerCache, map_blocks
from tillhouse.llm.corpus import packed, text_as_bytes
from tillhouse.llm.words import build_fold_table, split_words
from tillhouse.operators.joins import lookup, union_all
from tillhouse.session import materialize

NORMALISATION_BYTE_MAP = build_fold_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
WINDOW_WORDS = 10
# In each Python worker, the automaton uses about 430 bytes of memory per byte of benchmark text.
AUTOMATON_BYTES = 1 << 20
SPAN_TYPE = "struct<first_word: long, stop_word: long, start: long, stop: long>"
MATCH_SCHEMA = f"n_words long, item_ids array<string>, hit_spans array<{SPAN_TYPE}>"
OUTPUT_COLUMNS = ("n_words", "item_ids", "hit_spans", "n_hit")

Item = tuple[str | None, bytes]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each row with its n-gram overlap with the benchmark ``fields``, such as a question and its answer.

    A field with fewer than ``window_words`` words is a single n-gram. ``n_words`` is the text's word count,
    ``n_hit`` counts the words covered by a match, and ``item_ids`` lists the matched items as sorted strings.
    ``hit_spans`` holds each maximal run of matched words, as word indices and as character offsets into the
    original text, both zero-based and end-exclusive.

    Up to ``automaton_bytes`` of benchmark text are broadcast at a time, and a benchmark that fits needs no shuffle.
    A larger one gives the same result with one scan per chunk, materializing only the matches, and one join.

    Null and empty texts have no words, on either side. Items with a null id are matched but not listed, and item
    ids are deduplicated. Rows are evaluated independently, so duplicate rows and null ids are preserved, and empty
    input gives empty output. Output columns replace input columns with the same names.
    """
    digest = unhex(sha2(text_as_bytes(), 256)).alias("digest")
    matches = None
    hit_dfs = []
    for items in _chunk_benchmark(benchmark, fields, window_words, automaton_bytes):
        if matches is not None:
            hit_dfs.append(
                materialize(
                    docs.select(digest, matches)
                    .filter(size("found.hit_spans") > 0)
                    .distinct()
                )
            )
        matches = _scan_texts(
            WorkerCache(docs.sparkSession, _BenchmarkScanner, items, window_words)
        ).alias("found")
    annotated = docs.select(packed(docs, *OUTPUT_COLUMNS).alias("row"), digest, matches)
    if hit_dfs:
        hits_by_digest = (
            union_all(hit_dfs)
            .groupBy("digest")
            .agg(collect_list("found").alias("earlier"))
        )
        merged_matches = udf(
            _merge_matches, MATCH_SCHEMA, useArrow=True
        ).asNondeterministic()("earlier", "found")
        annotated = lookup(annotated, hits_by_digest, "digest").withColumn(
            "found", merged_matches
        )
    n_hit = aggregate(
        "found.hit_spans",
        lit(0).cast("long"),
        lambda n, span: n + span.stop_word - span.first_word,
    )
    return annotated.select("row.*", "found.*", n_hit.alias("n_hit"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_passages``, preserving the input columns."""
    annotated = find_benchmark_passages(
        docs.select("text", packed(docs).alias("original")), benchmark, **options
    )
    return annotated.filter(col("n_hit") == 0).select("original.*")


def _chunk_benchmark(
    benchmark: DataFrame, fields: Sequence[str], window: int, max_bytes: int
) -> Iterator[list[Item]]:
    """Yield normalised items in chunks of about ``max_bytes``. Long items are split with overlap to keep all n-grams."""
    texts = explode(
        array(*[col(name).cast("string").cast("binary") for name in fields])
    ).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts).filter(
        col("text").isNotNull()
    )
    chunk, chunk_bytes, stride = [], 0, 100 * window
    for item_id, text in items.toLocalIterator():
        words = bytes(text).translate(NORMALISATION_BYTE_MAP).split()
        for start in range(0, max(len(words) - window + 1, bool(words)), stride):
            passage = b" ".join(words[start : start + stride + window - 1])
            if chunk and chunk_bytes + len(passage) > max_bytes:
                yield chunk
                chunk, chunk_bytes = [], 0
            chunk.append((item_id, passage))
            chunk_bytes += len(passage)
    yield chunk


def _scan_texts(scanner: WorkerCache) -> Column:
    return map_blocks(
        text_as_bytes(), lambda texts: scanner.get().scan(texts), MATCH_SCHEMA
    )


def _merge_matches(earlier, last) -> tuple:
    """Merge a text's matches from the last benchmark chunk with those from earlier chunks, if any."""
    results, spans = [*(earlier or ()), last], []
    for first_word, stop_word, start, stop in sorted(
        tuple(span) for result in results for span in result["hit_spans"]
    ):
        if spans and first_word <= spans[-1][1]:
            first_word, prev_stop_word, start, prev_stop = spans.pop()
            stop_word = max(stop_word, prev_stop_word)
            stop = max(stop, prev_stop)
        spans.append((first_word, stop_word, start, stop))
    return (
        last["n_words"],
        sorted({item_id for result in results for item_id in result["item_ids"]}),
        spans,
    )


def _join_padded_words(words: bytes) -> str:
    """Decode as Latin-1 (one character per byte) and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


class _BenchmarkScanner:
    def __init__(self, items: list[Item], window: int):
        self._automaton = ahocorasick.Automaton()
        for item_id, passage in items:
            words = passage.split()
            length = min(window, len(words))
            for start in range(len(words) - length + 1):
                ngram = _join_padded_words(b" ".join(words[start : start + length]))
                if ngram not in self._automaton:
                    self._automaton.add_word(ngram, (length, set()))
                self._automaton.get(ngram)[1].add(item_id)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> dict:
        data, offsets = bytes_and_offsets(texts)
        words = split_words(texts, NORMALISATION_BYTE_MAP)
        lengths = pc.binary_length(words.spellings).to_numpy()
        normalised = pc.binary_join(
            list_array(words.spellings, words.bounds),
            pa.scalar(b" ", pa.large_binary()),
        )
        item_ids = [[] for _ in texts]
        hit_spans = [[] for _ in texts]
        for row, text in enumerate(
            normalised.to_pylist() if len(self._automaton) else ()
        ):
            if matches := list(self._automaton.iter(_join_padded_words(text))):
                row_slice = slice(words.bounds[row], words.bounds[row + 1])
                raw = data[offsets[row] : offsets[row + 1]]
                hit_spans[row] = _matches_to_spans(
                    matches,
                    raw,
                    words.starts[row_slice] - offsets[row],
                    lengths[row_slice],
                )
                item_ids[row] = sorted(
                    set().union(*(items for _, (_, items) in matches)) - {None}
                )
        return {
            "n_words": np.diff(words.bounds),
            "item_ids": item_ids,
            "hit_spans": hit_spans,
        }


def _matches_to_spans(
    matches: list[tuple],
    raw: np.ndarray,
    word_starts: np.ndarray,
    word_lengths: np.ndarray,
) -> list:
    """Convert matches in the normalised text to merged word spans with character offsets into the original text."""
    match_ends, n_words = np.array([(end, length) for end, (length, _) in matches]).T
    stops = np.searchsorted(lengths_to_offsets(word_lengths + 1), match_ends)
    starts, stops = merge_spans(stops - n_words, stops)
    byte_offsets = np.array(
        [word_starts[starts], word_starts[stops - 1] + word_lengths[stops - 1]]
    )
    continuation_bytes = np.flatnonzero(raw & 0xC0 == 0x80)
    char_offsets = byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
    return list(zip(starts.tolist(), stops.tolist(), *char_offsets.tolist()))
