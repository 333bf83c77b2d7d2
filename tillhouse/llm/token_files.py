"""Binary storage for a tokenized corpus, with random access to any token.

A folder contains the data files and a ``manifest`` Parquet table listing each file's name, ``start`` offset in the
global token stream, ``n_tokens`` and ``n_docs``. The manifest is written last. Unlisted files are orphans from
failed tasks and are never read.

File layout (little-endian): ``MAGIC``, the document count (8 bytes), one ``DOCUMENT_DTYPE`` entry per document, then
all token ids as directly addressable codes (DACs).
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillhouse import storage
from tillhouse.llm import addressable_codes
from tillhouse.llm.arrays import (
    binary_array,
    run_start_mask,
    list_array,
    lengths_to_offsets,
)
from tillhouse.llm.blocks import WorkerCache, blocks
from tillhouse.llm.corpus import text_as_bytes
from tillhouse.llm.token_ids import IdEncoder
from tillhouse.operators.ranking import running_totals
from tillhouse.session import materialize, short_lived_steps, shuffle_partitions

MAGIC = b"TOKDAC01"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
TOKENS_PER_FILE = 1 << 23
DECODE_BATCH_SIZE = 1 << 19
ENCODE_BATCH_BYTES = 8 << 20
MAX_TOKENIZER_BYTES = 64 << 20

Batches = Iterator[pa.RecordBatch]


class TokenFiles:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._uri = storage.arrow_uri(spark, folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        uncased_words: bool = False,
        file_tokens: int = TOKENS_PER_FILE,
    ) -> "TokenFiles":
        """Tokenize each ``text``, append ``eos_id``, and write the token ids ordered by ``doc_id``.

        See ``IdEncoder`` for ``uncased_words``. Files roll over once they reach ``file_tokens`` tokens, without
        splitting documents. Raises ``FileExistsError`` if the folder already has a manifest.

        A null or empty text encodes to just ``eos_id``. Null document ids sort last, ties are broken by text hash,
        and duplicate rows are preserved. Other columns are ignored, and empty input produces no token files.
        """
        if storage.exists(self._spark, f"{self._folder}/manifest"):
            raise FileExistsError(f"{self._folder} already holds token files")
        if Path(tokenizer_path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{tokenizer_path} is too large for a tokenizer")
        encoder = WorkerCache(
            self._spark,
            IdEncoder,
            Path(tokenizer_path).read_text("utf-8"),
            uncased_words,
        )
        uri = self._uri

        def write_partition(batches: Batches) -> Batches:
            encoded = _encode(batches, encoder.get(), eos_id)
            for file_no, (entries, ids) in enumerate(_in_files(encoded, file_tokens)):
                name = f"part-{TaskContext.get().partitionId():09d}-{file_no:06d}-{uuid.uuid4().hex}.dac"
                filesystem, root = FileSystem.from_uri(uri)
                with filesystem.open_output_stream(f"{root}/{name}") as out:
                    out.write(
                        MAGIC + len(entries).to_bytes(8, "little") + entries.tobytes()
                    )
                    out.write(addressable_codes.encode(ids))
                yield pa.record_batch(
                    {"file": [name], "n_docs": [len(entries)], "n_tokens": [len(ids)]}
                )

        storage.make_folder(self._spark, self._folder)
        by_id = col("doc_id").asc_nulls_last()
        df = docs.select(col("doc_id").cast("long"), text_as_bytes().alias("text"))
        # The extra range keys mitigate skew: rows with the same id, even duplicates, can span multiple partitions.
        df = df.withColumns(
            {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
        )
        sorted_df = df.repartitionByRange(
            by_id, "text_hash", "origin"
        ).sortWithinPartitions(by_id, "text_hash")
        with short_lived_steps(self._spark):
            files = sorted_df.select("doc_id", "text").mapInArrow(
                write_partition, "file string, n_docs long, n_tokens long"
            )
            totals = running_totals(
                materialize(files), ["file"], {"stop": col("n_tokens")}
            )
            manifest = totals.select(
                "file",
                (col("stop") - col("n_tokens")).alias("start"),
                "n_tokens",
                "n_docs",
            )
            manifest.write.parquet(f"{self._folder}/manifest")
        return self

    def manifest(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/manifest")

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Read all documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        If ``as_bytes`` is set, ``ids`` is a binary column of little-endian uint32 values instead of an array.
        """
        uri = self._uri

        def read_files(batches: Batches) -> Batches:
            for batch in batches:
                for manifest_row in batch.to_pylist():
                    with _open(uri, manifest_row["file"]) as file:
                        yield from file.documents(manifest_row["start"], as_bytes)

        files = self.manifest().repartition(shuffle_partitions(self._spark))
        ids_type = "binary" if as_bytes else "array<long>"
        return files.mapInArrow(
            read_files, f"doc_id long, start long, n_tokens long, ids {ids_type}"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each distinct stream ``position``. Null and out-of-range positions are dropped.

        Each lookup takes a few small reads, regardless of its offset in the file.
        """
        uri = self._uri

        def read_tokens(batches: Batches) -> Batches:
            for batch in batches:
                tokens = []
                for name, rows in groupby(batch.to_pylist(), itemgetter("file")):
                    with _open(uri, name) as file:
                        tokens += [
                            file.tokens.values(row["position"] - row["start"], 1)[0]
                            for row in rows
                        ]
                yield pa.record_batch(
                    {
                        "position": batch["position"],
                        "token": pa.array(tokens, pa.int64()),
                    }
                )

        def to_bucket(position: Column) -> Column:
            return call_function("div", position, lit(TOKENS_PER_FILE))

        position = col("position")
        first = col("start")
        last = col("start") + col("n_tokens") - 1
        files = self.manifest().withColumn(
            "stretch", explode(sequence(to_bucket(first), to_bucket(last)))
        )
        requested = (
            positions.select(position.cast("long"))
            .distinct()
            .withColumn("stretch", to_bucket(position))
        )
        matched = (
            requested.join(files, "stretch")
            .filter(position.between(first, last))
            .sortWithinPartitions("position")
        )
        return matched.select("file", "start", "position").mapInArrow(
            read_tokens, "position long, token long"
        )


def _encode(
    batches: Batches, encoder: IdEncoder, eos_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``DOCUMENT_DTYPE`` entries and token ids for each block of texts."""
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in blocks([batch["text"]], ENCODE_BATCH_BYTES):
            block_doc_ids = doc_ids[: len(texts)]
            doc_ids = doc_ids[len(texts) :]
            ids, offsets = encoder.encode(texts)
            entries = np.zeros(len(texts), DOCUMENT_DTYPE)
            entries["doc_id"], entries["has_id"] = block_doc_ids.fill_null(
                0
            ).to_numpy(), block_doc_ids.is_valid().to_numpy(False)
            entries["n_tokens"] = np.diff(offsets) + 1
            yield entries, np.insert(ids, offsets[1:], eos_id)


def _in_files(
    encoded: Iterator[tuple[np.ndarray, np.ndarray]], file_tokens: int
) -> Iterator[list[np.ndarray]]:
    pending, remaining_capacity = [], file_tokens
    for entries, ids in encoded:
        while len(entries):
            end_offsets = np.cumsum(entries["n_tokens"], dtype=np.int64)
            n_docs = min(
                int(np.searchsorted(end_offsets, remaining_capacity)) + 1, len(entries)
            )
            n_ids = int(end_offsets[n_docs - 1])
            pending.append((entries[:n_docs], ids[:n_ids]))
            entries = entries[n_docs:]
            ids = ids[n_ids:]
            remaining_capacity = remaining_capacity - n_ids
            if remaining_capacity <= 0:
                content = list(map(np.concatenate, zip(*pending)))
                pending = []
                remaining_capacity = file_tokens
                yield content
    if pending:
        yield list(map(np.concatenate, zip(*pending)))


class TokenFile:
    """Reader for a single token file. ``tokens.values(start, count)`` reads any range of token ids."""

    def __init__(self, source: pa.NativeFile):
        header = source.read_at(len(MAGIC) + 8, 0)
        if not header.startswith(MAGIC):
            raise ValueError("Not a token file")
        self._source = source
        self._entries_at = len(header)
        self._entries_size = (
            int.from_bytes(header[len(MAGIC) :], "little") * DOCUMENT_DTYPE.itemsize
        )
        codes_offset = self._entries_at + self._entries_size
        self.tokens = addressable_codes.Reader(
            lambda offset, size: source.read_at(size, codes_offset + offset)
        )

    def documents(self, file_start: int, as_bytes: bool) -> Batches:
        entries = np.frombuffer(
            self._source.read_at(self._entries_size, self._entries_at), DOCUMENT_DTYPE
        )
        starts = lengths_to_offsets(entries["n_tokens"])
        batch_bounds = [
            *np.flatnonzero(run_start_mask(starts[:-1] // DECODE_BATCH_SIZE)).tolist(),
            len(entries),
        ]
        for first, stop in zip(batch_bounds, batch_bounds[1:]):
            offsets = starts[first : stop + 1] - starts[first]
            batch_entries = entries[first:stop]
            ids = self.tokens.values(int(starts[first]), int(offsets[-1]))
            if as_bytes:
                ids = binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets).cast(
                    pa.binary()
                )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        batch_entries["doc_id"].copy(), mask=~batch_entries["has_id"]
                    ),
                    "start": file_start + starts[first:stop],
                    "n_tokens": np.diff(offsets),
                    "ids": ids if as_bytes else list_array(ids, offsets),
                }
            )


@contextmanager
def _open(folder_uri: str, name: str) -> Iterator[TokenFile]:
    filesystem, root = FileSystem.from_uri(folder_uri)
    with filesystem.open_input_file(f"{root}/{name}") as source:
        yield TokenFile(source)
