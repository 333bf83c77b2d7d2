"""Executor-side writers for file names and formats that Spark's writers cannot produce.

Every file is first written under a unique, hidden temporary name, so failed or duplicate task attempts leave
no partial output visible to readers.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillhouse import storage

BUFFER_BYTES = 1 << 20


def write_named_files(chunks_df: DataFrame, output_dir: str) -> None:
    """Write one file per ``file_name`` by concatenating its ``content`` chunks in ``piece_no`` order.

    Each file becomes visible as soon as it is complete, so an interrupted run keeps its completed files.
    """
    uri = _prepare_output_folder(chunks_df, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for file_name, chunks in groupby(iter_rows(batches), itemgetter(0)):
            if "/" in file_name:
                raise ValueError(f"{file_name!r} is a path, not a file name")
            temp_path = _write_temp_file(
                filesystem,
                root,
                lambda stream: stream.writelines(map(itemgetter(1), chunks)),
            )
            filesystem.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch({"file_name": [file_name]})

    sorted_df = chunks_df.repartition("file_name").sortWithinPartitions(
        "file_name", "piece_no"
    )
    written_df = sorted_df.select("file_name", "content").mapInArrow(
        write_partition, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def write_parts(
    df: DataFrame,
    output_dir: str,
    extension: str,
    rows_per_file: int,
    encode: Callable[[Iterator[pa.RecordBatch], BinaryIO], None],
) -> None:
    """Write each partition as one or more part files; ``encode`` serializes one file's batches to its stream.

    A task renames its temporary files after writing them all. Retries reuse the final names, avoiding duplicates.
    """
    uri = _prepare_output_folder(df, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        temp_paths = [
            _write_temp_file(
                filesystem,
                root,
                lambda stream: encode(map(itemgetter(1), chunks), stream),
            )
            for _, chunks in groupby(
                _split_batches_by_file(batches, rows_per_file), itemgetter(0)
            )
        ]
        for index, temp_path in enumerate(temp_paths):
            filesystem.move(
                temp_path,
                f"{root}/part-{TaskContext.get().partitionId():05d}-{index:03d}.{extension}",
            )
        yield pa.record_batch({"files": [len(temp_paths)]})

    df.mapInArrow(write_partition, "files bigint").write.format("noop").mode(
        "append"
    ).save()


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _prepare_output_folder(df: DataFrame, output_dir: str) -> str:
    storage.make_folder(df.sparkSession, output_dir)
    return storage.arrow_uri(df.sparkSession, output_dir)


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], rows_per_file: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at file boundaries and yield ``(file index, chunk)`` pairs."""
    row_offset = 0
    for batch in batches:
        while len(batch):
            chunk = batch[: rows_per_file - row_offset % rows_per_file]
            yield row_offset // rows_per_file, chunk
            batch = batch[len(chunk) :]
            row_offset = row_offset + len(chunk)


def _write_temp_file(
    filesystem: FileSystem, root: str, write_fn: Callable[[BinaryIO], None]
) -> str:
    path = f"{root}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        write_fn(stream)
    return path
