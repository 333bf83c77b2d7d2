"""Lightweight metadata operations on any file system that Spark supports. No table data is read or written here."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_claimed: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves to the same location on every node."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the URI that a Python task uses to open ``path`` with PyArrow."""
    return to_arrow_uri(qualify_path(spark, path))


def to_arrow_uri(uri: str) -> str:
    """Convert the scheme of a fully qualified Spark URI to its PyArrow equivalent."""
    return re.sub("^s3[an]:", "s3:", uri)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries directly inside ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def _make_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return folder


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = _make_unique_folder(spark, parent, prefix)
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` that is deleted when the context exits."""
    folder = _make_unique_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
        filesystem.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if ``new_path`` already exists."""
    filesystem, source_path = _get_filesystem_and_path(spark, path)
    _, target_path = _get_filesystem_and_path(spark, new_path)
    if filesystem.exists(target_path):
        raise FileExistsError(new_path)
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"Could not rename {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def get_data_file_stats(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the count and total size in bytes of the Parquet files directly inside ``folder``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    files = filesystem.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter("*.parquet")
    )
    return len(files), sum(file.getLen() for file in files)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``, recursively."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def claim_folder(folder: str) -> None:
    """Register ``folder``, which must not exist yet, as owned by this run so that ``release`` can delete it."""
    _claimed.add(folder)


def release(spark: SparkSession, folder: str, inside: str) -> bool:
    """Delete ``folder`` only if this run owns ``inside`` and ``folder`` is that folder or is nested under it."""
    if inside not in _claimed or not f"{folder}/".startswith(f"{inside}/"):
        return False
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    return filesystem.delete(hadoop_path, True)
