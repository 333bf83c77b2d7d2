"""Compaction of the small files that daily loads leave in a partitioned table."""

from collections import defaultdict
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from tillhouse import schemas, storage
from tillhouse.sinks.warehouse import Table

TARGET_BYTES = 128 << 20
# Placeholder that Spark uses for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionFiles(NamedTuple):
    count: int
    size: int


def partition_files(table: Table) -> dict[str, PartitionFiles]:
    """Return the data file count and total size per partition, keyed by the partition value as a string."""
    version = table.current()
    file_stats = defaultdict(lambda: PartitionFiles(0, 0))
    for commit_no in version.parts:
        for partition_dir in version.partitions(commit_no):
            count, size = storage.get_data_file_stats(
                table.spark, f"{version.folder.subfolder(commit_no)}/{partition_dir}"
            )
            value = unquote(partition_dir.partition("=")[2])
            file_stats[value] = PartitionFiles(
                file_stats[value].count + count, file_stats[value].size + size
            )
    return dict(file_stats)


def compact_small_files(table: Table, target_bytes: int = TARGET_BYTES) -> list[str]:
    """Rewrite, in one commit, the partitions that have too many files for a target file size of ``target_bytes``.

    The table must have one partition column and no key. Other partitions are untouched, so a rerun writes nothing.
    Returns the superseded directories left for a retention job (see ``Table.release``).
    """
    target_counts = {
        value: max(stats.size // target_bytes, 1)
        for value, stats in partition_files(table).items()
        if stats.count > 1 + 2 * stats.size / target_bytes
    }
    if target_counts:
        df, (partition_column,) = table.read(), table.current().partition_by
        value = coalesce(
            col(schemas.quoted(partition_column)).cast("string"), lit(NULL_PARTITION)
        )
        *offsets, n_files = accumulate(target_counts.values(), initial=0)
        offset, file_count = (
            map_from_arrays(lit([*target_counts]), lit([*map_values]))[value]
            for map_values in (offsets, target_counts.values())
        )
        # Hash the row content so that a retried task assigns its rows to the same files.
        file_index = offset + pmod(
            xxhash64(struct(*map(schemas.quoted, df.columns)).cast("string")),
            file_count,
        )
        to_compact_df = df.filter(value.isin(*target_counts))
        table.replace_partitions(
            to_compact_df.repartitionById(n_files, file_index.cast("int"))
        )
        # Compacted files compress better than small ones, so another pass may be needed.
        return compact_small_files(table, target_bytes)
    return table.release()
