from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when

from tillhouse.sinks.commits import CommitFolder


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_before_commit(
    table: str, after: int = 0, times: int = 99
) -> Iterator[None]:
    """Allow ``after`` commits to ``table``, then fail the next ``times``, leaving their data files uncommitted."""
    original_commit, calls = CommitFolder.commit, []

    def flaky_commit(folder: CommitFolder, commit_number: int, metadata: dict) -> None:
        if Path(folder.path).name == table:
            calls.append(commit_number)
            if after < len(calls) <= after + times:
                raise Stopped(table)
        original_commit(folder, commit_number, metadata)

    with patch.object(CommitFolder, "commit", flaky_commit):
        yield


def create_failing_df(spark) -> DataFrame:
    """Return a DataFrame with a single ``id`` column that fails when its last partition is evaluated."""
    id_expr = when(col("id") < 39, col("id")).otherwise(raise_error("midway"))
    return spark.range(0, 40, 1, 4).select(id_expr.alias("id"))


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
