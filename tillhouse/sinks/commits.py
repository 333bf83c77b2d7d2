"""Commit protocol that writes new output alongside the old and makes it visible only once complete.

Every write goes to a new ``commit_no=N`` subdirectory and finishes by adding a small ``_COMMIT`` marker file.
Readers use the highest committed number. A failed write therefore never corrupts existing data and needs no
cleanup, and nothing relies on directory renames, which are not atomic on object stores. Concurrent writers
to the same directory are not supported.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse import storage

log = logging.getLogger(__name__)

COMMIT_COLUMN = "commit_no"
MARKER = "_COMMIT"


@dataclass(frozen=True)
class CommitFolder:
    """A directory of numbered writes, where the latest commit is the current version."""

    spark: SparkSession
    path: str

    def subfolder(self, commit_no: int) -> str:
        return f"{self.path}/{COMMIT_COLUMN}={commit_no}"

    def numbers(self) -> list[int]:
        """Return the numbers of all writes, committed or not, newest first."""
        split_names = (
            name.partition("=") for name in storage.list_folder(self.spark, self.path)
        )
        return sorted(
            (int(value) for column, _, value in split_names if column == COMMIT_COLUMN),
            reverse=True,
        )

    def next_number(self) -> int:
        """Return the next commit number and claim its subdirectory for this run."""
        commit_no = max(self.numbers(), default=0) + 1
        storage.claim_folder(self.subfolder(commit_no))
        return commit_no

    def latest(self) -> int | None:
        """Return the number of the latest committed write, or None if there is none."""
        committed = (
            commit_no
            for commit_no in self.numbers()
            if storage.exists(self.spark, self._marker(commit_no))
        )
        return next(committed, None)

    def details(self, commit_no: int) -> dict:
        return json.loads(storage.read_text(self.spark, self._marker(commit_no)))

    def commit(self, commit_no: int, metadata: dict) -> None:
        storage.write_text(self.spark, self._marker(commit_no), json.dumps(metadata))
        log.info("Committed %s", self.subfolder(commit_no))

    def write(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a new subdirectory, commit it and return its path."""
        commit_no = self.next_number()
        write_fn(self.subfolder(commit_no))
        self.commit(commit_no, {})
        return self.subfolder(commit_no)

    def finished_folder(self) -> str:
        """Return the subdirectory of the latest committed write."""
        commit_no = self.latest()
        if commit_no is None:
            raise FileNotFoundError(f"There is no finished output at {self.path}")
        return self.subfolder(commit_no)

    def _marker(self, commit_no: int) -> str:
        return f"{self.subfolder(commit_no)}/{MARKER}"
