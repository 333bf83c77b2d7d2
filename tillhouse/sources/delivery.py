"""Common reader interface: expose files with differing schemas as one typed table plus data quality issues."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame

from tillhouse import schemas

VALUE_LOST = "value became null"
ISSUE_SCHEMA = "file_name string, record_no bigint, problem string, column_name string, value string, cells array<string>"
OTHER_COLUMNS = "other_columns"


@dataclass(frozen=True)
class Layout:
    """A feed's declared schema and column handling options.

    ``aliases`` maps a column name to a fallback name, used when a file lacks that column.
    ``epoch_millis`` lists the timestamp columns encoded as milliseconds since the Unix epoch.
    ``own_columns`` limits how many names become top-level columns, preferring those found in the most files.
    The rest (e.g. when a file uses row labels as column names) go into the ``other_columns`` map.
    An undeclared column with a ``reserved`` name gets a numeric suffix.
    """

    columns: schemas.Columns = field(default_factory=dict)
    aliases: Mapping[str, str] = field(default_factory=dict)
    epoch_millis: tuple[str, ...] = ()
    own_columns: int = 500
    reserved: tuple[str, ...] = schemas.RESERVED_NAMES


class Delivery(ABC):
    """A batch of files conformed to a layout. Columns are matched by name within each file."""

    layout: Layout

    @contextmanager
    def read_once(self) -> Iterator["Delivery"]:
        """Run expensive decoding only once for all operations within this context."""
        yield self

    @property
    @abstractmethod
    def found_columns(self) -> dict[str, str]:
        """Discovered top-level columns, each mapped to its declared type or an inferred lossless type."""

    @property
    @abstractmethod
    def has_other_columns(self) -> bool:
        """Whether the files contain columns beyond ``found_columns``."""

    @abstractmethod
    def column_names(self) -> list[str]:
        """Return the sorted column names of all readable files."""

    @abstractmethod
    def declared_rows(self, *metadata_cols: Column | str) -> DataFrame:
        """Select the declared columns, then ``metadata_cols`` (expressions over ``file_name`` and ``arrived_at``)."""

    @abstractmethod
    def rows(self, *metadata_cols: Column | str) -> DataFrame:
        """Like ``declared_rows``, but include undeclared columns. This requires inspecting the files first."""

    @abstractmethod
    def issues(self) -> DataFrame:
        """Return one ``ISSUE_SCHEMA`` row per unreadable file, rejected record (with its cells) and lost value."""

    def _stored_names(self) -> tuple[dict[str, str], str]:
        """Return unique output names for the undeclared columns and for the ``other_columns`` map."""
        used_names = {
            name.lower() for name in (*self.layout.columns, *self.layout.reserved)
        }
        extra_names = {
            name: _reserve_unique_name(name, used_names)
            for name in self.found_columns
            if name not in self.layout.columns
        }
        return extra_names, _reserve_unique_name(OTHER_COLUMNS, used_names)


def _reserve_unique_name(name: str, used_names: set[str]) -> str:
    """Return ``name``, with a numeric suffix on a case-insensitive collision, and add the result to ``used_names``."""
    name = name or "unnamed"
    candidates = (name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1))
    unique_name = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    used_names.add(unique_name.lower())
    return unique_name
