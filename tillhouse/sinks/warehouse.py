"""Warehouse tables stored as plain Parquet, with atomic commits and support for idempotent writes."""

import json
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from tillhouse import schemas, storage
from tillhouse.operators.joins import not_among
from tillhouse.session import scratch_folder
from tillhouse.sinks.commits import COMMIT_COLUMN, CommitFolder
from tillhouse.steps import run_each

log = logging.getLogger(__name__)

Bookmark = int | str | dict | None

TOMBSTONE_COLUMN = "_removed"
PUBLISHED = "_published"
# ``Table.fold`` compacts a table once its data spans more commits than this.
MAX_PARTS = 8


def _is_not_removed() -> Column:
    return ~col(TOMBSTONE_COLUMN).eqNullSafe(True)


@dataclass(frozen=True)
class Version:
    """A table snapshot: the commits that hold its data files (``parts``, oldest first) and their layout.

    ``rewritten`` maps each overwritten partition to the commit that replaced it. Its older files are ignored.
    """

    folder: CommitFolder
    number: int
    schema: StructType
    key: list[str]
    partition_by: list[str]
    parts: list[int]
    mark: Bookmark
    rewritten: dict[str, int] = field(default_factory=dict)

    def commit(self) -> None:
        """Commit this snapshot as the table's current version and update its published catalog views."""
        layout = {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "partition_by": self.partition_by,
        }
        self.folder.commit(
            self.number,
            {
                **layout,
                "parts": self.parts,
                "mark": self.mark,
                "rewritten": self.rewritten,
            },
        )
        self.update_views()

    def read(self, keys: Column | None = None) -> DataFrame:
        """Read the snapshot. ``keys`` is an optional filter, restricted to key columns if the table has a key."""
        columns = [schemas.quoted(name) for name in self.schema.names]
        if not self.key or len(self.parts) <= 1:
            return self._scan(self.parts, keys).select(*columns)
        changes_df = self.latest_rows(self.parts[1:], keys)
        unchanged_df = not_among(
            self._scan(self.parts[:1], keys),
            self._scan(self.parts[1:], keys),
            *self.key,
        )
        return unchanged_df.select(*columns).union(
            changes_df.filter(_is_not_removed()).select(*columns)
        )

    def latest_rows(self, parts: list[int], keys: Column | None = None) -> DataFrame:
        """Return the latest row per key in the given commits, including tombstones, or all rows if there is no key."""
        df = self._scan(parts, keys)
        if not self.key:
            return df.drop(TOMBSTONE_COLUMN, COMMIT_COLUMN)
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(COMMIT_COLUMN))
        )
        return (
            df.withColumn("_age", recency_rank)
            .filter(col("_age") == 1)
            .drop("_age", COMMIT_COLUMN)
        )

    def partitions(self, commit_no: int) -> list[str]:
        """List a commit's partition directories that no later commit has overwritten."""
        names = storage.list_folder(self.folder.spark, self.folder.subfolder(commit_no))
        return [
            name
            for name in names
            if "=" in name and self.rewritten.get(name, 0) <= commit_no
        ]

    def update_views(self) -> None:
        """Point the table's published views at this snapshot's files. Each view is updated atomically."""
        spark = self.folder.spark
        published_dir = f"{self.folder.path}/{PUBLISHED}"
        for database in filter(
            str.isidentifier, storage.list_folder(spark, published_dir)
        ):
            query = self._as_sql(
                hidden=json.loads(
                    storage.read_text(spark, f"{published_dir}/{database}")
                )
            )
            view = f"{schemas.quoted(database)}.{schemas.quoted(self.folder.path.rpartition('/')[2])}"
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {schemas.quoted(database)}")
            spark.sql(
                f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
            )

    def _as_sql(self, hidden: list[str]) -> str:
        view_columns = {
            schemas.quoted(column.name): column.dataType
            for column in self.schema
            if column.name not in hidden
        }
        typed_nulls = ", ".join(
            f"CAST(NULL AS {data_type.simpleString()}) AS {name}"
            for name, data_type in view_columns.items()
        )
        data_commits = [
            commit_no
            for commit_no in self.parts
            if not self.partition_by or self.partitions(commit_no)
        ]
        scans = [
            f"SELECT {', '.join(view_columns)} FROM parquet.{schemas.quoted(path)}"
            for path in self._paths(data_commits)
        ]
        return " UNION ALL ".join(scans) or f"SELECT {typed_nulls} WHERE false"

    def _paths(self, parts: list[int]) -> list[str]:
        last_rewrite = max(self.rewritten.values(), default=0)
        paths = []
        for commit_no in parts:
            commit_dir = self.folder.subfolder(commit_no)
            paths += (
                [f"{commit_dir}/{name}" for name in self.partitions(commit_no)]
                if commit_no < last_rewrite
                else [commit_dir]
            )
        return paths

    def _scan(self, parts: list[int], keys: Column | None) -> DataFrame:
        read_schema = (
            StructType(list(self.schema))
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(COMMIT_COLUMN, "long")
        )
        if not (paths := self._paths(parts)):
            return self.folder.spark.createDataFrame([], read_schema).limit(0)
        df = (
            self.folder.spark.read.schema(read_schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return df if keys is None else df.filter(keys)


class Table:
    """A table where every change is one atomic commit, so readers never see a partial write.

    A write can carry a bookmark (``mark``), such as a batch ID. It is skipped if the table's last write had the
    same bookmark, which makes retrying an interrupted batch idempotent. ``key`` is required only for upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._folder = CommitFolder(spark, path)

    def current(self) -> Version | None:
        """Return the latest committed version, or None if the table does not exist or has no commits."""
        commit_no = self._folder.latest()
        if commit_no is None:
            return None
        metadata = self._folder.details(commit_no)
        return Version(
            self._folder,
            commit_no,
            StructType.fromJson(metadata.pop("schema")),
            **metadata,
        )

    def exists(self) -> bool:
        return self._folder.latest() is not None

    def mark(self) -> Bookmark:
        version = self.current()
        return version.mark if version else None

    def has(self, mark: Bookmark) -> bool:
        return mark is not None and mark == self.mark()

    def unmark(self) -> None:
        """Clear the bookmark but keep the data, so that the next write with that bookmark is not skipped."""
        if self.mark() is not None:
            replace(
                self._required(), number=self._folder.next_number(), mark=None
            ).commit()

    def read(self, keys: Column | None = None) -> DataFrame:
        """Read the current snapshot (see ``Version.read``). Later writes do not affect the returned DataFrame."""
        return self._required().read(keys)

    def create(self, columns: schemas.Columns) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            schema = StructType.fromDDL(schemas.ddl(columns))
            commit_no = self._folder.next_number()
            Version(
                self._folder, commit_no, schema, self.key, self.partition_by, [], None
            ).commit()
        return self

    def store(
        self, build_fn: Callable[[], DataFrame], refresh: bool = False
    ) -> "Table":
        """Write the result of ``build_fn`` if the table does not exist or ``refresh`` is set."""
        if refresh or not self.exists():
            return self.replace(build_fn())
        log.info("%s exists and stays as it is", self.path)
        return self

    def stage(self, rows: DataFrame, mark: Bookmark = None) -> Version:
        """Write a replacement version that is not visible to readers until it is committed."""
        commit_no = self._write(rows)
        return Version(
            self._folder,
            commit_no,
            rows.schema,
            self.key,
            self.partition_by,
            [commit_no],
            mark,
        )

    def replace(self, rows: DataFrame, mark: Bookmark = None) -> "Table":
        """Overwrite the data and schema. The previous version stays readable until the new one is committed."""
        if not self.has(mark):
            self.stage(rows, mark).commit()
        return self

    def append(self, rows: DataFrame, mark: Bookmark = None) -> "Table":
        """Append rows as new files, leaving existing files untouched."""
        return self._extend(rows, mark)

    def upsert(self, rows: DataFrame, mark: Bookmark = None) -> "Table":
        """Insert or update rows by key. Input keys must be unique; a true ``TOMBSTONE_COLUMN`` deletes the key.

        Only the given rows are written. They override older rows at read time (merge-on-read) until compacted.
        """
        if not self.key:
            raise ValueError(f"Table {self.name} needs a key for an upsert")
        return self._extend(rows, mark).fold()

    def take_back(self, mark: Bookmark) -> None:
        """Roll back the last append or upsert if it carried this bookmark."""
        version = self._required()
        if version.mark == mark:
            replace(
                version,
                number=self._folder.next_number(),
                parts=version.parts[:-1],
                mark=None,
            ).commit()

    def fold(self) -> "Table":
        """Compact the newest commits into one when there are more than ``MAX_PARTS``, to keep reads cheap.

        An older commit is included only if it is no larger than all later commits combined. Write amplification
        therefore grows logarithmically with table size.
        """
        version = self._required()
        if len(version.parts) > MAX_PARTS:
            sizes = [
                storage.size(self.spark, self._folder.subfolder(commit_no))
                for commit_no in version.parts
            ]
            start_index = len(sizes) - 2
            while start_index and sizes[start_index - 1] <= sum(sizes[start_index:]):
                start_index -= 1
            merged_df = (
                version.latest_rows(version.parts[start_index:])
                if start_index
                else version.read()
            )
            # Sorting by the leading column enables data skipping for range filters on it.
            sort_column = schemas.quoted((self.key or merged_df.columns)[0])
            new_commit_no = self._write(
                merged_df if self.partition_by else merged_df.sort(sort_column)
            )
            replace(
                version,
                number=new_commit_no,
                parts=[*version.parts[:start_index], new_commit_no],
            ).commit()
        return self

    def replace_partitions(self, rows: DataFrame) -> "Table":
        """Overwrite the partitions present in ``rows``, with one file per task. Other partitions are untouched."""
        version = self._required()
        if version.key or len(version.partition_by) != 1:
            raise ValueError(
                f"Table {self.name} must have one partition column and no key"
            )
        new_commit_no = self._write_files(rows, version.partition_by)
        rewritten = version.rewritten | dict.fromkeys(
            version.partitions(new_commit_no), new_commit_no
        )
        version = replace(version, number=new_commit_no, rewritten=rewritten)
        replace(
            version,
            parts=[
                commit_no
                for commit_no in (*version.parts, new_commit_no)
                if version.partitions(commit_no)
            ],
        ).commit()
        return self

    def compact(self) -> Version:
        """Compact a table that appends or upserts have spread over several commits into a single commit."""
        version = self._required()
        if len(version.parts) != 1:
            target_table = Table(
                self.spark, self.path, version.key, version.partition_by
            )
            version = target_table.stage(version.read().hint("rebalance"), version.mark)
            version.commit()
        return version

    def publish(
        self, database: str | None = None, hidden: Sequence[str] = ()
    ) -> DataFrame:
        """Register the table as a SQL view without the ``hidden`` columns, and return the view as a DataFrame.

        Without ``database``, this is a session-scoped temporary view of the current snapshot. With one, it is a
        catalog view that is visible to other sessions and dashboard tools and is updated on every later commit.
        """
        view = schemas.quoted(self.name)
        version = self._required()
        if database is None:
            version.read().drop(*hidden).createOrReplaceTempView(view)
            return self.spark.table(view)
        if version.key or not database.isidentifier():
            raise ValueError(
                "Only tables without a key can be published, and only in a database with a plain name"
            )
        if not storage.exists(self.spark, f"{self.path}/{PUBLISHED}/{database}"):
            storage.write_text(
                self.spark, f"{self.path}/{PUBLISHED}/{database}", json.dumps(hidden)
            )
        version.update_views()
        return self.spark.table(f"{schemas.quoted(database)}.{view}")

    def superseded(self) -> list[str]:
        """List the directories that the current version no longer references."""
        return [path for _, path in self._superseded()]

    def release(self) -> list[str]:
        """Delete the superseded directories written by this run and return the rest for a retention job to delete.

        This invalidates DataFrames previously read from the table.
        """
        return [
            path
            for commit_dir, path in self._superseded()
            if not storage.release(self.spark, path, inside=commit_dir)
        ]

    def _superseded(self) -> list[tuple[str, str]]:
        """Return ``(commit directory, superseded directory)`` pairs."""
        version, superseded_dirs = self._required(), []
        for commit_no in self._folder.numbers():
            commit_dir = self._folder.subfolder(commit_no)
            if commit_no in version.parts:
                names = (
                    storage.list_folder(self.spark, commit_dir)
                    if version.rewritten
                    else []
                )
                superseded_dirs += [
                    (commit_dir, f"{commit_dir}/{name}")
                    for name in names
                    if version.rewritten.get(name, 0) > commit_no
                ]
            elif commit_no < version.number:
                superseded_dirs.append((commit_dir, commit_dir))
        return superseded_dirs

    def _required(self) -> Version:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"There is no finished table at {self.path}")
        return version

    def _write(self, rows: DataFrame) -> int:
        # Rebalancing coalesces a small partition into few files while still splitting a large one across tasks.
        output_df = (
            rows.hint("rebalance", *self.partition_by) if self.partition_by else rows
        )
        return self._write_files(output_df, self.partition_by)

    def _write_files(self, rows: DataFrame, partition_by: Sequence[str]) -> int:
        commit_no = self._folder.next_number()
        rows.write.partitionBy(*partition_by).parquet(self._folder.subfolder(commit_no))
        return commit_no

    def _extend(self, rows: DataFrame, mark: Bookmark) -> "Table":
        columns = {
            name: data_type
            for name, data_type in rows.dtypes
            if name != TOMBSTONE_COLUMN
        }
        base_version = self.create(columns)._required()
        if mark is not None and mark == base_version.mark:
            return self
        if columns != {
            field.name: field.dataType.simpleString() for field in base_version.schema
        }:
            raise ValueError(
                f"Table {self.name} holds {base_version.schema.simpleString()}, not {columns}"
            )
        if (self.key, self.partition_by) != (
            base_version.key,
            base_version.partition_by,
        ):
            raise ValueError(
                f"Table {self.name} was stored with another key or partitioning"
            )
        if TOMBSTONE_COLUMN in rows.columns and not base_version.parts:
            rows = rows.filter(_is_not_removed()).drop(TOMBSTONE_COLUMN)
        commit_no = self._write(rows)
        replace(
            base_version,
            number=commit_no,
            parts=[*base_version.parts, commit_no],
            mark=mark,
        ).commit()
        return self


class Warehouse:
    """A directory of tables. Without a location, it uses scratch storage that lasts until the application ends."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            location.rstrip("/") if location else scratch_folder(spark, "warehouse")
        )

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> Table:
        if not re.fullmatch(r"\w[\w .-]*", name):
            raise ValueError(f"{name!r} cannot be the name of a table")
        return Table(self.spark, f"{self.location}/{name}", key, partition_by)

    def stage_together(
        self, tables: Mapping[str, DataFrame], mark: Bookmark = None
    ) -> list[Version]:
        """Stage replacement versions of several tables concurrently, without committing any."""
        return run_each(
            self.spark, lambda name: self.table(name).stage(tables[name], mark), tables
        )

    def replace_together(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables, committing only after all are staged, and return their new contents."""
        staged_versions = self.stage_together(tables)
        for version in staged_versions:
            version.commit()
        return [version.read() for version in staged_versions]
