"""Conform files read by Spark's native sources to a layout using only casts: no string parsing, cache or shuffle."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    map_filter,
    map_from_arrays,
    struct,
    when,
)

from tillhouse import schemas
from tillhouse.functions import cells, values
from tillhouse.functions.times import from_epoch_millis
from tillhouse.operators.joins import union_all
from tillhouse.session import create_local_df
from tillhouse.sources import records
from tillhouse.sources.delivery import ISSUE_SCHEMA, VALUE_LOST, Delivery, Layout


@dataclass(frozen=True)
class Scan:
    """Files that share a schema. ``rows`` has ``file_name``, ``arrived_at`` and the source columns named by position.

    ``record_no`` numbers the rows within each file. It may require a shuffle, so it is evaluated only when needed.
    """

    names: list[str]
    types: list[str]
    rows: DataFrame
    record_no: Column

    @classmethod
    def of(cls, files: DataFrame, record_no: Column, **origin: Column) -> "Scan":
        """Build a scan. ``origin`` supplies ``file_name``, ``arrived_at`` and any columns ``record_no`` depends on."""
        columns = [
            values.normalise_value(col(schemas.quoted(name)), data_type)
            for name, data_type in files.dtypes
        ]
        projection = {
            f"_{index}": column for index, column in enumerate(columns)
        } | origin
        df = files.select([column.alias(name) for name, column in projection.items()])
        return cls(
            files.columns,
            [data_type for _, data_type in df.dtypes[: len(columns)]],
            df,
            record_no,
        )

    def column(self, name: str) -> tuple[Column, str]:
        """Return a column and its data type, or a null string column if it is missing from the files."""
        if name not in self.names:
            return lit(None).cast("string"), "string"
        return col(f"_{self.names.index(name)}"), self.types[self.names.index(name)]

    def texts(self, names: Sequence[str]) -> Column:
        return array(
            *[values.cast_to_string(*self.column(name)) for name in names]
        ).cast("array<string>")

    def records(self) -> DataFrame:
        """Return the rows in the ``sources.records`` format, without header rows."""
        kinds = [
            (
                cells.NUMBER
                if kind in (*cells.INTEGRAL_TYPES, *cells.FLOAT_TYPES)
                else kind
            )
            for kind in self.types
        ]
        kinds = [
            "string" if kind.startswith((*values.NESTED_TYPES, "binary")) else kind
            for kind in kinds
        ]
        return self.rows.select(
            *records.FILE_COLUMNS,
            self.record_no.cast("bigint").alias("record_no"),
            lit(self.names).cast("array<string>").alias("columns"),
            self.texts(self.names).alias("cells"),
            lit(kinds).cast("array<string>").alias("kinds"),
        )


class TypedDelivery(Delivery):
    """A delivery of typed files. Undeclared columns keep their source type, widened if it differs between files."""

    def __init__(
        self,
        spark: SparkSession,
        scans: Sequence[Scan],
        layout: Layout,
        unreadable_df: DataFrame | None = None,
    ):
        """``scans`` must list the most common schema first. ``unreadable_df`` has a ``problem`` per ``file_name``."""
        self.layout = layout
        self._spark = spark
        self._unreadable = unreadable_df
        self._scans = [self._with_aliases_resolved(scan) for scan in scans] or [
            Scan(
                [],
                [],
                create_local_df(
                    spark, [], "file_name string, arrived_at timestamp_ntz"
                ),
                lit(None),
            )
        ]

    @cached_property
    def found_columns(self) -> dict[str, str]:
        types = defaultdict(set)
        for scan in self._scans:
            for name, data_type in zip(scan.names, scan.types):
                types[name].add(data_type)
        top_level_names = list(types)[: self.layout.own_columns]
        return {
            name: self.layout.columns.get(name) or values.common_type(types[name])
            for name in top_level_names
        }

    @property
    def has_other_columns(self) -> bool:
        return len(self.column_names()) > len(self.found_columns)

    def column_names(self) -> list[str]:
        return sorted({name for scan in self._scans for name in scan.names})

    def declared_rows(self, *origin: Column | str) -> DataFrame:
        return self._select(lambda scan: origin)

    def rows(self, *origin: Column | str) -> DataFrame:
        stored_names, map_name = self._stored_names()

        def get_extra_columns(scan: Scan) -> list[Column | str]:
            columns = [
                self._value(scan, name, self.found_columns[name]).alias(
                    stored_names[name]
                )
                for name in stored_names
            ]
            if self.has_other_columns:
                names = [
                    name
                    for name in scan.names
                    if name not in stored_names and name not in self.layout.columns
                ]
                overflow_map = map_from_arrays(
                    lit(names).cast("array<string>"), scan.texts(names)
                )
                columns.append(
                    map_filter(overflow_map, lambda _, value: value.isNotNull()).alias(
                        map_name
                    )
                )
            return [*columns, *origin]

        return self._select(get_extra_columns)

    def issues(self) -> DataFrame:
        """Return unreadable files and failed casts. Only files with a potentially lossy cast are scanned."""
        issue_dfs = [
            create_local_df(self._spark, [], ISSUE_SCHEMA),
            *([] if self._unreadable is None else [self._unreadable]),
        ]
        lossy_scans = [
            (scan, failures)
            for scan in self._scans
            if (failures := self._lost_values(scan))
        ]
        affected_dfs = [
            scan.rows.filter(coalesce(*failures).isNotNull()).select("file_name")
            for scan, failures in lossy_scans
        ]
        if affected_dfs and union_all(affected_dfs).count():
            for scan, failures in lossy_scans:
                numbered_df = scan.rows.withColumn(
                    "record_no", scan.record_no.cast("bigint")
                )
                entries = inline(array_compact(array(*failures)))
                issue_dfs.append(
                    numbered_df.select(
                        "file_name",
                        "record_no",
                        lit(VALUE_LOST).alias("problem"),
                        entries,
                    )
                )
        return union_all(issue_dfs)

    def _with_aliases_resolved(self, scan: Scan) -> Scan:
        canonical_names = {
            alias: name
            for name, alias in self.layout.aliases.items()
            if name not in scan.names
        }
        return replace(
            scan, names=[canonical_names.get(name, name) for name in scan.names]
        )

    def _select(
        self, get_extra_columns: Callable[[Scan], Sequence[Column | str]]
    ) -> DataFrame:
        def get_declared_columns(scan: Scan) -> list[Column]:
            return [
                self._value(scan, name, data_type).alias(name)
                for name, data_type in self.layout.columns.items()
            ]

        return union_all(
            scan.rows.select(*get_declared_columns(scan), *get_extra_columns(scan))
            for scan in self._scans
        )

    def _value(self, scan: Scan, name: str, target_type: str) -> Column:
        value, source_type = scan.column(name)
        if name not in scan.names:
            return (
                lit(None)
                if target_type.startswith(values.NESTED_TYPES)
                else lit(None).cast(target_type)
            )
        if name in self.layout.epoch_millis and source_type != target_type:
            millis = values.cast_value(value, source_type, "bigint")
            direct_cast = values.cast_value(value, source_type, target_type)
            return when(millis.isNull(), direct_cast).otherwise(
                from_epoch_millis(millis)
            )
        return values.cast_value(value, source_type, target_type)

    def _lost_values(self, scan: Scan) -> list[Column]:
        """Return a (column name, string value) struct per potentially lossy cast, null unless the cast fails."""
        failures = []
        for name, target_type in self.layout.columns.items():
            value, source_type = scan.column(name)
            if name in scan.names and not values.is_lossless_cast(
                source_type, target_type
            ):
                entry = struct(
                    lit(name).alias("column_name"),
                    values.cast_to_string(value, source_type).alias("value"),
                )
                failures.append(
                    when(
                        value.isNotNull()
                        & self._value(scan, name, target_type).isNull(),
                        entry,
                    )
                )
        return failures
