"""Conform files with per-cell types to a layout by parsing their string values."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    create_map,
    desc,
    explode,
    get,
    greatest,
    inline_outer,
    lit,
    map_from_entries,
    mode,
    nullif,
    posexplode,
    size,
    some,
    struct,
    transform,
    when,
)

from tillhouse import schemas
from tillhouse.functions import cells, values
from tillhouse.session import cached
from tillhouse.sources import records
from tillhouse.sources.delivery import VALUE_LOST, Delivery, Layout

# A double represents every integer up to this value exactly.
MAX_EXACT_DOUBLE_INT = 2**53


class Conformed(Delivery):
    """Records (see ``sources.records``) conformed to a layout."""

    def __init__(self, records_df: DataFrame, layout: Layout = Layout()):
        self.layout = layout
        for name, alias in layout.aliases.items():
            records_df = records_df.withColumn(
                "columns", _with_alias_resolved(name, alias)
            )
        raw_values = {
            name: records.get_column_value("cells", name) for name in layout.columns
        }
        typed_values = struct(
            *[self._typed(name, text).alias(name) for name, text in raw_values.items()]
        )
        failed_casts = [
            when(text.isNotNull() & col("typed")[name].isNull(), name)
            for name, text in raw_values.items()
        ]
        matches_schema = (
            records.is_valid_record()
            & _has_only_declared_columns(layout.columns)
            & coalesce(*failed_casts, lit(None)).isNull()
        )
        # Most records need only their typed values. Dropping their raw strings keeps the cache small.
        details = {name: col(name) for name in ("columns", "cells", "kinds")}
        details["unfit"] = array(*failed_casts).cast("array<string>")
        self._parsed = records_df.withColumn("typed", typed_values).withColumns(
            {name: when(~matches_schema, detail) for name, detail in details.items()}
        )

    @contextmanager
    def read_once(self) -> Iterator["Conformed"]:
        with cached(self._parsed):
            yield self

    @cached_property
    def found_columns(self) -> dict[str, str]:
        """Column types by name, with common columns first in their usual order, followed by rare ones."""
        column_stats = self._most_common_names[: self.layout.own_columns]
        max_file_count = max((stats.files for stats in column_stats), default=0)
        column_stats.sort(
            key=lambda stats: (
                2 * stats.files <= max_file_count,
                stats.usual_position,
                stats.name,
            )
        )
        return {
            stats.name: self.layout.columns.get(stats.name) or _widest_type(stats)
            for stats in column_stats
        }

    @property
    def has_other_columns(self) -> bool:
        return len(self._most_common_names) > self.layout.own_columns

    def column_names(self) -> list[str]:
        if not self.has_other_columns:
            return sorted(self.found_columns)
        names_df = (
            self._parsed.filter(records.is_header())
            .select(explode("columns"))
            .dropna()
            .distinct()
        )
        return sorted(name for (name,) in names_df.collect())

    def declared_rows(self, *metadata_cols: Column | str) -> DataFrame:
        return self._parsed.filter(records.is_valid_record()).select(
            "typed.*", *metadata_cols
        )

    def rows(self, *metadata_cols: Column | str) -> DataFrame:
        stored_names, map_name = self._stored_names()
        extra_cols = [
            _extra_value(name, self.found_columns[name]).alias(stored_names[name])
            for name in stored_names
        ]
        if self.has_other_columns:
            extra_cols.append(
                _extra_cells_map([*self.layout.columns, *stored_names]).alias(map_name)
            )
        return self.declared_rows(*extra_cols, *metadata_cols)

    def issues(self) -> DataFrame:
        """Return data quality issues. A value is lost if its cast fails or its column name is missing or a duplicate."""

        def get_lost_value(value: Column, position: Column) -> Column:
            name = get("columns", position)
            is_first_occurrence = array_position("columns", name).eqNullSafe(
                position + 1
            )
            is_lost = value.isNotNull() & (
                ~is_first_occurrence | array_contains("unfit", name)
            )
            return when(
                is_lost, struct(name.alias("column_name"), value.alias("value"))
            )

        problem = col("problem")
        lost_values = when(
            problem.isNull(), array_compact(transform("cells", get_lost_value))
        )
        return (
            self._parsed.select("*", inline_outer(lost_values))
            .filter(problem.isNotNull() | col("value").isNotNull())
            .select(
                "file_name",
                nullif("record_no", lit(0)).alias("record_no"),
                coalesce(problem, lit(VALUE_LOST)).alias("problem"),
                "column_name",
                "value",
                when(problem.isNotNull(), col("cells")).alias("cells"),
            )
        )

    @cached_property
    def _most_common_names(self) -> list[Row]:
        """Statistics and cell types of the ``own_columns`` most common columns, plus one more to detect overflow."""
        text = when(~col("name").isin(*self.layout.columns), get("cells", col("pos")))
        return (
            self._parsed.filter(col("problem").isNull())
            .select(
                "record_no",
                "cells",
                "kinds",
                posexplode("columns").alias("pos", "name"),
            )
            .filter(col("name").isNotNull())
            .groupBy("name")
            .agg(
                mode(when(records.is_header(), col("pos")), deterministic=True).alias(
                    "usual_position"
                ),
                count_if(records.is_header()).alias("files"),
                collect_set(
                    cells.infer_lossless_type(text, get("kinds", col("pos")))
                ).alias("types"),
                some(
                    ~cells.whole_number(text).between(
                        -MAX_EXACT_DOUBLE_INT, MAX_EXACT_DOUBLE_INT
                    )
                ).alias("has_long_numbers"),
            )
            .orderBy(desc("files"), "usual_position", "name")
            .take(self.layout.own_columns + 1)
        )

    def _typed(self, name: str, text: Column) -> Column:
        if name in self.layout.epoch_millis:
            return cells.epoch_millis(text)
        return cells.parse(
            text, records.get_column_value("kinds", name), self.layout.columns[name]
        )


def _with_alias_resolved(name: str, alias: str) -> Column:
    renamed = transform(
        "columns", lambda column: when(column == alias, name).otherwise(column)
    )
    return when(array_contains("columns", name), col("columns")).otherwise(renamed)


def _has_only_declared_columns(declared_columns: schemas.Columns) -> Column:
    """Check that a record has only declared columns, with no duplicates."""
    presence_flags = [
        array_contains("columns", name).eqNullSafe(True).cast("int")
        for name in declared_columns
    ]
    return greatest(size("columns"), size("cells")) == sum(presence_flags)


def _extra_value(name: str, data_type: str) -> Column:
    text = records.get_column_value("cells", name)
    return (
        cells.whole_number(text) if data_type == "bigint" else text.try_cast(data_type)
    )


def _extra_cells_map(excluded_names: list[str]) -> Column:
    """Return a map of a record's non-null cells by column name, omitting ``excluded_names``."""

    def to_map_entry(text: Column, position: Column) -> Column:
        name = get("columns", position)
        is_extra = (
            text.isNotNull()
            & ~name.isin(excluded_names)
            & (array_position("columns", name) == position + 1)
        )
        return when(is_extra, struct(name, text))

    extra_cells = map_from_entries(array_compact(transform("cells", to_map_entry)))
    return coalesce(extra_cells, create_map().cast("map<string,string>"))


def _widest_type(stats: Row) -> str:
    if {"bigint", "double"} == set(stats.types) and not stats.has_long_numbers:
        return "double"
    return values.common_type(stats.types)
