import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-11, abs_tol=1e-14)
    return value == other


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, other in zip(actual, expected):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} in place of {other}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def run_sql(query: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``folder`` and return its Spark-style dtypes and its rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(query)
        dtypes = [
            (name, DUCKDB_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        return dtypes, result.fetchall()


def sql_rows(query: str, folder: str) -> list[tuple]:
    return run_sql(query, folder)[1]


def assert_matches_sql(actual_df: DataFrame, query: str, folder: str) -> None:
    expected_dtypes, expected_rows = run_sql(query, folder)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df, expected_rows)


def run_checks_concurrently(
    request, check: Callable, max_workers: int = 4
) -> Iterable[dict[str, Future]]:
    """Run ``check`` concurrently on the parameters of the module's selected tests that use the calling fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers) as pool:
        yield {
            test.name: pool.submit(check, **test.callspec.params)
            for test in tests
            if test.module is request.module
        }
