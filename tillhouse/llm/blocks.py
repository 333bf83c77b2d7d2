"""Batch whole texts into size-bounded blocks for Python tasks.

Task memory scales with the block size (or the longest text, if larger) rather than with the partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import bytes_and_offsets

BLOCK_BYTES = 4 << 20
# Per-row overhead counted towards the block size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64


def blocks(
    arrays: Iterable[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.LargeBinaryArray]:
    """Rebatch binary values into blocks. Boundaries depend only on the values, not on the input batching."""
    pending, remaining_bytes = [], block_bytes
    for array in arrays:
        array = array.cast(pa.large_binary())
        while len(array):
            cumulative_bytes = np.cumsum(
                np.diff(bytes_and_offsets(array)[1]) + ROW_BYTES
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(array)
            )
            pending.append(array[:n_rows])
            array = array[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_arrays(pending)
                pending, remaining_bytes = [], block_bytes
                release_memory()
    if pending:
        yield pa.concat_arrays(pending)
    release_memory()


def release_memory() -> None:
    """Release unused memory. Arrow and NumPy each retain freed memory, so their peaks would otherwise add up."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_blocks(
    values: Column,
    block_fn: Callable[[pa.LargeBinaryArray], Mapping[str, Any]],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Map each binary value to a ``schema_ddl`` struct. ``block_fn`` takes a block and returns one array per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_arrow_array(column: Any, data_type: pa.DataType) -> pa.Array:
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    def process_blocks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in blocks(arrays, block_bytes):
            result = block_fn(block)
            columns = [
                to_arrow_array(result[field.name], field.type) for field in arrow_fields
            ]
            yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Mark the UDF nondeterministic so that Spark does not inline it into filters on its result and evaluate it twice.
    return arrow_udf(process_blocks, schema).asNondeterministic()(values)


class WorkerCache:
    """Lazily builds an object from broadcast data once per Python worker and caches it across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
