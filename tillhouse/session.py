"""Spark session setup and shared scratch storage for intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import storage

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Input arrives as many small files, and the default would pack only 32 of them into a task.
    "spark.sql.files.openCostInBytes": "1m",
    # Streaming and iterative jobs reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return storage.make_temporary_folder(
        spark, shared_folder(spark), f"tillhouse-{label}"
    )


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the results that this thread materialized in the block, so streams do not accumulate them."""
    with storage.temporary_folder(
        spark, shared_folder(spark), "tillhouse-steps"
    ) as temp_dir:
        token = _step_folder.set(temp_dir)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read the result back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it also gives the
    optimizer accurate size statistics and allows column pruning downstream.
    """
    spark = rows.sparkSession
    path = f"{_step_folder.get() or scratch_folder(spark, 'step')}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory for reliable checkpoints, unless a checkpoint directory is already set."""
    checkpoint_dir = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Reliably checkpoint ``rows`` so that every later action sees the same rows, partitioning and order."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.table(
        {
            name: [row[index] for row in rows]
            for index, name in enumerate(struct_type.names)
        }
    )
    return spark.createDataFrame(arrow_table, struct_type)


def ensure_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Use before a step that costs far more than the scan."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *keys)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting for a call that snapshots the config, such as starting a stream."""
    with _settings_lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    # Without this, AQE would not adapt the number of cached partitions to the data size.
    with setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
