"""Run a job's independent steps concurrently, so that small steps do not leave the cluster idle."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8


def run_each(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``step`` concurrently for every item. A failure is raised only after all items have finished."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step), item) for item in items
        ]
    return [future.result() for future in futures]


def retry_once(step: Callable[[Item], Result]) -> Callable[[Item], Result]:
    """Wrap ``step`` to retry once on failure. A second failure is raised."""

    def run_with_retry(item: Item) -> Result:
        try:
            return step(item)
        except Exception:
            log.warning("Step %s failed and is tried once more", item, exc_info=True)
            return step(item)

    return run_with_retry
