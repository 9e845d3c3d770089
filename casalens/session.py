"""Spark session setup and concurrency helpers."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("casalens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run `tasks` in a thread pool so their Spark jobs overlap, and return the results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


@contextmanager
def alongside(
    spark: SparkSession, task: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run `task` in a background thread and yield its future. Wait for it on exit, even if the block raises."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(task))


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
