"""Run many small jobs concurrently to hide most of Spark's per-job overhead."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from casalens.cli import jobs


@contextmanager
def running(
    spark: SparkSession, source: str, names: Iterable[str]
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Submit the named jobs on `source` and yield their futures by name. Jobs not yet started are cancelled on exit."""
    jobs_by_name = jobs()
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            name: pool.submit(
                lambda job=jobs_by_name[name]: job(spark, source).toArrow()
            )
            for name in names
        }
    finally:
        pool.shutdown(cancel_futures=True)
