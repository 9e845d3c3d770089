"""Streaming table sinks that are safe to stop and restart at any point.

A run processes all available data in as many micro-batches as needed, then stops. Checkpoints are stored
alongside the tables, so the next run with the same output directory resumes from them.

Streaming state is kept in these tables instead of Spark's state store. Late rows must never be dropped,
so there is no watermark to evict keys from the state store. Its deduplication would also cause skew
by sending every copy of a heavily duplicated row to one task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from casalens.sources.incremental import IncrementalTable
from casalens.sources.scratch import materialize, scratch_scope
from casalens.sources.store import Store


def utc_day(timestamp_col: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"


def _run_to_completion(writer: DataStreamWriter, store: Store, name: str) -> None:
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{store.folder}/progress/{name}"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame], object],
) -> None:
    """Call `handler` on each micro-batch not yet checkpointed under `name`. A restart may replay the last batch.

    Scratch tables created by a batch are released when it finishes.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            handler(batch_df)

    _run_to_completion(stream_df.writeStream.foreachBatch(process_batch), store, name)


def append_all(
    stream_df: DataFrame, store: Store, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the stream's rows exactly once to the Parquet table `name`, and return the full table."""
    path = store.open_for_appends(name)
    _run_to_completion(
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        store,
        name,
    )
    return store.spark.read.schema(stream_df.schema).parquet(path)


def append_deduplicated(table: IncrementalTable, df: DataFrame, key: str) -> DataFrame:
    """Append the distinct rows of `df` whose `key` is not yet in the table, and return all distinct rows of `df`.

    A redelivered row is identical to the original and maps to the same bucket, so only the buckets of `df` are scanned.
    """
    distinct_df = materialize(df.distinct())
    table.commit(distinct_df.join(table.beside(distinct_df), key, "left_anti"))
    return distinct_df
