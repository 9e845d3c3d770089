"""Incremental tables whose write cost scales with the size of the change rather than the size of the table."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from casalens.sources import files
from casalens.sources.manifest import Manifest, Segment
from casalens.sources.store import Store

MOST_SEGMENTS = 8


class IncrementalTable:
    """A bucketed table in a `Store`, where each bucket is a short list of immutable Parquet segments.

    A commit writes only the incoming rows and publishes a new manifest, so it is atomic for readers.
    When a bucket exceeds `MOST_SEGMENTS`, its small, recent segments are compacted. A large segment is
    rewritten only once the newer segments together hold at least as many rows.

    `bucket` is either a SQL expression or a list of columns to hash. All rows with the same key must map
    to the same bucket. A new table uses the number of shuffle partitions as its hash bucket count.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        columns: dict[str, str],
        bucket: str | Sequence[str],
        keys: Sequence[str] = (),
        shown: str = "true",
    ):
        self._store = store
        self.name = name
        self._folder = f"{store.folder}/{name}"
        if version_path := store.current(name):
            self.manifest = Manifest.load(store.spark, version_path)
            if self.manifest is None:
                raise ValueError(
                    f"{version_path} is a plain table; name another output folder."
                )
        else:
            num_partitions = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
            self._publish(Manifest(columns, keys, num_partitions, shown))
        if not isinstance(bucket, str):
            bucket = (
                f"pmod(xxhash64({', '.join(bucket)}), {self.manifest.hash_buckets})"
            )
        self._bucket = f"coalesce(string({bucket}), 'none')"

    def read(self) -> DataFrame:
        """Read the full table, as `Store.read` does."""
        return self.manifest.table(self._store.spark, self._folder)

    def beside(self, rows: DataFrame) -> DataFrame:
        """Read the current rows from only the buckets that `rows` map to, without applying the `shown` filter."""
        affected_buckets = (
            bucket for bucket, in rows.selectExpr(self._bucket).distinct().collect()
        )
        return self._rows(
            filter(None, map(self.manifest.segments.get, affected_buckets))
        ).select(*self.manifest.columns)

    def commit(self, rows: DataFrame) -> None:
        """Upsert `rows`, which must be unique by key, or append them if there are no keys. Empty input is a no-op."""
        commit_id = self.manifest.commits + 1
        commit_df = rows.selectExpr(
            *self.manifest.columns,
            f"{self._bucket} AS _bucket",
            f"{commit_id} AS _commit",
        )
        new_segments = self._write(commit_df)
        if new_segments:
            bucket_segments = {
                bucket: [*self.manifest.segments.get(bucket, []), segment]
                for bucket, segment in new_segments.items()
            }
            segments = self.manifest.segments | self._compact(bucket_segments)
            self._publish(replace(self.manifest, commits=commit_id, segments=segments))

    def unreferenced(self) -> list[str]:
        """List the segment folders not referenced by the current manifest, which the owner may expire."""
        spark = self._store.spark
        referenced_paths = {
            path for segments in self.manifest.segments.values() for path, _ in segments
        }
        write_folders = (
            f"segments/{name}"
            for name in files.children(spark, f"{self._folder}/segments")
        )
        paths = (
            f"{folder}/{name}"
            for folder in write_folders
            for name in files.children(spark, f"{self._folder}/{folder}")
        )
        return [
            f"{self._folder}/{path}"
            for path in paths
            if "/bucket=" in path and path not in referenced_paths
        ]

    def _compact(
        self, bucket_segments: dict[str, list[Segment]]
    ) -> dict[str, list[Segment]]:
        start_indices = {
            bucket: _find_compaction_start(segments)
            for bucket, segments in bucket_segments.items()
            if len(segments) > MOST_SEGMENTS
        }
        if not start_indices:
            return bucket_segments
        compacted = self._write(
            self._rows(
                bucket_segments[bucket][start:]
                for bucket, start in start_indices.items()
            )
        )
        return bucket_segments | {
            bucket: [*bucket_segments[bucket][:start], compacted[bucket]]
            for bucket, start in start_indices.items()
        }

    def _rows(self, segment_lists: Iterable[list[Segment]]) -> DataFrame:
        return self.manifest.rows(self._store.spark, self._folder, segment_lists)

    def _write(self, rows: DataFrame) -> dict[str, Segment]:
        """Write one new segment per bucket.

        Rebalancing produces a single file for a small bucket and splits a large bucket across tasks.
        """
        relative_path = f"segments/{uuid.uuid4().hex}"
        bucketed_df = rows.selectExpr("*", "_bucket AS bucket").hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.partitionBy("bucket").parquet(
            f"{self._folder}/{relative_path}"
        )
        written_df = self._store.spark.read.schema(bucketed_df.schema).parquet(
            f"{self._folder}/{relative_path}"
        )
        row_counts = written_df.groupBy("bucket").count().collect()
        return {
            bucket: (f"{relative_path}/bucket={bucket}", count)
            for bucket, count in row_counts
        }

    def _publish(self, manifest: Manifest) -> None:
        with self._store.publishing(self.name) as version_path:
            manifest.save(self._store.spark, version_path)
        self.manifest = manifest


def _find_compaction_start(segments: list[Segment]) -> int:
    """Return the index of the oldest segment no larger than all newer ones combined, or else the second to last."""
    row_counts = [count for _, count in segments]
    return next(
        (i for i, count in enumerate(row_counts) if count <= sum(row_counts[i + 1 :])),
        len(row_counts) - 2,
    )
