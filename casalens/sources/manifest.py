"""The manifest that tracks the Parquet segments of an incremental table."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casalens.schema import to_ddl
from casalens.sources import files

FILE_NAME = "_MANIFEST"

# (folder path relative to the table root, row count)
Segment = tuple[str, int]


@dataclass(frozen=True)
class Manifest:
    """A table's `segments` per bucket, oldest first, as of its latest commit.

    A row supersedes rows from earlier commits with the same `keys`; without keys, the table is append-only.
    Readers see only the rows that match the SQL predicate `shown`.
    """

    columns: dict[str, str]
    keys: Sequence[str]
    hash_buckets: int
    shown: str = "true"
    commits: int = 0
    segments: dict[str, list[Segment]] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, version_path: str) -> "Manifest | None":
        """Load the manifest from `version_path`, or return None for a plain Parquet table."""
        path = f"{version_path}/{FILE_NAME}"
        return (
            cls(**json.loads(files.read_text(spark, path)))
            if files.exists(spark, path)
            else None
        )

    def save(self, spark: SparkSession, version_path: str) -> None:
        files.write_text(spark, f"{version_path}/{FILE_NAME}", json.dumps(asdict(self)))

    def rows(
        self, spark: SparkSession, folder: str, segment_lists: Iterable[list[Segment]]
    ) -> DataFrame:
        """Read the current rows from `segment_lists` (one list per bucket), including `_bucket` and `_commit`.

        A bucket's first (base) segment holds most of its rows, so it is only anti-joined against the keys
        of the later (delta) segments.
        """

        def read_segments(segments: Iterable[Segment]) -> DataFrame:
            schema = to_ddl({**self.columns, "_bucket": "STRING", "_commit": "INT"})
            return spark.read.schema(schema).parquet(
                *(f"{folder}/{path}" for path, _ in segments)
            )

        segment_lists = list(segment_lists)
        base_segments = [segments[0] for segments in segment_lists]
        delta_segments = [
            segment for segments in segment_lists for segment in segments[1:]
        ]
        if not (self.keys and delta_segments):
            return read_segments(base_segments + delta_segments)
        base_df = read_segments(base_segments)
        delta_df = read_segments(delta_segments)
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_commit"))
        )
        unchanged_df = base_df.join(
            delta_df,
            [base_df[key].eqNullSafe(delta_df[key]) for key in self.keys],
            "left_anti",
        )
        return unchanged_df.union(
            delta_df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
        )

    def table(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the full table, applying the `shown` filter and dropping the internal columns."""
        return (
            self.rows(spark, folder, self.segments.values())
            .filter(self.shown)
            .select(*self.columns)
        )
