"""Snapshots of related outputs, published together as one folder at a stable path."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casalens.sources import files
from casalens.sources.store import Store

CURRENT = "current"


class Snapshot(Store):
    """The outputs of a single run. Each is written once, directly to `<folder>/<name>`."""

    def inventory(self) -> DataFrame:
        """List the `path` and `bytes` of the files written so far, using the paths they will have once published."""
        folder_name = self.folder.rpartition("/")[2]
        published_path = F.replace(
            "path", F.lit(f"/{folder_name}/"), F.lit(f"/{CURRENT}/")
        )
        return files.inventory(self.spark, self.folder).withColumn(
            "path", published_path
        )

    def _versions(self, name: str) -> list[int]:
        return [0]

    def _path(self, name: str, version: int) -> str:
        return f"{self.folder}/{name}"


def get_current_snapshot(spark: SparkSession, output: str) -> Snapshot:
    """Return the latest published snapshot in the `output` folder."""
    return Snapshot(spark, f"{output.rstrip('/')}/{CURRENT}")


@contextmanager
def new_edition(spark: SparkSession, output: str) -> Iterator[Snapshot]:
    """Yield a staging snapshot and publish it as `<output>/current` if the block succeeds.

    The previous snapshot is first archived under `<output>/earlier`. Both steps rename a whole folder, so
    readers never see a mix of two runs, provided that renames are atomic, as they are on HDFS.
    If publishing fails, the previous snapshot is restored.
    """
    output = output.rstrip("/")
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging = Snapshot(spark, f"{output}/draft-{run_id}")
    current = get_current_snapshot(spark, output)
    yield staging
    archive_path = f"{output}/earlier/until-{run_id}"
    try:
        if files.exists(spark, current.folder):
            files.rename(spark, current.folder, archive_path)
        files.rename(spark, staging.folder, current.folder)
    finally:
        if files.exists(spark, archive_path) and not files.exists(
            spark, current.folder
        ):
            files.rename(spark, archive_path, current.folder)
