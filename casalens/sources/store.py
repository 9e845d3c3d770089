"""Versioned storage for a job's named outputs, each replaced atomically on a rerun."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from casalens.session import run_concurrently
from casalens.sources import files
from casalens.sources.manifest import Manifest
from casalens.sources.scratch import make_scratch_folder

_VERSION_PATTERN = re.compile(r"v(\d+)")
_PUBLISHED_MARKER = "_PUBLISHED"


class Store:
    """Versioned outputs stored at `<folder>/<name>/v<number>`. Readers use the latest published version.

    Overwriting Parquet in place would lose the table if the job failed midway, and would prevent the job
    from reading the table it replaces. Each version is therefore written to a new folder and published
    with a marker file once it is complete. Old versions are never deleted; see `superseded`.

    If no folder is given, outputs go to a scratch folder that lasts as long as the application.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else make_scratch_folder(spark)

    def current(self, name: str) -> str | None:
        """Return the path of the latest published version of `name`, or None if there is none."""
        paths = (
            self._path(name, version) for version in reversed(self._versions(name))
        )
        return next(
            (
                path
                for path in paths
                if files.exists(self.spark, f"{path}/{_PUBLISHED_MARKER}")
            ),
            None,
        )

    def require(self, name: str) -> str:
        """Return the path of the latest published version of `name`, or raise `FileNotFoundError`."""
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"{self.folder} holds no published '{name}'.")
        return path

    def superseded(self, name: str) -> list[str]:
        """List the paths of versions older than the current one, which the owner may expire."""
        paths = [self._path(name, version) for version in self._versions(name)]
        return paths[: paths.index(self.require(name))]

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield the path for a new version, and publish it if the block succeeds."""
        path = self._path(name, max(self._versions(name), default=0) + 1)
        yield path
        files.write_text(self.spark, f"{path}/{_PUBLISHED_MARKER}", "")

    def open_for_appends(self, name: str) -> str:
        """Return the path of the latest published version of `name`, publishing an empty one if there is none."""
        if not self.current(name):
            with self.publishing(name):
                pass
        return self.require(name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Publish `df` as a new version of the table `name` and read it back."""
        with self.publishing(name) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and `write` independent tables concurrently, and return them keyed by name."""
        tasks = [
            lambda name=name: self.write(name, builders[name]()) for name in builders
        ]
        return dict(zip(builders, run_concurrently(self.spark, tasks)))

    def read(self, name: str) -> DataFrame:
        """Read the published table `name`, from plain Parquet or from the segments listed in its manifest."""
        version_path = self.require(name)
        manifest = Manifest.load(self.spark, version_path)
        return (
            manifest.table(self.spark, f"{self.folder}/{name}")
            if manifest
            else self.spark.read.parquet(version_path)
        )

    def read_or_write(self, name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        """Read the table `name`, building and writing it first if it has no published version."""
        return self.read(name) if self.current(name) else self.write(name, builder())

    def _versions(self, name: str) -> list[int]:
        matches = map(
            _VERSION_PATTERN.fullmatch,
            files.children(self.spark, f"{self.folder}/{name}"),
        )
        return sorted(int(match[1]) for match in matches if match)

    def _path(self, name: str, version: int) -> str:
        return f"{self.folder}/{name}/v{version:06d}"
