"""Intermediate tables in the cluster's shared checkpoint folder."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from casalens.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. A single-machine session without it uses its SQL warehouse."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when the enclosing `scratch_scope` (if any) or the application exits."""
    path, cleanup = files.make_temporary_folder(spark, get_shared_folder(spark))
    if scope := _scope.get():
        scope.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a shared Parquet table and read it back, so it is computed only once.

    The table survives executor loss, and later scans benefit from column pruning.
    """
    spark = df.sparkSession
    path = f"{make_scratch_folder(spark)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
