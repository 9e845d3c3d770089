"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under `folder`, or return an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def megabytes(spark: SparkSession, path: str) -> float:
    """Return the total size of a file or folder in MB."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength() / 1e6


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to `new_path`, which must not already exist."""
    (fs, source), (_, target) = _resolve(spark, path), _resolve(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"{path} could not be renamed to {new_path}.")


def make_temporary_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named folder in `parent` and return its path and a cleanup callback.

    The folder is deleted when the callback runs or when Spark exits.
    """
    path = f"{parent.rstrip('/')}/casalens-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return path, cleanup


def inventory(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the `path` and `bytes` of the data files under `path`, without reading their contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr("_metadata.file_path AS path", "length AS bytes")
