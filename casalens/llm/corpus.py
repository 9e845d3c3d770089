"""Corpus table schemas and shared helpers for tokenization, labels and holdout splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casalens.sources.tables import resolve_table_path, require_columns

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "quality", "toxic"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a corpus table from the `source` directory and validate that it has the required columns."""
    df = spark.read.parquet(resolve_table_path(spark, source, table))
    require_columns(df, COLUMNS[table], f"The {table} table in {source}")
    return df


def words(text: Column) -> Column:
    """Split text into an array of words, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (`doc_id`, `label`) row per ID whose binary labels in `label_col` all agree, ignoring nulls."""
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("given"))
    return (
        int_labels.filter("doc_id IS NOT NULL AND given IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("given").alias("label"), F.max("given").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
