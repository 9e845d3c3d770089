"""Prepare raw documents for training: filter by toxicity and quality, deduplicate, mix sources, and tokenize.

Each stage takes the session, the previous stage's output, and the source directory containing the labels.
Every stage except the last returns rows from its input, with the schema unchanged.

Null text is treated as empty: the classifiers score it as such, deduplication keeps one such row, and mixing drops it.
Ids may be null or duplicated. Duplicate rows are removed before mixing intentionally upsamples documents. Texts are
never truncated. A classifier without labels for both classes keeps all rows, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <source folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from casalens.llm.corpus import get_consistent_labels, read
from casalens.llm.jobs import QUALITY_THRESHOLD, TOXICITY_THRESHOLD, tiered_weights
from casalens.llm.mixing import apply_mix, plan_mix
from casalens.llm.near_duplicates import drop_near_duplicates
from casalens.llm.pieces import encode, load_vocabulary
from casalens.llm.quality_classifier import quality, train_quality
from casalens.llm.toxicity import toxicity, train_toxicity
from casalens.session import build_session
from casalens.sources.scratch import scratch_scope
from casalens.sources.store import Store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents, and keep documents scoring below the threshold."""
    model = train_toxicity(
        docs, get_consistent_labels(read(spark, sf_dir, "labels"), "toxic")
    )
    return docs.filter(toxicity(model) < TOXICITY_THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents, and keep documents scoring at or above the threshold."""
    model = train_quality(
        docs, get_consistent_labels(read(spark, sf_dir, "labels"), "quality")
    )
    return docs.filter(quality(model) >= QUALITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return apply_mix(docs, plan_mix(docs, tiered_weights(docs)))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with the piece ids of a sampled subword tokenization."""
    return encode(docs, load_vocabulary()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_poor),
    ("near_dedup", drop_copies),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, and return the final result.

    Each result is stored in `output` under its stage's name, and the next stage reads it from there.
    """
    docs = read(spark, sf_dir, "documents")
    store = Store(spark, output)
    for name, stage in STAGES:
        with scratch_scope():
            docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Prepare a text corpus for language-model training."
    )
    parser.add_argument("source", help="folder with the documents and labels tables")
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.source, args.output)


if __name__ == "__main__":
    main()
