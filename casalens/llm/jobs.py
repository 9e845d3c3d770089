"""Text processing jobs. Each applies one operator with production settings to full tables in a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casalens.llm.corpus import get_consistent_labels, in_fold, read
from casalens.llm.language_model import score_language, train_language_model
from casalens.llm.main_text import extract_main_text
from casalens.llm.mixing import plan_mix
from casalens.llm.near_duplicates import duplicate_classes
from casalens.llm.order_minhash import fingerprint_documents
from casalens.llm.perspectives import rotate_perspectives
from casalens.llm.pieces import encode, load_vocabulary
from casalens.llm.quality_classifier import quality, train_quality
from casalens.llm.quality_rules import apply_quality_rules
from casalens.llm.toxicity import toxicity, train_toxicity

# Minimum scores to classify a document as toxic or as high quality. Both err on the side of keeping the document.
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's quality signals and check them against rules calibrated per language."""
    holdout = get_consistent_labels(read(spark, source, "labels"), "quality")
    results = apply_quality_rules(read(spark, source, "documents"), holdout)
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id",
        *signal_cols,
        "base_failed",
        "kept",
        "stratum",
        "slack",
        "broken_rules",
    )


def chat_perspectives(spark: SparkSession, source: str) -> DataFrame:
    """Build one masked training example per conversation and speaker role."""
    return rotate_perspectives(read(spark, source, "conversations"), speaker="role")


def sampled_pieces(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Sample a subword segmentation of each document, seeded by its ID, and flag whether it decodes losslessly."""
    encoded = encode(read(spark, source, "documents"), load_vocabulary(model_file))
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return duplicate_classes(read(spark, source, "documents"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity. Labels in the `held_out` fold (one third) are excluded from training."""
    docs = read(spark, source, "documents")
    held_out = in_fold(1, 3)
    model = train_toxicity(
        docs,
        get_consistent_labels(read(spark, source, "labels").filter(~held_out), "toxic"),
    )
    return _build_predictions(docs, toxicity(model), held_out, TOXICITY_THRESHOLD)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read(spark, source, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality. Labels in the `held_out` fold (one fifth) are excluded from training."""
    docs = read(spark, source, "documents")
    held_out = in_fold(0, 5)
    model = train_quality(
        docs,
        get_consistent_labels(
            read(spark, source, "labels").filter(~held_out), "quality"
        ),
    )
    return _build_predictions(docs, quality(model), held_out, QUALITY_THRESHOLD)


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute an order-sensitive fingerprint of each document."""
    return fingerprint_documents(read(spark, source, "documents")).select(
        "doc_id", "fingerprint"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized data mix weighted by `tiered_weights`."""
    docs = read(spark, source, "documents")
    return plan_mix(docs, tiered_weights(docs)).selection.drop("draw", "start")


def language_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a language model. The `held_out` fold (one tenth) is excluded from training."""
    docs = read(spark, source, "documents")
    held_out = in_fold(0, 10)
    scored = score_language(docs, train_language_model(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def tiered_weights(docs: DataFrame, n_tiers: int = 3) -> DataFrame:
    """Assign each `source` a `weight` from 1 to `n_tiers`, round-robin in name order with nulls last."""
    rank_sql = "row_number() OVER (ORDER BY source NULLS LAST)"
    return (
        docs.select("source")
        .distinct()
        .selectExpr("source", f"({rank_sql} - 1) % {n_tiers} + 1 AS weight")
    )


def _build_predictions(
    docs: DataFrame, score: Column, held_out: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
