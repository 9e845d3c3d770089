"""Shared utilities for the text classifiers: bounded training samples and a linear SVM."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casalens.llm.batches import release_memory
from casalens.operators.dedup import first_per_key
from casalens.sources.scratch import materialize

# A feature vector as (column indices, values).
Example = tuple[np.ndarray | slice, np.ndarray]

SCORE_STEEPNESS = 4.0
TOLERANCE = 0.02
EPOCHS_PER_FULL_PASS = 8


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the labelled text held in memory during training."""

    rows: int = 5_000
    characters: int = 16_000_000


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect untruncated texts and their labels, sampling each class in `doc_id` hash order up to `limits`.

    Texts are deduplicated and nulls become empty strings. The sample is independent of the input partitioning.
    """
    matched_labels = labels.select("doc_id", "label").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    hashed = materialize(matched_labels.withColumn("draw", F.xxhash64("doc_id")))
    negative, positive = (
        hashed.filter(F.col("label") == label).orderBy("draw").limit(limits.rows)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    candidates = texts.join(F.broadcast(negative.union(positive)), "doc_id")
    candidates = candidates.selectExpr(
        "label", "draw", "text", "xxhash64(label, text) AS key", "length(text) AS size"
    )
    deduped = materialize(first_per_key(candidates, ["key"], "draw"))

    def select_keys_within_limits(label: int) -> pa.Table:
        class_df = deduped.filter(
            (F.col("label") == label) & (F.col("size") <= limits.characters)
        )
        sizes = (
            class_df.orderBy("draw", "key")
            .select("key", "size")
            .limit(limits.rows)
            .toArrow()
        )
        return sizes.filter(
            np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) <= limits.characters
        ).select(["key"])

    keys = docs.sparkSession.createDataFrame(
        pa.concat_tables(map(select_keys_within_limits, (0, 1)))
    )
    sample = deduped.join(F.broadcast(keys), "key").toArrow().sort_by("key")
    texts = sample["text"].combine_chunks()
    sample_labels = sample["label"].to_numpy()
    del sample
    release_memory()
    return texts, sample_labels


def fit_linear_svm(
    examples: Sequence[Example],
    labels: np.ndarray,
    n_features: int,
    cost: float | np.ndarray,
    max_epochs: int = 64,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise half their squared L2 norm plus the `cost`-weighted hinge loss.

    Uses dual coordinate descent (Hsieh et al., 2008): each step sets one example's dual variable to its optimal
    value between 0 and `cost`. Between full passes, the active set shrinks to the examples updated in the previous
    epoch. Training stops early once a full pass meets the optimality conditions to within `TOLERANCE`.
    """
    signs = np.where(labels == 1, 1.0, -1.0).tolist()
    costs = np.broadcast_to(cost, len(signs)).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    alphas = [0.0] * len(signs)
    weights = np.zeros(n_features)
    intercept = 0.0
    rng = np.random.default_rng(0)
    active = range(len(signs))
    for epoch in range(max_epochs):
        updated, max_violation = [], 0.0
        for row in rng.permutation(active).tolist():
            columns, values = examples[row]
            gradient = signs[row] * (float(weights[columns] @ values) + intercept) - 1
            new_alpha = min(
                max(alphas[row] - gradient / hessian_diag[row], 0.0), costs[row]
            )
            if new_alpha != alphas[row]:
                step = (new_alpha - alphas[row]) * signs[row]
                weights[columns] += step * values
                intercept += step
                alphas[row], max_violation = new_alpha, max(
                    max_violation, abs(gradient)
                )
                updated.append(row)
        if max_violation < TOLERANCE and len(active) == len(signs):
            break
        active = (
            updated
            if max_violation >= TOLERANCE and (epoch + 1) % EPOCHS_PER_FULL_PASS
            else range(len(signs))
        )
    return weights, intercept


def margins_to_scores(margins: np.ndarray) -> np.ndarray:
    """Map margins to [0, 1] with a sigmoid: 0.5 on the decision boundary, 0.02 and 0.98 at the support vectors."""
    return (1 + np.tanh(SCORE_STEEPNESS / 2 * margins)) / 2
