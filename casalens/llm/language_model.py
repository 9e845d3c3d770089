"""Document scoring with a class-factored log-bilinear language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by an end-of-text token. Each token belongs to a class: the
most frequent words get their own classes, and the rest are grouped by suffix. The network predicts each class from the
preceding classes, and a token's probability within its class comes from exact counts with additive smoothing. This
keeps probabilities normalised over a vocabulary of any size, at a fixed cost per token. Every suffix class reserves a
pseudocount of `smoothing` for out-of-vocabulary words.

The full vocabulary stays in a Spark table. Tasks receive counts for a bounded number of the most frequent tokens (the
head), and the few remaining tokens are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casalens.llm.batches import (
    TokenizedTexts,
    counts_to_offsets,
    sliced_udf,
    slice_by_size,
    split_words,
    make_struct_array,
    sum_by,
)
from casalens.llm.log_bilinear import LogBilinear, NetworkConfig
from casalens.operators.joins import salted_join
from casalens.operators.reports import summarize
from casalens.sources.scratch import materialize

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""
SUFFIX_CHARS = 3
MAX_HEAD_WORD_BYTES = 64
COUNTING_SLICE_BYTES = 2**24
MODEL_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training configuration for the language model.

    Training runs for one epoch. Documents are split by hash into shards at the cumulative fractions in
    `averaging_points`. For each shard, tasks train model replicas in parallel, and the replicas are then averaged.
    `head_words` limits the number of token counts sent to tasks and does not affect scores.
    """

    network: NetworkConfig = NetworkConfig()
    word_classes: int = 256
    ending_classes: int = 256
    smoothing: float = 0.1
    averaging_points: tuple[float, ...] = (0.05, 0.3, 1.0)
    head_words: int = 2**18
    seed: int = 0


@dataclass(frozen=True)
class TokenClasses:
    """Token classes in ID order: `words` (starting with `END`), the suffixes in `endings`, then a fallback class."""

    words: list[str]
    endings: list[str]

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, tokens: pa.Array) -> np.ndarray:
        word_idx = pc.index_in(tokens, pa.array(self.words, tokens.type))
        suffix_idx = pc.index_in(
            pc.utf8_slice_codeunits(tokens, -SUFFIX_CHARS),
            pa.array(self.endings, tokens.type),
        )
        return pc.coalesce(
            word_idx, pc.add(suffix_idx.fill_null(len(self.endings)), len(self.words))
        ).to_numpy()

    def examples(
        self, tokens: TokenizedTexts, context_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context classes and target class of each token. Texts are left-padded with `END` tokens."""
        targets = self.of(tokens.vocabulary)[tokens.ids]
        positions = np.arange(len(targets)) + tokens.rows * context_size
        padded = np.zeros(len(targets) + tokens.n_texts * context_size, np.int32)
        padded[positions + context_size] = targets
        return (
            np.column_stack(
                [padded[shift:][positions] for shift in range(context_size)]
            ),
            targets,
        )


@dataclass(frozen=True)
class Scorer:
    """Executor-side scorer holding the network state and the counts of the most frequent tokens."""

    training: LanguageTrainingConfig
    classes: TokenClasses
    class_masses: np.ndarray
    state: np.ndarray
    head: pa.Table

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's partial scores and the tokens outside `head`, whose counts still need a lookup."""
        tokens = tokenize(texts)
        network = LogBilinear(
            self.training.network,
            self.class_masses / self.class_masses.sum(),
            self.state,
        )
        contexts, targets = self.classes.examples(tokens, self.training.network.context)
        class_scores = (
            network.log_probabilities(contexts, targets)
            - np.log(self.class_masses)[targets]
        ) / math.log(10)
        head_idx = pc.index_in(
            tokens.vocabulary, self.head["token"].cast(tokens.vocabulary.type)
        )
        counts = self.head["count"].take(head_idx).fill_null(0).to_numpy()
        rare_idx = np.flatnonzero((counts == 0)[tokens.ids])
        offsets = counts_to_offsets(
            np.bincount(tokens.rows[rare_idx], minlength=len(texts))
        ).astype(np.int32)
        return make_struct_array(
            n_tokens=tokens.lengths(),
            class_score=sum_by(tokens.rows, class_scores, len(texts)),
            head_score=tokens.total(
                np.where(counts > 0, np.log10(counts + self.training.smoothing), 0)
            ),
            rare=pa.ListArray.from_arrays(
                offsets, tokens.vocabulary.take(tokens.ids[rare_idx])
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained `scorer` with materialized `counts` of all `n_types` distinct training tokens, totalling `n_tokens`."""

    scorer: Scorer
    counts: DataFrame
    n_tokens: int
    n_types: int


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Count tokens and train on the full `text` of every row in `docs`, including duplicates. Nulls count as empty.

    Token counts are exact. The network also depends on how `docs` is partitioned, and is reproducible up to
    floating-point rounding. With no documents, the end-of-text token and an unknown word each have probability 0.5.
    """
    texts = docs.select("text")
    counts = materialize(
        summarize(
            texts.mapInArrow(_count_tokens, "token string, n long"),
            ["token"],
            count="sum(n)",
        )
    )
    n_tokens, n_types = counts.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
    classes, class_masses = _choose_classes(
        counts, n_tokens + config.smoothing * n_types, config
    )
    network = LogBilinear(
        config.network, class_masses / class_masses.sum(), seed=config.seed
    )
    split_key = F.pmod(F.xxhash64(F.lit(config.seed), "text"), F.lit(2**20)) / 2**20
    for start, stop in pairwise((0.0, *config.averaging_points)):
        network = _train_and_average(
            texts.filter((split_key >= start) & (split_key < stop)),
            network,
            classes,
            config.seed,
        )
    scorer = Scorer(
        config,
        classes,
        class_masses,
        network.state,
        _most_frequent_tokens(counts, config.head_words),
    )
    return LanguageModel(scorer, counts, n_tokens, n_types)


def score_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of `docs` with the language model.

    The output columns are `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score` and `perplexity`.
    `score` is the model's log10 probability of the full text, and `base_score` is the smoothed unigram baseline.
    `n_known` counts the tokens seen in training. A null or empty text is scored as just the end-of-text token. IDs may
    be null or duplicated, duplicate rows get the same score, other columns are ignored, and empty input yields no rows.
    """
    smoothing = model.scorer.training.smoothing
    schema = "n_tokens long, class_score double, head_score double, rare array<string>"
    score_udf = sliced_udf(model.scorer.score, schema, MODEL_SLICE_BYTES)
    scored = docs.select("doc_id", score_udf("text").alias("scored")).select(
        "doc_id", "scored.*"
    )
    partial_scores = materialize(
        scored.withColumn("row", F.monotonically_increasing_id())
    )
    rare_counts = salted_join(
        partial_scores.select("row", F.explode("rare").alias("token")),
        model.counts,
        ["token"],
        "row",
        "left",
    )
    rare_scores = rare_counts.groupBy("row").agg(
        F.count_if(F.col("count").isNull()).alias("n_unknown"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + smoothing)).alias("rare_score"),
    )
    count_score = F.col("head_score") + F.coalesce("rare_score", F.lit(0.0))
    log_total_mass = math.log10(model.n_tokens + smoothing * (model.n_types + 1))
    result = partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_tokens - coalesce(n_unknown, 0)").alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (count_score - F.col("n_tokens") * log_total_mass).alias("base_score"),
        (count_score + F.col("class_score")).alias("score"),
    )
    return result.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into ASCII-lowercased words and append the end-of-text token."""
    words = split_words(pc.ascii_lower(texts))
    lengths = words.lengths()
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END], words.vocabulary.type)]
    )
    ids = np.insert(words.ids, np.cumsum(lengths), len(words.vocabulary))
    return TokenizedTexts(
        vocabulary, ids, np.repeat(np.arange(len(texts)), lengths + 1), len(texts)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], COUNTING_SLICE_BYTES):
            tokens = tokenize(batch["text"][row_slice])
            yield pa.record_batch(
                {"token": tokens.vocabulary, "n": np.bincount(tokens.ids)}
            )


def _choose_classes(
    counts: DataFrame, total_mass: float, config: LanguageTrainingConfig
) -> tuple[TokenClasses, np.ndarray]:
    """Return the token classes and the mass of each class (the sum of its smoothed token counts)."""

    def collect_top_k(masses: DataFrame, k: int) -> dict[str, float]:
        return dict(masses.orderBy(F.desc("mass"), "token").limit(k).collect())

    masses = counts.select("token", (F.col("count") + config.smoothing).alias("mass"))
    words = {END: config.smoothing} | collect_top_k(
        masses.filter(F.col("token") == END), 1
    )
    words |= collect_top_k(
        masses.filter(F.octet_length("token").between(1, MAX_HEAD_WORD_BYTES)),
        config.word_classes - 1,
    )
    suffix = F.right("token", F.lit(SUFFIX_CHARS))
    by_suffix = masses.filter(~F.col("token").isin(list(words))).groupBy(
        suffix.alias("token")
    )
    suffixes = collect_top_k(
        by_suffix.agg(F.sum("mass").alias("mass")), config.ending_classes - 1
    )
    remaining_mass = max(total_mass - sum(words.values()) - sum(suffixes.values()), 0)
    suffix_masses = np.array([*suffixes.values(), remaining_mass]) + config.smoothing
    return TokenClasses(list(words), list(suffixes)), np.concatenate(
        [list(words.values()), suffix_masses]
    )


def _most_frequent_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent short tokens and their counts, using a count histogram as cutoff."""
    short_tokens = counts.filter(F.octet_length("token") <= MAX_HEAD_WORD_BYTES)
    histogram = (
        summarize(short_tokens, ["count"], n_types="count(*)")
        .orderBy(F.desc("count"))
        .limit(limit + 1)
        .toArrow()
    )
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["n_types"].to_numpy()) > limit
    ]
    return (
        short_tokens.filter(F.col("count") > int(excluded_counts.max(initial=0)))
        .toArrow()
        .combine_chunks()
    )


def _train_and_average(
    texts: DataFrame, initial_model: LogBilinear, classes: TokenClasses, seed: int
) -> LogBilinear:
    """Train a replica of `initial_model` on each partition and average the replicas, weighted by token count."""
    config = initial_model.network
    unigram = initial_model.unigram
    state = initial_model.state

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LogBilinear(config, unigram, state)
        n_tokens = 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            for row_slice in slice_by_size(batch["text"], MODEL_SLICE_BYTES):
                contexts, targets = classes.examples(
                    tokenize(batch["text"][row_slice]), config.context
                )
                model.train(contexts, targets, rng)
                n_tokens += len(targets)
        if n_tokens:
            indices = np.arange(state.size)
            yield pa.record_batch(
                {
                    "cell": indices,
                    "value": model.state.ravel(),
                    "seen": np.full_like(indices, n_tokens),
                }
            )

    replicas = texts.mapInArrow(train_partition, "cell long, value float, seen long")
    averaged = (
        summarize(replicas, ["cell"], value="sum(double(value) * seen) / sum(seen)")
        .toArrow()
        .sort_by("cell")
    )
    return (
        LogBilinear(config, unigram, averaged["value"].to_numpy())
        if len(averaged)
        else initial_model
    )
