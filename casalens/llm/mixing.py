"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

The mix is a sequence of blocks. Each block is allocated to the source with the highest quotient,
target / (2 * allocated blocks + 1), and consecutive blocks form shards. Every shard therefore has integer quotas, and
any prefix of the shards is itself a proportional allocation.

A source's documents are concatenated in seeded random order into a word stream. Blocks are read from the start of the
stream, which repeats for each epoch. Only built-in DataFrame functions are used, and document text is never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casalens.functions.sql import literal
from casalens.llm.corpus import WORD_PATTERN, words
from casalens.operators.joins import null_safe_join, lookup_join
from casalens.operators.ordering import running_total
from casalens.operators.reports import summarize
from casalens.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The budget is `budget_share` times the corpus word count, with at most `max_epochs` uses per word."""

    budget_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 16
    blocks_per_shard: int = 2**20
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget_share < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "budget_share must not be negative, and epochs, blocks and shards must be at least 1."
            )

    def draw(self) -> Column:
        """Return the seeded hash used as a document's sort key within its source."""
        return F.xxhash64(F.lit(self.seed), "doc_id", "text").alias("draw")


@dataclass(frozen=True)
class MixPlan:
    """Shard quotas and document selection for a mix.

    `quotas` holds the number of `blocks` per `source` and `shard`. `selection` has one row per document, with its
    `size`, its `start` offset in the source's word stream, the source's `source_size` and `target`, and the number
    of words `taken`.
    """

    recipe: MixConfig
    quotas: DataFrame
    selection: DataFrame


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Compute how many words to sample from each document, given one `weight` per `source`.

    Each source meets its target to within about one block. Null is treated as a regular source, and sources with a
    missing, null or non-positive weight are not sampled. Null and empty texts have size 0 and are never sampled; a
    long text may span many blocks. Ids may be null or duplicated, and duplicate rows are separate, adjacent documents
    in the word stream. Other columns are ignored, and empty input produces an empty plan.
    """
    word_count = F.size(words(F.col("text"))).cast("long")
    doc_sizes = materialize(
        docs.select("doc_id", "source", config.draw(), word_count.alias("size"))
    )
    targets = compute_source_targets(
        summarize(doc_sizes, ["source"], source_size="sum(size)"), weights, config
    )
    quotas = allocate_shard_quotas(targets, config)
    allocated_words = summarize(
        quotas, ["source"], granted=f"sum(blocks) * {config.block_words}"
    )
    sources = materialize(
        null_safe_join(targets, allocated_words, ["source"], "left").fillna(
            0, "granted"
        )
    )

    doc_offsets = running_total(
        doc_sizes, ["source"], ["draw", "doc_id", "size"], "size", "stop"
    )
    epoch_size = "greatest(source_size, 1)"
    taken_expr = f"granted DIV {epoch_size} * size + least(greatest(granted % {epoch_size} - (stop - size), 0), size) AS taken"
    selection = lookup_join(doc_offsets, sources, ["source"], "draw").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        taken_expr,
        "source",
        "draw",
        "stop - size AS start",
    )
    return MixPlan(config, quotas, selection)


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Split the word budget across sources by weight, capping each source at `max_epochs`.

    Returns a materialized table of `source`, `source_size` and `target`. Budget that a capped source cannot supply is
    redistributed by weight (water-filling). Sources reach their caps in order of size / weight, so the words per unit
    of weight are the maximum of remaining budget / remaining weight over all capped prefixes of that order.
    """
    valid_weights = summarize(
        weights.filter("weight > 0 AND NOT isnan(weight)"),
        ["source"],
        weight="double(sum(weight))",
    )
    weighted_sources = null_safe_join(
        sources, valid_weights, ["source"], "left"
    ).selectExpr(
        "*", f"IF(weight IS NULL, 0, {config.max_epochs} * source_size) AS most"
    )
    window_prefix = "ORDER BY most / weight, source ROWS BETWEEN"
    budget = f"{literal(float(config.budget_share))} * sum(source_size) OVER ()"
    capped_words = (
        f"sum(most) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW) - most"
    )
    remaining_weight = (
        f"sum(weight) OVER ({window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    levels = weighted_sources.selectExpr(
        "*", f"({budget} - ({capped_words})) / {remaining_weight} AS level"
    )
    target_expr = "least(double(most), weight * max(level) OVER ()) AS target"
    return materialize(levels.selectExpr("source", "source_size", target_expr))


def allocate_shard_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Return a materialized table of `blocks` and cumulative `blocks_so_far` per `shard` and `source`.

    When allocating h blocks to n sources, each source gets at least its proportional share of h - n and at most its
    share of h + n. Only blocks between these bounds are ranked by quotient, so the work per shard does not grow with
    shard size. Ties are broken by source sort order. No source exceeds `max_epochs` or overshoots its target by a
    full block.
    """
    block_words = config.block_words
    blocks_per_shard = config.blocks_per_shard
    max_blocks_expr = f"least(ceil(target / {block_words}), {config.max_epochs} * source_size DIV {block_words}) AS most"
    active_sources = targets.filter("target > 0").selectExpr(
        "source", "target", max_blocks_expr
    )
    totals = active_sources.selectExpr(
        "count(*)", "coalesce(sum(target), 1)", "coalesce(sum(most), 0)"
    )
    n_sources, total_target, available_blocks = totals.first()
    n_blocks = min(round(total_target / block_words), available_blocks)
    share = f"target / {literal(total_target)}"
    shard_ids = F.sequence(
        F.lit(0).cast("long"), F.lit(max(n_blocks - 1, 0) // blocks_per_shard)
    )
    quota_bounds = (
        active_sources.withColumn("shard", F.explode(shard_ids))
        .repartition("shard")
        .selectExpr(
            "*",
            f"least((shard + 1) * {blocks_per_shard}, {n_blocks}) AS house",
            f"least(greatest(floor({share} * (house - {n_sources})), 0), most) AS sure",
            f"least(ceil({share} * (house + {n_sources})), most) AS possible",
        )
    )
    candidate_blocks = quota_bounds.selectExpr(
        "*", "house - sum(sure) OVER (PARTITION BY shard) AS open"
    ).selectExpr(
        "*",
        "explode_outer(IF(sure < possible, sequence(sure, possible - 1), NULL)) AS held",
    )
    rank_expr = "row_number() OVER (PARTITION BY shard ORDER BY target / (2 * held + 1) DESC, source NULLS LAST)"
    ranked_blocks = candidate_blocks.selectExpr(
        "*", f"held IS NOT NULL AND {rank_expr} <= open AS won"
    )
    cumulative_quotas = summarize(
        ranked_blocks, ["shard", "source"], blocks_so_far="first(sure) + count_if(won)"
    )
    previous_total = (
        "lag(blocks_so_far, 1, 0) OVER (PARTITION BY source ORDER BY shard)"
    )
    return materialize(
        cumulative_quotas.selectExpr("*", f"blocks_so_far - {previous_total} AS blocks")
    )


def shard_contents(plan: MixPlan) -> DataFrame:
    """Return each shard's document spans: `shard`, `source`, `doc_id`, `epoch`, 0-based `first_word` and `n_words`.

    Documents and quotas are both intervals in a source's word stream. They are matched with a binned range join,
    using the source's largest quota as the bin size.
    """
    block_words = plan.recipe.block_words
    nonzero_quotas = plan.quotas.filter("blocks > 0")
    bin_sizes = materialize(
        summarize(nonzero_quotas, ["source"], cell_words=f"max(blocks) * {block_words}")
    )

    def explode_bins(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
        bins_expr = f"explode(sequence({start_col} DIV cell_words, ({end_col} - 1) DIV cell_words)) AS cell"
        return lookup_join(intervals, bin_sizes, ["source"], start_col).selectExpr(
            "*", bins_expr
        )

    doc_epochs = plan.selection.filter("taken > 0").selectExpr(
        "*", "explode(sequence(0, (taken - 1) DIV size)) AS epoch"
    )
    doc_intervals = doc_epochs.selectExpr(
        "source",
        "doc_id",
        "epoch",
        "epoch * source_size + start AS first",
        "first + size AS stop",
    )
    quota_intervals = nonzero_quotas.selectExpr(
        "shard",
        "source",
        f"(blocks_so_far - blocks) * {block_words} AS opens",
        f"blocks_so_far * {block_words} AS closes",
    )
    join_inputs = explode_bins(doc_intervals, "first", "stop"), explode_bins(
        quota_intervals, "opens", "closes"
    ).drop("cell_words")
    joined = null_safe_join(*join_inputs, ["source", "cell"], "inner").selectExpr(
        "*",
        "greatest(first, opens) AS begins",
        "least(stop, closes) - begins AS n_words",
    )
    unique_overlaps = joined.filter("n_words > 0 AND begins DIV cell_words = cell")
    return unique_overlaps.selectExpr(
        "shard", "source", "doc_id", "epoch", "begins - first AS first_word", "n_words"
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Repeat each row of `docs` as many times as it is sampled. `plan` must have been built from the same `docs`.

    Texts are never split: the document in which a source's last block ends is rounded to the nearest number of
    copies, as are its duplicates. Copy counts never increase along the seeded order, so one cutoff per source suffices.
    """
    copy_counts = plan.selection.filter("size > 0").selectExpr(
        "source", "draw", "int(round(taken / size)) AS copies"
    )
    cutoffs = materialize(
        summarize(copy_counts, ["source"], cutoff="max(struct(copies, draw))")
    )
    nonempty_docs = docs.filter(F.col("text").rlike(WORD_PATTERN)).select(
        F.struct("*").alias("row"), "source", plan.recipe.draw()
    )
    n_copies = F.expr("cutoff.copies - int(draw > cutoff.draw)")
    repeated = lookup_join(nonempty_docs, cutoffs, ["source"], "draw").select(
        "row", F.explode(F.array_repeat(F.lit(0), n_copies))
    )
    return repeated.select("row.*")
