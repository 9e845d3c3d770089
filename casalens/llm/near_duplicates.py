"""Group near-duplicate documents using LSH on DartMinHash signatures with exact verification.

Two texts are linked if their signatures share a band and the weighted Jaccard similarity of their shingle counts
meets the threshold. A duplicate class is a connected component of the resulting graph. Bucket sizes are not capped,
and the pairs within a bucket are never enumerated:

1. Deduplicate identical texts into a single node.
2. Compare each node with one pivot, the most central node it shares a bucket with. This links most near-duplicates
   at linear cost and resolves every bucket whose nodes all link to the same pivot.
3. In unresolved buckets, prune nodes with too much weight in unique shingles to reach the threshold.
4. Compare the remaining nodes exactly, one block pair at a time, emitting only a spanning forest per comparison.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casalens.llm.batches import sliced_udf, make_struct_array
from casalens.llm.components import connected_components, local_components
from casalens.llm.dart_minhash import shingle_counts, signatures
from casalens.llm.overlap import block_similarity, paired_similarity
from casalens.operators.dedup import first_per_key
from casalens.operators.joins import lookup_join, salted_join
from casalens.operators.reports import summarize
from casalens.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and block size settings for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_width) ** bands: by default 5e-5 at 0.8
    and 2e-10 at 0.9. The block sizes limit memory per task and do not affect the match criteria.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_width: int = 5
    seed: int = 0
    block_texts: int = 1024
    block_shingles: int = 400_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1.")


def duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the lowest id in the class) and `class_size` (its row count) for each input row.

    Full texts are compared as lowercased words. Null, empty and blank texts form one class, and a text shorter than
    a shingle only matches texts with the same words. Class membership depends only on text: duplicate rows count
    toward the size, ids need not be unique, and `class_id` is null only if every id in the class is null. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    classes = _find_multi_row_classes(docs, config)
    return lookup_join(
        docs.select("doc_id", _digest("text")), classes, ["digest"], "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the lowest id (nulls last) from each class found by `duplicate_classes`.

    Ties between different rows with the same id are broken by row hash.
    """
    classes = _find_multi_row_classes(docs, config)
    hashed_docs = docs.select(F.struct("*").alias("row"), _digest("text"))
    labeled_docs = lookup_join(hashed_docs, classes, ["digest"], "row.doc_id", "left")
    candidates = labeled_docs.filter("root IS NOT NULL AND row.doc_id <=> class_id")
    representatives = first_per_key(candidates, ["root"], "xxhash64(to_json(row))")
    return labeled_docs.filter("root IS NULL").union(representatives).select("row.*")


def _digest(text_col: str) -> Column:
    """Return the 128-bit MD5 digest of a text column, treating null as an empty string."""
    return F.unhex(F.md5(F.coalesce(text_col, F.lit("")))).alias("digest")


def _find_multi_row_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a materialized table of `digest`, `root`, `class_id` and `class_size` for texts in multi-row classes."""
    nodes = _build_signature_nodes(docs, config)
    members = _bucket_members(nodes, config)
    candidates = _join_candidate_texts(
        _select_pivots(members).join(nodes.select("node", "digest", "weight"), "node"),
        docs,
    )
    pivot_links = _pivot_links(candidates, config)
    roots = connected_components(
        pivot_links.union(_remaining_links(members, candidates, pivot_links, config))
    )
    labeled_nodes = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    class_stats = summarize(
        labeled_nodes, ["root"], class_id="min(first_id)", class_size="sum(n_rows)"
    ).filter("class_size > 1")
    return materialize(
        lookup_join(
            labeled_nodes.select("digest", "root"),
            materialize(class_stats),
            ["root"],
            "digest",
        )
    )


def _build_signature_nodes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build one signature row per distinct text, materialized so that `node` ids stay stable in later steps."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = shingle_counts(texts, config.shingle_words)
        minhashes = signatures(
            shingle_sets, config.bands * config.band_width, config.seed
        )
        return make_struct_array(
            weight=shingle_sets.totals().astype(np.int64),
            signature=pa.array(map(bytes, minhashes), pa.binary()),
        )

    signature_struct = sliced_udf(compute_signatures, "weight long, signature binary")(
        "text"
    )
    distinct_texts = summarize(
        docs.select("doc_id", _digest("text"), signature_struct.alias("signed")),
        ["digest"],
        first_id="min(doc_id)",
        n_rows="count(*)",
        weight="first(signed.weight)",
        signature="first(signed.signature)",
    )
    return materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )


def _bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a materialized table of `bucket`, `node` and `bucket_size` for LSH buckets with more than one node."""
    band_bytes = 4 * config.band_width
    band_starts = range(1, config.bands * band_bytes, band_bytes)
    band_hashes = (
        F.xxhash64(F.lit(start), F.substring("signature", start, band_bytes))
        for start in band_starts
    )
    node_buckets = nodes.select(
        F.explode(F.array(*band_hashes)).alias("bucket"), "node"
    )
    shared_buckets = materialize(
        summarize(node_buckets, ["bucket"], bucket_size="count(*)").filter(
            "bucket_size > 1"
        )
    )
    return materialize(lookup_join(node_buckets, shared_buckets, ["bucket"], "node"))


def _select_pivots(members: DataFrame) -> DataFrame:
    """Select each node's `pivot`: the node in its buckets (possibly itself) with the largest total bucket size."""
    scored_members = members.join(
        summarize(members, ["node"], centrality="sum(bucket_size)"), "node"
    )
    bucket_pivots = materialize(
        summarize(scored_members, ["bucket"], leader="max(struct(centrality, node))")
    )
    return summarize(
        lookup_join(members, bucket_pivots, ["bucket"], "node"),
        ["node"],
        pivot="max(leader).node",
    )


def _join_candidate_texts(pivots: DataFrame, docs: DataFrame) -> DataFrame:
    """Materialize `node`, `pivot`, `weight` and `text` for candidate nodes, so comparisons read only these texts."""
    candidate_docs = lookup_join(
        docs.select("doc_id", "text", _digest("text")),
        materialize(pivots),
        ["digest"],
        "doc_id",
    )
    return materialize(
        first_per_key(
            candidate_docs.select("node", "pivot", "weight", "text"), ["node"], "weight"
        )
    )


def _pivot_links(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return materialized links from each `node` to its pivot (`other`) where the two are near-duplicates."""

    def is_near_duplicate(texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        shingle_sets = (
            shingle_counts(batch, config.shingle_words)
            for batch in (texts, pivot_texts)
        )
        return pa.array(paired_similarity(*shingle_sets) >= config.threshold)

    nodes_to_compare = candidates.filter("node <> pivot")
    pairs = salted_join(
        nodes_to_compare,
        candidates.selectExpr("node AS pivot", "text AS pivot_text"),
        ["pivot"],
        "node",
    )
    is_match = sliced_udf(is_near_duplicate, "boolean")("text", "pivot_text")
    return materialize(pairs.filter(is_match).selectExpr("node", "pivot AS other"))


def _remaining_links(
    members: DataFrame,
    candidates: DataFrame,
    pivot_links: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Link near-duplicates that share a bucket but have different anchors.

    A node's `anchor` is its pivot if the two are linked, otherwise the node itself.
    """
    anchor_expr = "coalesce(other, node) AS anchor"
    node_anchors = candidates.join(pivot_links, "node", "left").selectExpr(
        "node", "pivot", "weight", anchor_expr
    )
    unresolved = _filter_unresolved_buckets(
        members.select("bucket", "node").join(node_anchors, "node")
    )
    unique_weights = _unique_shingle_weights(
        candidates.join(unresolved.select("node"), "node", "left_semi"), config
    )
    # Upper bound on similarity: unique shingles cannot overlap, and any match has at least the bucket's minimum weight.
    max_overlap = F.col("weight") - F.coalesce("private", F.lit(0))
    max_similarity = max_overlap / (
        F.col("weight") + F.greatest("lightest", max_overlap) - max_overlap
    )
    eligible_members = unresolved.join(unique_weights, "node", "left").filter(
        max_similarity >= config.threshold
    )
    return _compare_blocks(
        _filter_unresolved_buckets(eligible_members.drop("lightest", "private")),
        candidates,
        config,
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with multiple anchors, adding each bucket's minimum node weight as `lightest`."""
    materialized = materialize(members)
    bucket_stats = summarize(
        materialized,
        ["bucket"],
        lightest="min(weight)",
        mixed="min(anchor) < max(anchor)",
    )
    return lookup_join(
        materialized,
        materialize(bucket_stats.filter("mixed").drop("mixed")),
        ["bucket"],
        "node",
    )


def _unique_shingle_weights(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Sum the weights of the shingles unique to each node within `texts`, omitting nodes that have none."""

    def extract_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = shingle_counts(batch, config.shingle_words)
        offsets = np.searchsorted(shingle_sets.rows, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets,
            make_struct_array(
                shingle=shingle_sets.elements.view(np.int64), times=shingle_sets.weights
            ),
        )

    shingle_list = sliced_udf(
        extract_shingles, "array<struct<shingle: long, times: long>>"
    )("text")
    shingles = texts.select("node", F.inline_outer(shingle_list))
    shingle_stats = summarize(
        shingles, ["shingle"], n_nodes="count(*)", node="min(node)", times="min(times)"
    )
    return summarize(
        shingle_stats.filter("n_nodes = 1"), ["node"], private="sum(times)"
    )


def _compare_blocks(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return a spanning forest of near-duplicate links for each pair of blocks that share a bucket.

    Nodes are grouped into blocks by pivot and by whether they are linked to it. Each block pair is compared once,
    however many buckets it shares, and pairs already linked to the same pivot are skipped.
    """

    def build_spanning_forest(left: pa.Table, right: pa.Table) -> pa.Table:
        shingle_sets = (
            shingle_counts(table["text"].combine_chunks(), config.shingle_words)
            for table in (left, right)
        )
        left_idx, right_idx = np.nonzero(
            block_similarity(*shingle_sets) >= config.threshold
        )
        nodes = np.concatenate([left["node"].to_numpy(), right["node"].to_numpy()])
        roots = nodes[local_components(left_idx, right_idx + len(left), len(nodes))]
        return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)

    nodes = members.selectExpr(
        "node", "weight", "pivot", "anchor = pivot AS linked"
    ).distinct()
    n_blocks_expr = f"ceil(greatest(count(*) / {config.block_texts}, sum(weight) / {config.block_shingles}))"
    block_counts = materialize(
        summarize(nodes, ["pivot", "linked"], n_parts=n_blocks_expr)
    )
    block_key_expr = (
        "struct(pivot, linked, pmod(xxhash64(node), n_parts) AS part) AS block"
    )
    node_blocks = materialize(
        lookup_join(nodes, block_counts, ["pivot", "linked"], "node").selectExpr(
            "node", block_key_expr
        )
    )

    bucket_blocks = (
        members.join(node_blocks, "node").select("bucket", "block").distinct()
    )
    block_pairs = bucket_blocks.toDF("bucket", "first").join(
        bucket_blocks.toDF("bucket", "second"), "bucket"
    )
    already_linked = "first.linked AND second.linked AND first.pivot = second.pivot"
    tiles = (
        block_pairs.filter(f"first <= second AND NOT ({already_linked})")
        .select("first", "second")
        .distinct()
    )
    tiles = materialize(tiles.withColumn("tile", F.monotonically_increasing_id()))

    def get_tile_texts(block_col: str) -> DataFrame:
        tile_nodes = tiles.selectExpr("tile", f"{block_col} AS block").join(
            node_blocks, "block"
        )
        tile_texts = tile_nodes.join(candidates.select("node", "text"), "node").select(
            "tile", "node", "text"
        )
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        return tile_texts.toDF(*tile_texts.columns)

    left, right = (
        get_tile_texts(block_col).groupBy("tile") for block_col in ("first", "second")
    )
    return left.cogroup(right).applyInArrow(
        build_spanning_forest, "node long, other long"
    )
