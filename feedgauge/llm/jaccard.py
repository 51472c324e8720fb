"""Exact, size-aware Jaccard similarity self-join over shingle sets.

Based on Deng, Tao and Li (SIGMOD 2018). Shingles are sorted by ascending frequency for prefix filtering: two sets that
meet the threshold share one prefix shingle, and two if the prefixes are extended by one. Small sets are joined on these
two-shingle subsets, while large sets scan the posting lists of their prefix shingles. The boundary between small and
large is chosen to minimize the measured cost. Every candidate pair is verified against the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    when,
    xxhash64,
)

from feedgauge.graph.components import connected_components
from feedgauge.graph.edges import relabel_nodes, to_undirected_edges
from feedgauge.llm import blocks
from feedgauge.llm.arrays import (
    RaggedArray,
    ragged_ranges,
    split_into_runs,
    mix64,
    sum_by_key,
)
from feedgauge.llm.batches import Batches, map_texts
from feedgauge.llm.blocks import (
    BLOCK_SCHEMA,
    SENDER_CHUNK_BYTES,
    Block,
    route_to_shards,
    assign_shards,
    to_blocks,
)
from feedgauge.llm.corpus import (
    collect_most_frequent,
    deduplicate_by_id,
    materialize_and_free_shuffles,
)
from feedgauge.llm.words import SHINGLE_WORDS, hash_words_ascii_lower, hash_shingles
from feedgauge.relational.ranking import top_per_group
from feedgauge.relational.skew import broadcast_if_small
from feedgauge.scratch import materialize, release, supersede

_BOUNDARIES = (0, 4, 8, 16, 32, 64)
_MAX_COMMON_SHINGLES = 1_000_000
_COMMON_IN_CHUNK = 4
_FIRST_PROBES, _PROBE_GROWTH = 4, 15
_SETS = "doc_id long, n_shingles long, digest array<long>, shared array<long>, scan_cost long"
# Block kinds: set size and digest, shingles known to be shared, and shingles that still need to be counted.
_PROFILE, _SHARED, _POSTING = range(3)


@dataclass(frozen=True)
class ShingleIndex:
    """Materialized tables for the similarity join.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and its ``representative``, the minimum id with an identical
    set. ``sets`` holds the ``shared`` shingles of the representatives that have enough of them to meet the threshold.
    """

    members: DataFrame
    sets: DataFrame
    threshold: Fraction
    boundary: int


def index_shingles(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = SHINGLE_WORDS,
    boundary: int | None = None,
    shingles_per_shard: int = 1_000_000,
) -> ShingleIndex:
    """Build an index for joining documents whose ``width``-word shingle sets meet a Jaccard ``threshold``.

    Words are ASCII-lowercased and shingles are compared by 64-bit hash. A text shorter than ``width`` words is a single
    shingle; a null or empty text has none and never matches. Rows with null ids are dropped, and duplicate ids keep
    the maximum text. Sets with fewer than ``boundary`` shingles are treated as small; by default the boundary is chosen
    by cost. ``shingles_per_shard`` bounds memory use per task. Neither of these two parameters affects the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    all_sets = materialize_and_free_shuffles(
        _find_shared_shingles(docs, ratio, width, shingles_per_shard), "shingle-sets"
    )

    by_digest = all_sets.where(col("n_shingles") > 0).groupBy("digest")
    duplicate_groups = by_digest.agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    ).where("copies > 1")
    duplicate_groups = materialize(duplicate_groups, "copies")
    joined = all_sets.join(broadcast_if_small(duplicate_groups), "digest", "left")
    representative = coalesce("first", "doc_id").alias("representative")
    members = supersede(
        duplicate_groups,
        joined.select("doc_id", "n_shingles", representative),
        "members",
    )
    duplicate_ids = broadcast_if_small(
        members.where(col("doc_id") != col("representative")).select("doc_id")
    )
    sets = supersede(
        all_sets,
        all_sets.where(F.size("shared") > 0).join(duplicate_ids, "doc_id", "left_anti"),
        "sets",
    )
    return ShingleIndex(
        members,
        sets,
        ratio,
        _choose_size_boundary(sets, ratio) if boundary is None else boundary,
    )


def find_similar_pairs(index: ShingleIndex) -> DataFrame:
    """Return the ``low`` id, ``high`` id and ``jaccard`` similarity of every matching pair of representatives.

    A near-duplicate group has quadratically many pairs; ``find_near_duplicate_groups`` avoids enumerating them.
    """
    postings = _get_unresolved_posting_lists(_build_posting_entries(index))
    return _verified(
        materialize(_candidates(postings, postings, index.threshold), "candidates"),
        index,
    )


def find_near_duplicate_groups(index: ShingleIndex) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    In each iteration, a few entries probe their posting list for members of other components and are then removed. A
    list is resolved once its remaining entries belong to one component. Only already connected pairs are skipped, so
    the components are exact, and a near-duplicate group of any size needs only a few comparisons per member.
    """
    postings = _get_unresolved_posting_lists(_build_posting_entries(index))
    edges = index.members.select(
        col("doc_id").alias("low"), col("doc_id").alias("high")
    ).limit(0)
    labels = edges.toDF("node", "label")
    probes_per_list = _FIRST_PROBES
    while not postings.isEmpty():
        # Probe small components first so the large one remains, then prefer typical sets, which have the most matches.
        sort_cols = ["component_size", "unshared", "doc_id"]
        probes = materialize(
            top_per_group(postings, ["key"], sort_cols, probes_per_list, "turn"),
            "probes",
        )
        candidates = materialize(
            _candidates(probes, postings, index.threshold), "candidates"
        )
        new_edges = materialize_and_free_shuffles(
            _verified(candidates, index).select("low", "high"), "links"
        )
        if not new_edges.isEmpty():
            edges = supersede(edges, edges.unionByName(new_edges), "links")
            release(labels)
            labels = connected_components(edges)
        prev_postings = postings
        postings = _get_unresolved_posting_lists(
            _with_components(
                prev_postings.join(probes, ["key", "doc_id"], "left_anti"), labels
            )
        )
        release(prev_postings, probes, candidates, new_edges)
        probes_per_list *= _PROBE_GROWTH

    min_ids = labels.groupBy("label").agg(F.min("node").alias("least"))
    components = labels.join(min_ids, "label").select(
        "node", col("least").alias("label")
    )
    return relabel_nodes(
        index.members.withColumnRenamed("representative", "component_id"),
        "component_id",
        components,
    )


def _build_shingle_sets(batch: pa.RecordBatch, width: int) -> RaggedArray:
    return hash_shingles(hash_words_ascii_lower(batch["text"]), width).distinct()


def _find_frequent_shingles(docs: DataFrame, width: int) -> tuple[pd.Series, int]:
    """Return approximate counts for a bounded number of frequent shingles, and the total size of all sets."""

    def count_shingles(batches: Batches) -> Batches:
        for batch in batches:
            shingles, counts = sum_by_key(_build_shingle_sets(batch, width).values)
            is_frequent = counts >= _COMMON_IN_CHUNK
            yield pa.record_batch(
                {"shingle": shingles[is_frequent], "count": counts[is_frequent]}
            )
            yield pa.record_batch(
                {
                    "shingle": pa.nulls(1, pa.int64()),
                    "count": [counts[~is_frequent].sum()],
                }
            )

    partial_counts = map_texts(
        docs.select("text"),
        count_shingles,
        "shingle long, count long",
        SENDER_CHUNK_BYTES,
    )
    counts = materialize(
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")),
        "common-shingles",
    )
    frequent_shingles, frequencies = collect_most_frequent(
        counts.dropna(), "shingle", _MAX_COMMON_SHINGLES
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    release(counts)
    return pd.Series(frequencies, frequent_shingles), total


def _find_shared_shingles(
    docs: DataFrame, threshold: Fraction, width: int, shingles_per_shard: int
) -> DataFrame:
    """Filter each document's set to the shingles that also occur in another document, sorted by ascending frequency.

    Shingles are shuffled to shards for counting. Frequent ones are known to be shared and skip this step to avoid skew.
    """
    frequencies, total = _find_frequent_shingles(docs, width)
    broadcast_frequencies = docs.sparkSession.sparkContext.broadcast(frequencies)
    n_shards = blocks.compute_shard_count(total, shingles_per_shard)

    def emit_postings(batches: Batches) -> Batches:
        for batch in batches:
            sets = _build_shingle_sets(batch, width)
            ids = batch["doc_id"].to_numpy()
            shingles = sets.values
            doc_ids = np.repeat(ids, sets.sizes)
            digest = sets.sums(shingles), sets.sums(mix64(shingles))
            yield route_to_shards(
                n_shards,
                _PROFILE,
                assign_shards(ids, n_shards),
                ids,
                sets.sizes,
                *digest,
            )
            indices = broadcast_frequencies.value.index.get_indexer(shingles)
            is_hot = indices >= 0
            counts = broadcast_frequencies.value.to_numpy()[indices[is_hot]]
            yield route_to_shards(
                n_shards,
                _SHARED,
                assign_shards(doc_ids[is_hot], n_shards),
                doc_ids[is_hot],
                counts,
                shingles[is_hot],
            )
            yield route_to_shards(
                n_shards,
                _POSTING,
                assign_shards(shingles[~is_hot], n_shards),
                doc_ids[~is_hot],
                shingles[~is_hot],
            )

    def filter_shared(shard: int, shard_blocks: Iterator[Block]) -> Batches:
        for kind, group in blocks.group_by_kind(shard_blocks):
            if kind != _POSTING:
                yield to_blocks(kind, shard, *blocks.concat_blocks(group))
                continue
            doc_ids, shingles = blocks.concat_blocks(group)
            order = np.argsort(shingles)
            run_lengths, counts = split_into_runs(shingles[order]).sizes, np.empty_like(
                shingles
            )
            counts[order] = np.repeat(run_lengths, run_lengths)
            doc_ids, counts, shingles = (
                column[counts > 1] for column in (doc_ids, counts, shingles)
            )
            yield route_to_shards(
                n_shards,
                _SHARED,
                assign_shards(doc_ids, n_shards),
                doc_ids,
                counts,
                shingles,
            )

    def assemble_sets(_: int, shard_blocks: Iterator[Block]) -> Batches:
        records = {
            kind: blocks.concat_blocks(group)
            for kind, group in blocks.group_by_kind(shard_blocks)
        }
        yield _build_ordered_sets(
            records[_PROFILE],
            records.get(_SHARED, np.zeros((3, 0), np.int64)),
            threshold,
        )

    counted = blocks.reduce_by_shard(
        map_texts(docs, emit_postings, BLOCK_SCHEMA, SENDER_CHUNK_BYTES),
        n_shards,
        filter_shared,
        BLOCK_SCHEMA,
    )
    return blocks.reduce_by_shard(counted, n_shards, assemble_sets, _SETS)


def _build_ordered_sets(
    profiles: np.ndarray, postings: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Build a shard's rows in the ``_SETS`` schema. Sets with too few shared shingles to match are left empty."""
    ids, sizes, *digest = profiles[:, np.argsort(profiles[0])]
    rows = np.searchsorted(ids, postings[0])
    prefix_lengths = (
        np.bincount(rows, minlength=len(ids)) - _min_overlap(sizes, threshold) + 1
    )
    postings = postings[:, prefix_lengths[rows] > 0]
    doc_ids, counts, shingles = postings[:, np.lexsort(postings[::-1])]
    shared = RaggedArray(
        shingles, np.append(np.searchsorted(doc_ids, ids), len(doc_ids))
    )
    in_prefix = ragged_ranges(0, shared.sizes).values < np.repeat(
        prefix_lengths, shared.sizes
    )
    digests = RaggedArray.of_sizes(
        np.column_stack(digest).ravel(), np.full(len(ids), len(digest))
    )
    columns = [
        ids,
        sizes,
        digests.to_arrow(),
        shared.to_arrow(),
        shared.sums(counts * in_prefix),
    ]
    return pa.record_batch(
        columns, ["doc_id", "n_shingles", "digest", "shared", "scan_cost"]
    )


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def _prefix(threshold: Fraction, extra: int = 0) -> Column:
    """Return a prefix of the shared shingles, long enough that any matching set contains ``extra + 1`` of them."""
    min_overlap = ceil(col("n_shingles") * threshold.numerator / threshold.denominator)
    return F.slice(
        "shared", 1, (F.size("shared") - min_overlap + 1 + extra).cast("int")
    ).alias("prefix")


def _build_subset_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit a join ``key`` per pair of prefix shingles. ``reach`` is the maximum overlap if they are the first match."""
    base_cols = ["doc_id", "n_shingles", "n_shared"]
    prefixes = sets.withColumn("n_shared", F.size("shared")).select(
        *base_cols, _prefix(threshold, extra=1)
    )
    exploded = prefixes.select("*", posexplode("prefix").alias("place", "second"))
    subsets = exploded.withColumn("first", explode(F.slice("prefix", 1, col("place"))))
    max_overlap = col("n_shared") - col("place") + 1
    return subsets.select(
        *base_cols, xxhash64("first", "second").alias("key"), max_overlap.alias("reach")
    )


def _build_inverted_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit a join ``key`` per prefix shingle. ``reach`` is the maximum overlap if that shingle is the first match."""
    base_cols = ["doc_id", "n_shingles", "n_shared"]
    prefixes = sets.withColumn("n_shared", F.size("shared")).select(
        *base_cols, _prefix(threshold)
    )
    postings = prefixes.select(*base_cols, posexplode("prefix").alias("place", "key"))
    return postings.select(
        *base_cols, "key", (col("n_shared") - col("place")).alias("reach")
    )


def _choose_size_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Choose the size boundary that minimizes the entries scanned across subset and shingle posting lists."""
    size = col("n_shingles")
    sets = sets.where(col("n_shingles") < max(_BOUNDARIES))
    pair_counts = (F.pow(count_if(size < bound), 2) for bound in _BOUNDARIES)
    small_set_costs = (
        _build_subset_entries(sets, threshold)
        .groupBy("key")
        .agg(*pair_counts)
        .drop("key")
    )
    large_set_costs = sets.select(
        *(when(size >= bound, col("scan_cost")).otherwise(0.0) for bound in _BOUNDARIES)
    )
    all_costs = small_set_costs.union(large_set_costs).toDF(*map(str, _BOUNDARIES))
    total_costs = all_costs.agg(*map(F.sum, all_costs.columns)).first()
    return min(zip((cost or 0 for cost in total_costs), _BOUNDARIES))[1]


def _build_posting_entries(index: ShingleIndex) -> DataFrame:
    """Build the subset and shingle posting lists, initializing each set as its own component.

    A small set is also added to the shingle lists if it could match a large set or if an overlap of one is enough.
    """
    size = col("n_shingles")
    threshold = index.threshold
    can_match_large = (
        size * threshold.denominator >= index.boundary * threshold.numerator
    )
    min_overlap_is_one = size * threshold.numerator <= threshold.denominator
    subsets = _build_subset_entries(index.sets.where(size < index.boundary), threshold)
    postings = subsets.unionByName(
        _build_inverted_entries(
            index.sets.where(can_match_large | min_overlap_is_one), threshold
        )
    )
    initial_cols = {
        "unshared": 1 - col("n_shared") / size,
        "label": col("doc_id"),
        "component_size": lit(1),
    }
    return postings.withColumns(initial_cols).drop("n_shared")


def _get_unresolved_posting_lists(postings: DataFrame) -> DataFrame:
    """Materialize the posting lists that span at least two components.

    Similar sets co-occur in many lists, so lists with identical members are merged, keeping each one's max ``reach``.
    """
    members_hash = bit_xor(xxhash64("doc_id")).alias("members")
    is_unresolved = (F.min("label") < F.max("label")).alias("mixed")
    unresolved = materialize(
        postings.groupBy("key")
        .agg(members_hash, is_unresolved)
        .where("mixed")
        .drop("mixed"),
        "memberships",
    )
    merged = (
        postings.join(broadcast_if_small(unresolved), "key")
        .drop("key")
        .withColumnRenamed("members", "key")
    )
    return supersede(
        unresolved,
        merged.groupBy(merged.drop("reach").columns).agg(F.max("reach").alias("reach")),
        "lists",
    )


def _with_components(postings: DataFrame, labels: DataFrame) -> DataFrame:
    components = labels.join(
        labels.groupBy("label").agg(count("*").alias("component_size")), "label"
    )
    joined = postings.drop("label", "component_size").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined.withColumn("label", coalesce("label", "doc_id")).fillna(
        1, "component_size"
    )


def _candidates(
    probes: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join probes to their posting lists and return distinct cross-component pairs that could meet the threshold."""
    columns = ("doc_id", "n_shingles", "reach", "label")
    others = postings.select(
        "key", *(col(name).alias(f"other_{name}") for name in columns)
    )
    can_match = _meets_jaccard_threshold(
        least("reach", "other_reach"),
        col("n_shingles") + col("other_n_shingles"),
        threshold,
    )
    pairs = probes.join(others, "key").where(
        (col("label") != col("other_label")) & can_match
    )
    return to_undirected_edges(pairs, "doc_id", "other_doc_id").distinct()


def _verified(candidates: DataFrame, index: ShingleIndex) -> DataFrame:
    pairs = candidates
    for side in ("low", "high"):
        sets = index.sets.select("doc_id", "n_shingles", "shared").toDF(
            side, f"{side}_size", f"{side}_shared"
        )
        pairs = pairs.join(
            sets.join(broadcast_if_small(candidates.select(side)), side, "left_semi"),
            side,
        )
    total_size = col("low_size") + col("high_size")
    # Explode a single-element array so the optimizer does not recompute the intersection for each reference.
    with_overlap = pairs.withColumn(
        "overlap", explode(array(F.size(array_intersect("low_shared", "high_shared"))))
    )
    jaccard = col("overlap") / (total_size - col("overlap"))
    matches = with_overlap.where(
        _meets_jaccard_threshold(col("overlap"), total_size, index.threshold)
    )
    return matches.select("low", "high", jaccard.alias("jaccard"))


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap.cast("long") * threshold.denominator
        >= (total_size - overlap) * threshold.numerator
    )
