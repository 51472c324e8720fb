"""Exact nearest neighbours of posts, by cosine similarity of their sets of likers.

Counting co-likes is quadratic in a user's likes, so one user who likes everything would generate every pair of
posts. The heaviest users are therefore excluded from the self-join. Each is encoded as one bit in a bitmask on
the posts that they liked, and they are counted exactly in two ways:

* For a pair co-liked by a regular user, the shared heavy users are counted by intersecting the two masks.
* For pairs co-liked only by heavy users, posts with the same mask differ only in their liker count, so only the
  few least liked posts per mask are candidates. A post's existing neighbours give an upper bound on the liker
  count of a better one. Each mask scans the candidate blocks within its bound using bitwise operations inside
  a task, and the task emits only the top matches.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from feedgauge.functions.measures import is_like
from feedgauge.graph.edges import to_bidirectional_edges
from feedgauge.relational.ranking import top_per_group
from feedgauge.scratch import materialize, release
from feedgauge.session import add_package_to_workers, shuffle_partitions

_MIN_COMMON_LIKERS = 2
_WORD_BITS = 64
_MASKS_PER_BLOCK = 2048
# Prevents rounding error from pruning a candidate that lies exactly on the bound.
_SLACK = 1 + 1e-9
_OFFERS = "mask array<long>, other_post_id long, other_likers long, common_likers long"


def similar_posts(
    feed: DataFrame, n: int = 10, heavy_likes: int = 256, mask_bits: int = 1024
) -> DataFrame:
    """Return each post's ``n`` most similar posts among those with at least two likers in common.

    ``heavy_likes`` and ``mask_bits`` affect only the execution plan. Up to ``mask_bits`` users with more than
    ``heavy_likes`` likes get a mask bit, heaviest first. All other users' likes are paired in blocks of about
    ``heavy_likes``, distributed across tasks.
    """
    distinct_likes = (
        feed.where(is_like() & col("post_id").isNotNull())
        .select("user_id", "post_id")
        .distinct()
    )
    likes = materialize(distinct_likes, "likes")
    users = materialize(
        likes.groupBy("user_id").agg(count("*").alias("liked")), "likers"
    )
    heavy_users = (
        users.where(col("liked") > heavy_likes)
        .orderBy(desc("liked"), "user_id")
        .take(mask_bits)
    )
    heavy_ids = [row.user_id for row in heavy_users]
    words = range(math.ceil(len(heavy_ids) / _WORD_BITS))

    is_heavy = col("user_id").isin(heavy_ids)
    bit_index = when(
        is_heavy, array_position(lit(heavy_ids).cast("array<long>"), col("user_id")) - 1
    )
    bits = (
        bit_or(
            expr(f"if(place div {_WORD_BITS} = {word}, shiftleft(1L, int(place)), 0L)")
        )
        for word in words
    )
    mask = array(*bits).cast("array<long>")
    agg_exprs = (
        count("*").alias("likers"),
        count("place").alias("bits"),
        mask.alias("mask"),
    )
    posts = materialize(
        likes.withColumn("place", bit_index).groupBy("post_id").agg(*agg_exprs), "posts"
    )

    regular_likes = likes.where(~is_heavy).join(users.where("liked > 1"), "user_id")
    eligible_posts = posts.where(col("likers") >= _MIN_COMMON_LIKERS)
    ranked = materialize(
        _select_top_n(
            _pair_posts_by_regular_users(
                regular_likes.join(eligible_posts, "post_id"), heavy_likes, words
            ),
            n,
        )
    )
    release(likes, users)
    if len(heavy_ids) < _MIN_COMMON_LIKERS:
        return ranked
    # Masks alone undercount pairs also co-liked by regular users, so deduplicate by keeping the higher count.
    candidates = ranked.drop("post_rank").unionByName(
        _pair_posts_by_heavy_users(posts, ranked, n)
    )
    max_exprs = [F.max(name).alias(name) for name in ("common_likers", "similarity")]
    return _select_top_n(
        candidates.groupBy("post_id", "similar_post_id").agg(*max_exprs), n
    )


def _select_top_n(candidates: DataFrame, n: int) -> DataFrame:
    ranked = top_per_group(
        candidates, ["post_id"], [desc("similarity"), "similar_post_id"], n, "post_rank"
    )
    return ranked.select(
        "post_id", "post_rank", "similar_post_id", "common_likers", "similarity"
    )


def _cosine_similarity() -> Column:
    # Use a single division of exact integers, so that equal fractions produce identical doubles and tie.
    return sqrt(
        col("common_likers") ** 2 / (col("likers").cast("double") * col("other_likers"))
    )


def _pair_posts_by_regular_users(
    likes: DataFrame, block_size: int, words: range
) -> DataFrame:
    n_blocks = ceil(col("liked") / block_size)
    join_keys = ["user_id", "block"]
    right_cols = (
        col(name).alias(f"other_{name}") for name in ("post_id", "likers", "mask")
    )
    right_df = likes.withColumn("block", pmod(xxhash64("post_id"), n_blocks)).select(
        *join_keys, *right_cols
    )
    overlap_counts = (
        bit_count(col("mask")[word].bitwiseAND(col("other_mask")[word]))
        for word in words
    )
    pairs = (
        likes.withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
        .repartition(shuffle_partitions(likes.sparkSession), *join_keys)
        .join(right_df, join_keys)
        .where(col("post_id") < col("other_post_id"))
        .groupBy(
            col("post_id").alias("low"),
            col("other_post_id").alias("high"),
            "likers",
            "other_likers",
        )
        .agg((count("*") + F.max(sum(overlap_counts, lit(0)))).alias("common_likers"))
        .where(col("common_likers") >= _MIN_COMMON_LIKERS)
        .withColumn("similarity", _cosine_similarity())
    )
    directed_edges = to_bidirectional_edges(pairs, "common_likers", "similarity")
    return directed_edges.withColumnsRenamed(
        {"node": "post_id", "neighbour": "similar_post_id"}
    )


def _pair_posts_by_heavy_users(
    posts: DataFrame, ranked: DataFrame, n: int
) -> DataFrame:
    """Find each post's top ``n`` neighbours by heavy-user co-likes only, pruning those that cannot enter ``ranked``."""
    add_package_to_workers(posts.sparkSession)
    # Keep n + 1 candidates throughout, because a post is among the best matches for its own mask.
    top_k = n + 1
    eligible_posts = posts.where(col("bits") >= _MIN_COMMON_LIKERS)
    candidates = materialize(
        top_per_group(
            eligible_posts, ["mask"], ["likers", "post_id"], top_k, "standing"
        ),
        "offers",
    )

    # A candidate with L likers has a squared similarity of at most min(bits, L)^2 / (likers * L).
    thresholds = ranked.where(col("post_rank") == n).select(
        "post_id", (col("similarity") ** 2).alias("bar")
    )
    max_likers = coalesce(
        _SLACK * col("bits") ** 2 / (col("likers") * col("bar")), lit(math.inf)
    )
    queries = (
        eligible_posts.join(thresholds, "post_id", "left")
        .withColumn("most_likers", max_likers)
        .where("most_likers >= bits")
    )
    masks = materialize(
        queries.groupBy("mask").agg(F.max("most_likers").alias("most_likers")), "masks"
    )

    mask_tiles, candidate_tiles = _group_by_tile(masks, candidates)
    matches = mask_tiles.cogroup(candidate_tiles).applyInPandas(
        lambda left, right: _top_candidates_per_mask(left, right, top_k), _OFFERS
    )
    order_by = [desc(col("common_likers") ** 2 / col("other_likers")), "other_post_id"]
    return (
        queries.join(
            materialize(
                top_per_group(matches, ["mask"], order_by, top_k, "standing"), "offers"
            ),
            "mask",
        )
        .where(col("post_id") != col("other_post_id"))
        .withColumn("similarity", _cosine_similarity())
        .select(
            "post_id",
            col("other_post_id").alias("similar_post_id"),
            "common_likers",
            "similarity",
        )
    )


def _group_by_tile(masks: DataFrame, candidates: DataFrame) -> list:
    """Group both inputs by mask ``shard`` and candidate ``block``, with blocks ordered by ascending liker count."""

    def log2_bucket(count_col: str) -> Column:
        return floor(least(log2(count_col), lit(_WORD_BITS - 1))).cast("int")

    bucket_sizes = dict(candidates.groupBy(log2_bucket("likers")).count().collect())
    offsets = lit(
        [
            0,
            *accumulate(
                math.ceil(bucket_sizes.get(i, 0) / _MASKS_PER_BLOCK)
                for i in range(_WORD_BITS)
            ),
        ]
    )
    start = offsets[log2_bucket("likers")]
    end = offsets[log2_bucket("likers") + 1]
    n_shards = masks.count() // _MASKS_PER_BLOCK + 1
    scan_blocks = sequence(
        lit(0), greatest(offsets[log2_bucket("most_likers") + 1] - 1, lit(0))
    )
    sides = (
        masks.withColumn("block", explode(scan_blocks)).withColumn(
            "shard", pmod(F.hash("mask"), lit(n_shards))
        ),
        candidates.withColumn(
            "block", start + pmod(F.hash("post_id"), end - start)
        ).withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1)))),
    )
    n_partitions = shuffle_partitions(masks.sparkSession)
    return [
        side.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
        for side in sides
    ]


def _top_candidates_per_mask(
    masks: pd.DataFrame, candidates: pd.DataFrame, top_k: int
) -> pd.DataFrame:
    """Return a block's ``top_k`` most similar candidates for each mask in a shard, breaking ties by lowest post id."""
    if masks.empty or candidates.empty:
        return pd.DataFrame()
    candidates = candidates.sort_values("post_id")
    overlap = np.zeros((len(masks), len(candidates)), np.int32)
    for mask_word, candidate_word in zip(
        *(np.stack(side["mask"]).view(np.uint64).T for side in (masks, candidates))
    ):
        overlap += np.bitwise_count(mask_word[:, None] & candidate_word)
    scores = np.where(
        overlap >= _MIN_COMMON_LIKERS, overlap**2 / candidates.likers.to_numpy(), 0
    )
    cutoff_index = max(len(candidates) - top_k, 0)
    cutoff = np.partition(scores, cutoff_index, axis=1)[:, [cutoff_index]]
    tied = scores == cutoff
    rows, cols = np.nonzero(
        (scores > cutoff)
        | (tied & (cutoff > 0) & (tied.cumsum(axis=1, dtype=np.int32) <= top_k))
    )
    selected = {
        f"other_{name}": candidates[name].to_numpy()[cols]
        for name in ("post_id", "likers")
    }
    return pd.DataFrame(
        {
            "mask": masks["mask"].to_numpy()[rows],
            **selected,
            "common_likers": overlap[rows, cols],
        }
    )
