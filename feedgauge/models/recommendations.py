"""Recommend posts recently liked by similar users.

Users are embedded by the posts that they liked and then clustered. Posts are ranked within each cluster, and each
user gets the top posts of their cluster. No user is ever compared with all other users or all posts, so the cost
is linear in the number of likes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    datediff,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from feedgauge.functions.measures import is_like, sums
from feedgauge.functions.periods import in_lookback_window
from feedgauge.models.embedding import compute_user_embeddings
from feedgauge.models.fitting import fit_clusters
from feedgauge.relational.ranking import running_totals, top_per_group
from feedgauge.scratch import materialize, supersede
from feedgauge.session import shuffle_partitions

_EMBEDDING_COLUMNS = [f"axis_{index}" for index in range(10)]
_POSITIONS_PER_BLOCK = 10_000
_GLOBAL_RANKING_ID = -1
# Weight of a like before time decay. Integer weights make sums independent of addition order.
_MAX_LIKE_WEIGHT = 1024
_TIE_SHARDS = 64


def recommend_posts(
    feed: DataFrame,
    as_of: date,
    n: int = 10,
    n_clusters: int = 24,
    half_life_days: float = 3.0,
    seed: int = 42,
    tolerance: float = 0.01,
) -> DataFrame:
    """Recommend ``n`` posts liked by others to each user with at least one like before ``as_of``.

    ``score`` is the post's recency-weighted like count in the user's cluster. If the cluster has too few posts
    that the user has not liked, the global ranking backfills the list with negative scores. The embedding is
    refined until the relative improvement per iteration is at most ``tolerance``.
    """
    weight = ceil(
        _MAX_LIKE_WEIGHT
        * 0.5 ** (datediff(lit(as_of), F.max("event_date")) / half_life_days)
    )
    likes = materialize(
        feed.where(in_lookback_window(as_of) & is_like() & col("post_id").isNotNull())
        .groupBy("user_id", "post_id")
        .agg(weight.alias("points")),
        "likes",
    )
    users = _cluster_users(likes, n_clusters, seed, tolerance)
    assignments = users.withColumn(
        "chart", explode(array("taste", lit(_GLOBAL_RANKING_ID)))
    )
    rankings = materialize(_rank_posts(likes.join(assignments, "user_id")), "charts")
    is_fallback = col("chart") == _GLOBAL_RANKING_ID
    score = when(is_fallback, -1.0 - col("position")).otherwise(
        col("points") / _MAX_LIKE_WEIGHT
    )
    candidates = (
        _get_candidate_positions(assignments, rankings, n)
        .join(rankings, ["chart", "position"])
        .groupBy("user_id", "post_id")
        .agg(F.max(score).alias("score"))
        .join(likes, ["user_id", "post_id"], "left_anti")
    )
    ranked = top_per_group(
        candidates, ["user_id"], [desc("score"), "post_id"], n, "post_rank"
    )
    return ranked.select("user_id", "post_rank", "post_id", "score")


def _get_candidate_positions(
    assignments: DataFrame, rankings: DataFrame, n: int
) -> DataFrame:
    """Return enough ranking positions per user to cover the top ``n`` posts after excluding those already liked."""
    depth = col("liked") + n
    # One row per ranking, so the broadcast size is bounded by the number of clusters.
    ranking_sizes = broadcast(
        rankings.groupBy(col("chart").alias("taste")).agg(count("*").alias("length"))
    )
    # A user with very many likes needs many positions, so distribute them in blocks to avoid skew.
    block_starts = sequence(lit(0), depth - 1, lit(_POSITIONS_PER_BLOCK))
    positions = sequence("first", least(col("first") + _POSITIONS_PER_BLOCK, depth) - 1)
    return (
        assignments.join(ranking_sizes, "taste")
        .where((col("chart") != _GLOBAL_RANKING_ID) | (col("length") < depth))
        .withColumn("first", explode(block_starts))
        .repartition(shuffle_partitions(assignments.sparkSession), "user_id", "first")
        .select("user_id", "chart", explode(positions).alias("position"))
    )


def _cluster_users(
    likes: DataFrame, n_clusters: int, seed: int, tolerance: float
) -> DataFrame:
    """Return a materialized table with each user's like count (``liked``) and cluster id (``taste``)."""
    embeddings = compute_user_embeddings(likes, _EMBEDDING_COLUMNS, seed, tolerance)
    points = embeddings.withColumns({"key": col("user_id"), "weight": lit(1)})
    clusters = embeddings.select(
        "user_id",
        fit_clusters(
            points, _EMBEDDING_COLUMNS, n_clusters, restarts=1, seed=seed
        ).alias("taste"),
    )
    like_counts = likes.groupBy("user_id").agg(count("*").alias("liked"))
    return supersede(embeddings, like_counts.join(clusters, "user_id"), "tastes")


def _rank_posts(likes: DataFrame) -> DataFrame:
    """Assign each post a zero-based ``position`` within each ranking (``chart``), by ``points`` descending."""
    totals = likes.groupBy("chart", "post_id").agg(*sums("points"))
    # Most posts tie at a low weight, so break ties with a hash that spreads them across tasks.
    bucket = -col("points") * _TIE_SHARDS + pmod(xxhash64("post_id"), lit(_TIE_SHARDS))
    ranked = running_totals(totals, ["chart"], bucket, "post_id", lit(1))
    return ranked.select(
        "chart", col("weight_before").alias("position"), "post_id", "points"
    )
