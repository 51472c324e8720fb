"""Louvain-style community detection by modularity optimization (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain; communities then become the nodes of
the next level. Hashes break ties and select the active nodes in each iteration, so the result is deterministic.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    log,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from feedgauge.functions.hashing import uniform
from feedgauge.functions.measures import sums
from feedgauge.graph.edges import (
    to_bidirectional_edges,
    build_contact_edges,
    relabel_nodes,
)
from feedgauge.scratch import materialize, release, supersede

# If all nodes moved at once, neighbours would swap communities indefinitely instead of merging.
_MOVING_PERCENT = 75


def find_communities(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return a materialized community ``label`` per ``node``, given bidirectional edges with a ``weight``.

    Each level iterates until modularity improves by less than ``tolerance``. The algorithm stops once an entire
    level improves it by less than that.
    """
    edges = edges.select("node", "neighbour", "weight")
    labels, gain = _optimize_level(edges, tolerance)
    members = materialize(labels.select("node", "label"), "members")
    while gain >= tolerance:
        community_edges = relabel_nodes(
            relabel_nodes(edges, "node", labels), "neighbour", labels
        )
        edges = supersede(
            edges,
            community_edges.groupBy("node", "neighbour").agg(*sums("weight")),
            "arcs",
        )
        release(labels)
        labels, gain = _optimize_level(edges, tolerance)
        members = supersede(members, relabel_nodes(members, "label", labels), "members")
    release(edges, labels)
    return members


def message_communities(messages: DataFrame) -> DataFrame:
    """Return each user's community (identified by its minimum user id) and total and in-community contact counts."""
    edges = to_bidirectional_edges(
        materialize(build_contact_edges(messages).drop("mutual"), "edges")
    )
    members = find_communities(edges.withColumn("weight", lit(1)))
    community_ids = materialize(
        members.groupBy("label").agg(F.min("node")).toDF("node", "label"), "names"
    )
    communities = materialize(
        relabel_nodes(members, "label", community_ids), "communities"
    )
    release(members, community_ids)
    community_edges = relabel_nodes(
        relabel_nodes(edges.withColumn("user_id", col("node")), "node", communities),
        "neighbour",
        communities,
    )
    return community_edges.groupBy("user_id", col("node").alias("community_id")).agg(
        F.count("*").alias("contacts"),
        count_if(col("node") == col("neighbour")).alias("contacts_inside"),
    )


def _optimize_level(edges: DataFrame, tolerance: float) -> tuple[DataFrame, float]:
    """Return the best labels for one level and their modularity gain over singleton communities."""
    degrees = materialize(
        edges.groupBy("node").agg(F.sum("weight").alias("degree")), "degrees"
    )
    total = degrees.agg(F.sum("degree")).first()[0] or 1
    non_loop_edges = materialize(
        edges.where(col("node") != col("neighbour")).join(degrees, "node"), "ties"
    )
    labels = supersede(
        degrees, _run_initial_move(non_loop_edges, degrees, total), "labels"
    )
    prev_labels, prev_gain = degrees, -1.0
    for iteration in count(1):
        # A local move also scores each node's current community, which gives the gain of its input labels.
        next_labels = _run_local_move(non_loop_edges, labels, total, iteration)
        gain = round(
            (next_labels.agg(F.sum("present_gain")).first()[0] or 0) / total, 9
        )
        if gain - prev_gain < tolerance:
            best_labels, discarded_labels = (
                (labels, prev_labels) if gain >= prev_gain else (prev_labels, labels)
            )
            release(discarded_labels, next_labels, non_loop_edges)
            return best_labels, max(gain, prev_gain)
        release(prev_labels)
        prev_labels = labels
        prev_gain = gain
        labels = next_labels


def _run_initial_move(edges: DataFrame, degrees: DataFrame, total: int) -> DataFrame:
    """Run the first move from singleton communities.

    Nodes only move towards higher-priority neighbours, so all of them can move at once without swapping.
    """
    singletons = degrees.select(
        col("node").alias("neighbour"), col("degree").alias("volume")
    )
    neighbour_priority = _random_priority("neighbour", "volume")
    best_moves = (
        edges.join(singletons, "neighbour")
        .where(
            (_modularity_gain(total) > 0)
            & (neighbour_priority > _random_priority("node", "degree"))
        )
        .groupBy("node")
        .agg(max_by("neighbour", struct("weight", neighbour_priority)).alias("label"))
    )
    return degrees.join(best_moves, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _run_local_move(
    edges: DataFrame, labels: DataFrame, total: int, iteration: int
) -> DataFrame:
    """Assign each node active in this iteration to the best of its current and neighbouring communities.

    The edges already have their node's ``degree`` and ``volume`` is joined to the labels first, so the edges are
    joined only once.
    """
    volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    members = materialize(
        labels.select("node", "degree", "label").join(volumes, "label"), "volumes"
    )
    candidate_cols = ["node", "degree", "label", "volume"]
    neighbours = members.select(col("node").alias("neighbour"), "label", "volume")
    neighbour_candidates = edges.join(neighbours, "neighbour").select(
        *candidate_cols, "weight", lit(False).alias("stays")
    )
    candidates = neighbour_candidates.union(
        members.select(*candidate_cols, lit(0), lit(True))
    )
    is_current = col("stays")
    is_active = pmod(xxhash64(lit(iteration), "node"), lit(100)) < _MOVING_PERCENT
    best_label = max_by("label", struct(_modularity_gain(total), xxhash64("label")))
    best_moves = (
        candidates.groupBy(candidate_cols)
        .agg(*sums("weight"), bool_or("stays").alias("stays"))
        .where(is_current | is_active)
        .withColumn(
            "volume", col("volume") - when(is_current, col("degree")).otherwise(0)
        )
        .groupBy("node", "degree")
        .agg(
            best_label.alias("label"),
            F.max(when(is_current, _modularity_gain(total))).alias("present_gain"),
        )
    )
    return supersede(members, best_moves, "labels")


def _modularity_gain(total: int) -> Column:
    """Return a node's edge weight to a community minus the expected weight.

    The expectation is based on the node's degree and the ``volume`` of the community's other members.
    """
    return col("weight") - col("degree") / total * col("volume")


def _random_priority(label: str, volume: str) -> Column:
    """Return a hash-based priority per community, favouring small ones so that hubs do not absorb every node."""
    return log(uniform(label)) * col(volume)
