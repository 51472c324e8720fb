"""Connected components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when, xxhash64

from feedgauge.graph.edges import (
    to_bidirectional_edges,
    build_contact_edges,
    relabel_nodes,
    to_undirected_edges,
)
from feedgauge.scratch import materialize, release, supersede


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized ``label`` identifying the connected component of each ``node`` in the undirected edges.

    Each iteration ranks the nodes by a newly salted hash and merges every node into a lower-ranked one at most two
    hops away. This collapses a star immediately and shrinks even a long path by a constant fraction, so it takes
    O(log n) iterations of decreasing cost. A high-degree node's edges are only brought together in aggregations
    and joins, which Spark can split across tasks.
    """
    label_mappings = []
    edges = materialize(edges.select("low", "high"), "edges")
    while not label_mappings or not edges.isEmpty():
        labels = _find_merge_targets(edges, salt=len(label_mappings))
        edges = supersede(edges, _contract_edges(edges, labels), "edges")
        label_mappings.append(labels)

    # Compose the mappings in reverse so that each join is no larger than the graph was at that iteration.
    for prev_labels in reversed(label_mappings[:-1]):
        labels = relabel_nodes(prev_labels, "label", labels)
    components = materialize(labels, "components")
    release(edges, *label_mappings)
    return components


def contact_clusters(messages: DataFrame) -> DataFrame:
    """Return each sender's cluster of mutual contacts (identified by its minimum user id) and the cluster size."""
    labels = connected_components(build_contact_edges(messages).where("mutual"))
    senders = messages.select("user_id").distinct().withColumn("label", col("user_id"))
    members = supersede(labels, relabel_nodes(senders, "label", labels), "members")
    clusters = members.groupBy("label").agg(
        F.min("user_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return members.join(materialize(clusters, "clusters"), "label").drop("label")


def _find_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    """Label each node with its lowest-ranked neighbour or that neighbour's lowest-ranked one, whichever is lower."""

    def hash_rank(column: str) -> Column:
        return xxhash64(lit(salt), column)

    min_neighbours = (
        to_bidirectional_edges(edges)
        .groupBy("node")
        .agg(min_by("neighbour", hash_rank("neighbour")).alias("label"))
    )
    pointers = materialize(min_neighbours, "pointers")
    two_hops = relabel_nodes(
        pointers.withColumn("beyond", col("label")), "beyond", pointers
    )
    merge_target = when(
        hash_rank("beyond") < hash_rank("label"), col("beyond")
    ).otherwise(col("label"))
    return supersede(
        pointers, two_hops.select("node", merge_target.alias("label")), "labels"
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = relabel_nodes(relabel_nodes(edges, "low", labels), "high", labels)
    return to_undirected_edges(relabelled, "low", "high").distinct()
