"""Tests for graph algorithms against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest

from feedgauge.graph import communities
from feedgauge.graph.communities import message_communities
from feedgauge.graph.components import contact_clusters
from feedgauge.graph.influence import influence_rank
from feedgauge.plans import inputs, models
from tests.builders import message, message_log
from tests.compare import assert_rows, database, md5_group, collect_rows
from tests.costs import count_shuffled_rows


def load_edges(data_dir):
    query = "SELECT user_id, receiver_id FROM message_actions"
    return database(data_dir).execute(query).fetchall()


def filter_valid_edges(edges):
    return [
        (sender, receiver)
        for sender, receiver in edges
        if receiver not in (None, sender)
    ]


def reference_components(edges):
    valid_edges = set(filter_valid_edges(edges))
    adjacency = defaultdict(set)
    for sender, receiver in valid_edges:
        if (receiver, sender) in valid_edges:
            adjacency[sender].add(receiver)
    unvisited = {sender for sender, _ in edges}
    rows = []
    while unvisited:
        members = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for user in frontier for neighbour in adjacency[user]
            }
            - members
        ):
            members = members | frontier
        unvisited -= members
        component_id = min(members)
        rows += [(user, component_id, len(members)) for user in members]
    return rows


def assert_matches_pagerank(result, edges):
    ids, endpoints = np.unique(np.array(filter_valid_edges(edges)), return_inverse=True)
    senders, receivers = endpoints.reshape(-1, 2).T
    out_degrees = np.bincount(senders, minlength=len(ids))
    scores = np.full(len(ids), 1 / len(ids))
    for _ in range(300):
        contributions = np.bincount(
            receivers, scores[senders] / out_degrees[senders], len(ids)
        )
        scores = 0.15 / len(ids) + 0.85 * (
            scores[out_degrees == 0].sum() / len(ids) + contributions
        )
    assert dict(collect_rows(result)) == pytest.approx(
        dict(zip(ids.tolist(), scores)), rel=1e-7, abs=0
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_cluster_members_are_assigned_to_same_group(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        (*row, md5_group(row[1], "exp_mess_1", 5))
        for row in reference_components(load_edges(data_dir))
    ]
    assert_rows(models.contact_cluster_assignment(spark, data_dir), expected)


def test_long_chain_forms_one_cluster_and_one_way_edges_are_ignored(spark):
    chain = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        *pairwise(chain),
        *pairwise(chain[::-1]),
        (chain[0], 900),
        (901, chain[5]),
        (902, 902),
        (903, None),
    ]
    assert_rows(
        contact_clusters(message_log(spark, [message(*edge) for edge in edges])),
        reference_components(edges),
    )


def test_influence_matches_pagerank(spark, data_dir):
    assert_matches_pagerank(
        models.message_influence_rank(spark, data_dir), load_edges(data_dir)
    )


def test_influence_handles_directed_cycles_dangling_nodes_and_sharded_hub(spark):
    edges = [
        *pairwise([*range(7), 0]),
        (20, 0),
        (20, 0),
        (20, 21),
        (22, 22),
        (23, None),
        (-(2**63), 2**63 - 1),
    ]
    edges += [*((20, receiver) for receiver in range(30, 45)), *pairwise(range(44, 58))]
    assert_matches_pagerank(
        influence_rank(
            message_log(spark, [message(*edge) for edge in edges]), shard_links=4
        ),
        edges,
    )


def test_influence_iterations_do_not_shuffle_one_row_per_node(spark):
    rng = random.Random(2)
    edges = [(sender, rng.randrange(2000)) for sender in range(2000) for _ in range(3)]
    messages = message_log(spark, [message(*edge) for edge in edges])
    assert count_shuffled_rows(
        spark, lambda: assert_matches_pagerank(influence_rank(messages), edges)
    ) < 14 * len(edges)


def test_communities_have_high_modularity_and_correct_degrees(spark, data_dir):
    rows = collect_rows(models.message_communities(spark, data_dir))
    labels = {user: label for user, label, _, _ in rows}
    edges = {
        edge
        for src, dst in filter_valid_edges(load_edges(data_dir))
        for edge in ((src, dst), (dst, src))
    }
    degrees = Counter(user for user, _ in edges)
    internal_degrees = Counter(
        user for user, neighbour in edges if labels[user] == labels[neighbour]
    )
    assert rows == [
        (user, labels[user], degrees[user], internal_degrees[user])
        for user in sorted(degrees)
    ]
    assert all(
        label <= user and labels[label] == label for user, label in labels.items()
    )
    volumes = Counter(labels[user] for user, _ in edges)
    assert (
        internal_degrees.total() / len(edges)
        - sum((volume / len(edges)) ** 2 for volume in volumes.values())
        > 0.72
    )


def test_shared_hub_does_not_merge_cliques(spark):
    cliques = [range(start, start + 8) for start in range(10, 90, 10)]
    edges = [
        edge
        for clique in cliques
        for edge in [*combinations(clique, 2), *((user, 999) for user in clique)]
    ]
    result = message_communities(
        message_log(spark, [message(*edge) for edge in [*edges, (5, 5), (6, None)]])
    )
    members = result.where("user_id != 999").select("user_id", "community_id")
    assert_rows(members, [(user, clique[0]) for clique in cliques for user in clique])


def test_communities_do_not_depend_on_partitioning(spark, awkward_dir):
    messages = inputs.messages(spark, awkward_dir)
    assert_rows(
        message_communities(messages.repartition(5)),
        collect_rows(message_communities(messages)),
    )


@pytest.mark.parametrize(
    "search", [contact_clusters, influence_rank, message_communities]
)
def test_iterations_clean_up_intermediate_scratch_tables(spark, search):
    def list_scratch_tables():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*"))

    tables_before = list_scratch_tables()
    result = search(
        message_log(
            spark,
            [
                message(*edge)
                for edge in [*pairwise(range(12)), *pairwise(range(12, 0, -1))]
            ],
        )
    )
    assert result.count() >= 12 and len(list_scratch_tables() - tables_before) <= 2


def test_local_move_joins_edges_once(spark, monkeypatch):
    edges = spark.range(6).selectExpr(
        "id AS node", "id ^ 1 AS neighbour", "1 AS weight", "1L AS degree"
    )
    labels = edges.selectExpr("node", "degree", "node AS label")
    monkeypatch.setattr(communities, "supersede", lambda _, df, label: df)
    updated_labels = communities._run_local_move(edges, labels, 6, 1)
    assert (
        updated_labels._jdf.queryExecution().optimizedPlan().toString().count("Join ")
        == 1
    )
