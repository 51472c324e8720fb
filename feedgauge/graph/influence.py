"""PageRank on the message graph, with reduced-rank extrapolation to save about 40% of the shuffles.

Unnormalized scores are the solution of ``x = 1 + Ax``, where ``A`` distributes a damped share of each
sender's score to their receivers. Redistributing the mass of dangling nodes (accounts that never send) uniformly
would only rescale the solution, so normalizing once at the end replaces a global sum in every step.

The state is an estimated ``score`` and its residual. Pushing the residual along the edges adds it to the
score and leaves a smaller residual. The maximum residual bounds the relative error of every score.

``A`` is partitioned by sender into blocks that are not reshuffled. The receivers linking each pair of blocks are
indexed once, so a step shuffles only one vector of amounts per block pair, without ids or previous residuals.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from feedgauge.functions.algebra import (
    cross_products,
    to_symmetric_matrix,
    weighted_sum,
)
from feedgauge.relational.frames import with_blank_rows
from feedgauge.scratch import cached, materialize, release, supersede
from feedgauge.session import overriding, add_package_to_workers, task_slots

_STEPS_PER_PASS = 10
_RESIDUAL_COLUMNS = [f"residual_{step}" for step in range(_STEPS_PER_PASS + 1)]
_ENTRIES_PER_BLOCK = 500_000
_BLOCK_SCHEMA = (
    "block int, senders array<int>, receivers array<int>, shares array<double>, "
    "peers array<int>, bounds array<int>, outgoing array<int>, incoming array<int>"
)
_AMOUNTS_SCHEMA = "block int, peer int, amounts array<double>"


def influence_rank(
    messages: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    shard_links: int = 100_000,
) -> DataFrame:
    """Compute each account's PageRank ``score``, weighted by message count, within a relative error of ``tolerance``.

    Accounts with an out-degree above ``shard_links`` have their links sharded across several blocks.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    add_package_to_workers(messages.sparkSession)
    nodes, links, n_blocks = _build_graph(messages, damping, shard_links)
    materialized_blocks = supersede(links, _build_blocks(nodes, links), "blocks")
    state = ranks = nodes.withColumns(
        {"score": lit(0.0), _RESIDUAL_COLUMNS[0]: lit(1.0)}
    )
    max_residual = 1.0
    with cached(
        materialized_blocks.repartition(n_blocks, "block").sortWithinPartitions("block")
    ) as blocks:
        # Populate the cache first; until then the planner does not know its partitioning.
        blocks.count()
        while max_residual > tolerance / 2:
            # AQE does not reuse identical shuffles over a cached DataFrame and would run each one twice.
            with overriding(
                messages.sparkSession, "spark.sql.adaptive.enabled", "false"
            ):
                ranks = supersede(
                    ranks, _with_residuals(state, blocks, n_blocks), "ranks"
                )
            state, max_residual = _extrapolate(ranks)
    release(nodes, materialized_blocks)
    state = state.where("shard = 0")
    normalized_score = col("score") / state.agg(F.sum("score")).scalar()
    return state.select(col("node").alias("user_id"), normalized_score.alias("score"))


def _build_graph(
    messages: DataFrame, damping: float, shard_links: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return materialized nodes, materialized links with the damped ``share`` per ``target``, and the block count.

    A node's links are split into shards of about ``shard_links``, and the node is replicated to each shard's block.
    """
    non_self_messages = messages.where(col("user_id") != col("receiver_id"))
    counts = non_self_messages.groupBy(
        col("user_id").alias("node"), col("receiver_id").alias("target")
    ).count()
    counts = materialize(counts, "counts")
    n_blocks = max(
        task_slots(messages.sparkSession), counts.count() // _ENTRIES_PER_BLOCK
    )

    def assign_block(shard: Column) -> Column:
        return (
            ((pmod(xxhash64("node"), lit(n_blocks)) + shard) % n_blocks)
            .cast("int")
            .alias("block")
        )

    n_shards = least(floor(count("target") / shard_links) + 1, lit(n_blocks))
    endpoints = with_blank_rows(counts, counts.select(col("target").alias("node")))
    totals = materialize(
        endpoints.groupBy("node").agg(
            F.sum("count").alias("sent"), n_shards.alias("shards")
        ),
        "totals",
    )
    replicas = totals.select(
        "node", explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    )
    nodes = materialize(
        replicas.select(assign_block(col("shard")), "node", "shard"), "nodes"
    )
    weighted_links = counts.join(totals, "node").select(
        assign_block(pmod(xxhash64("target"), "shards")),
        "node",
        "target",
        (damping * col("count") / col("sent")).alias("share"),
    )
    links = materialize(weighted_links, "links")
    release(counts, totals)
    return nodes, links, n_blocks


def _build_blocks(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Build one row per block, with its links and the routing indices for amounts exchanged with its ``peers``."""

    def build_block_index(table: pa.Table) -> pa.Table:
        block_nodes, block_links, outgoing, incoming = (
            table.filter(table["part"].to_numpy() == part) for part in range(4)
        )
        outgoing, incoming = (
            part.sort_by([("peer", "ascending"), ("target", "ascending")])
            for part in (outgoing, incoming)
        )
        node_ids = np.sort(block_nodes["node"].to_numpy())
        targets, receivers = np.unique(
            block_links["target"].to_numpy(), return_inverse=True
        )
        peers, offsets = np.unique(outgoing["peer"].to_numpy(), return_index=True)
        indices = {
            "senders": np.searchsorted(node_ids, block_links["node"].to_numpy()),
            "receivers": receivers,
            "peers": peers,
            "bounds": np.append(offsets, len(outgoing)),
            "outgoing": np.searchsorted(targets, outgoing["target"].to_numpy()),
            "incoming": np.searchsorted(node_ids, incoming["target"].to_numpy()),
        }
        index_cols = {
            name: _to_list_array(values.astype(np.int32))
            for name, values in indices.items()
        }
        return pa.table(
            {
                "block": table["block"][:1],
                "shares": _to_list_array(block_links["share"].to_numpy()),
                **index_cols,
            }
        )

    target_blocks = nodes.select(
        col("node").alias("target"), col("block").alias("peer")
    )
    routes = (
        links.select("block", "target")
        .distinct()
        .join(target_blocks, "target")
        .select("block", "peer", "target")
    )
    parts = nodes.drop("shard"), links, routes, routes.toDF("peer", "block", "target")
    tagged_parts = (
        part.withColumn("part", lit(part_id)) for part_id, part in enumerate(parts)
    )
    return (
        reduce(with_blank_rows, tagged_parts)
        .groupBy("block")
        .applyInArrow(build_block_index, _BLOCK_SCHEMA)
    )


def _with_residuals(state: DataFrame, blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Add a residual column for each step of one pass.

    Each step's shuffle output is read twice: by the next step, and to compute its own residual.
    """

    def apply_per_block(
        df: DataFrame, func: Callable, schema: str, block_cols: list[str]
    ) -> DataFrame:
        matrix = blocks.select(*(col(name).alias(name) for name in block_cols))
        cogrouped = matrix.groupBy("block").cogroup(
            df.repartition(n_blocks, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(func, schema)

    amounts = state.select("block", "node", _RESIDUAL_COLUMNS[0])
    residuals = []
    for step in range(1, _STEPS_PER_PASS + 1):
        amounts = apply_per_block(
            amounts,
            _push_residuals if residuals else _push_initial_residuals,
            _AMOUNTS_SCHEMA,
            blocks.columns,
        )
        residual = apply_per_block(
            amounts,
            _compute_block_residual,
            "block int, amounts array<double>",
            ["block", "incoming"],
        )
        residuals.append(residual.withColumn("step", lit(step)))
    schema = state.withColumns(
        {name: col(_RESIDUAL_COLUMNS[0]) for name in _RESIDUAL_COLUMNS[1:]}
    ).schema
    nodes, step_residuals = (
        df.repartition(n_blocks, "block")
        for df in (state, reduce(DataFrame.union, residuals))
    )
    return (
        nodes.groupBy("block")
        .cogroup(step_residuals.groupBy("block"))
        .applyInArrow(_append_residual_columns, schema)
    )


def _push_initial_residuals(block: pa.Table, state: pa.Table) -> pa.Table:
    return _build_outgoing_amounts(
        block, state.sort_by("node")[_RESIDUAL_COLUMNS[0]].to_numpy()
    )


def _push_residuals(block: pa.Table, received: pa.Table) -> pa.Table:
    return _build_outgoing_amounts(
        block,
        _sum_incoming_amounts(
            block, received, _flatten_to_numpy(block, "senders").max(initial=0) + 1
        ),
    )


def _compute_block_residual(block: pa.Table, received: pa.Table) -> pa.Table:
    return pa.table(
        {
            "block": block["block"],
            "amounts": _to_list_array(_sum_incoming_amounts(block, received)),
        }
    )


def _build_outgoing_amounts(block: pa.Table, residual: np.ndarray) -> pa.Table:
    contributions = (
        _flatten_to_numpy(block, "shares")
        * residual[_flatten_to_numpy(block, "senders")]
    )
    totals = np.bincount(_flatten_to_numpy(block, "receivers"), contributions).astype(
        float
    )
    amounts = pa.ListArray.from_arrays(
        _flatten_to_numpy(block, "bounds"), totals[_flatten_to_numpy(block, "outgoing")]
    )
    source_block = pa.repeat(block["block"][0], len(amounts))
    return pa.table(
        {
            "block": _flatten_to_numpy(block, "peers"),
            "peer": source_block,
            "amounts": amounts,
        }
    )


def _sum_incoming_amounts(
    block: pa.Table, received: pa.Table, min_length: int = 0
) -> np.ndarray:
    amounts = _flatten_to_numpy(received.sort_by("peer"), "amounts")
    return np.bincount(
        _flatten_to_numpy(block, "incoming"), amounts, min_length
    ).astype(float)


def _append_residual_columns(state: pa.Table, steps: pa.Table) -> pa.Table:
    state = state.sort_by("node")
    for name, amounts in zip(
        _RESIDUAL_COLUMNS[1:], steps.sort_by("step")["amounts"], strict=True
    ):
        state = state.append_column(
            name, [np.pad(amounts.values.to_numpy(), (0, len(state) - len(amounts)))]
        )
    return state


def _to_list_array(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _flatten_to_numpy(table: pa.Table, column: str) -> np.ndarray:
    return (
        table[column].combine_chunks().flatten().to_numpy()
        if len(table)
        else np.zeros(0)
    )


def _extrapolate(state: DataFrame) -> tuple[DataFrame, float]:
    """Combine a pass's steps into the minimum-residual estimate; return it with a bound on its maximum residual."""
    accounts = state.where("shard = 0")
    last_l1_norm, products = accounts.agg(
        F.sum(F.abs(_RESIDUAL_COLUMNS[-1])), cross_products(_RESIDUAL_COLUMNS)
    ).first()
    last_estimate = _average_estimates(state, np.eye(len(_RESIDUAL_COLUMNS))[-1])
    if not last_l1_norm:
        return last_estimate, 0.0

    gram = to_symmetric_matrix(products)
    norms = np.sqrt(gram.diagonal())
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + 1e-12 * np.eye(len(gram)), 1 / norms
        )
        / norms
    )
    extrapolated = _average_estimates(state, weights / weights.sum())
    abs_residual = F.abs(_RESIDUAL_COLUMNS[0])
    l1_norm, max_residual = (
        extrapolated.where("shard = 0")
        .agg(F.sum(abs_residual), F.max(abs_residual))
        .first()
    )
    # Plain iteration always reduces the residual's L1 norm, so falling back to it when better ensures convergence.
    return (
        (extrapolated, max_residual)
        if l1_norm <= last_l1_norm
        else (last_estimate, last_l1_norm)
    )


def _average_estimates(state: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return the weighted mean of the per-step estimates. Estimate ``j`` includes all residuals before step ``j``."""
    score = col("score") + weighted_sum(_RESIDUAL_COLUMNS, 1 - np.cumsum(weights))
    residual = weighted_sum(_RESIDUAL_COLUMNS, weights)
    return state.select(
        "block",
        "node",
        "shard",
        score.alias("score"),
        residual.alias(_RESIDUAL_COLUMNS[0]),
    )
