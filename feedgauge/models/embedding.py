"""Spectral user embeddings, in which users who like the same posts have high cosine similarity.

The embeddings are the leading singular vectors of the like matrix, normalized by regularized degrees (Qin and Rohe,
2013) so that neither a bot nor a tiny community dominates a dimension. They are computed by subspace iteration over
blocks of users, without reshuffling the likes. Each iteration shuffles only post vectors, one copy per block that
likes the post, and no id is hashed into a smaller range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, pmod, sqrt, try_divide, xxhash64, zeroifnull

from feedgauge.functions.algebra import weighted_sum
from feedgauge.functions.hashing import uniform
from feedgauge.functions.measures import sums
from feedgauge.scratch import cached, materialize, release
from feedgauge.session import add_package_to_workers, task_slots

# Eigenvalues below this fraction of the largest one are treated as rounding noise.
_EPSILON = 1e-12
_LIKES_PER_BLOCK = 2_000_000


def compute_user_embeddings(
    likes: DataFrame, vector_cols: Sequence[str], seed: int, tolerance: float
) -> DataFrame:
    """Return a materialized table with one unit vector in ``vector_cols`` per ``user_id``, given deduplicated likes.

    Iteration stops once the relative increase in the sum of singular values is at most ``tolerance``.
    """
    spark = likes.sparkSession
    if not (n_likes := likes.count()):
        return materialize(
            likes.select("user_id", *(lit(0.0).alias(col) for col in vector_cols)),
            "directions",
        )
    add_package_to_workers(spark)
    n_blocks = max(task_slots(spark), n_likes // _LIKES_PER_BLOCK)
    blocked_edges = _build_normalized_edges(likes).withColumn(
        "block", pmod(xxhash64("user_id"), lit(n_blocks))
    )
    random_init = (
        F.sum(F.col("strength") * (uniform(lit(seed), lit(col), "user_id") - 0.5))
        for col in vector_cols
    )
    vector_ddl = ", ".join(f"`{col}` double" for col in vector_cols)
    with cached(
        blocked_edges.repartition(n_blocks, "block").sortWithinPartitions("block")
    ) as edges:
        routing_table = materialize(
            edges.select("block", "post_id").distinct(), "routes"
        )

        def apply_per_block(
            posts: DataFrame, func: Callable, key_ddl: str
        ) -> DataFrame:
            replicas = (
                routing_table.join(posts, "post_id")
                .select("block", "post_id", *vector_cols)
                .repartition(n_blocks, "block")
            )
            return (
                edges.groupBy("block")
                .cogroup(replicas.groupBy("block"))
                .applyInArrow(func, f"{key_ddl}, {vector_ddl}")
            )

        posts = checkpoint = materialize(
            edges.groupBy("post_id").agg(*random_init).toDF("post_id", *vector_cols),
            "posts",
        )
        objectives = [0.0]
        while True:
            partials = apply_per_block(
                posts, _power_iteration_step, "post_id long, product_row long"
            )
            totals = materialize(
                partials.groupBy("post_id", "product_row").agg(*sums(*vector_cols)),
                "posts",
            )
            gram_rows = (
                totals.where("product_row IS NOT NULL")
                .select("product_row", *vector_cols)
                .collect()
            )
            eigvals, eigvecs = np.linalg.eigh(np.array(sorted(gram_rows))[:, 1:])
            nonzero = eigvals > _EPSILON * eigvals.max()
            whitening = (eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])) @ eigvecs[
                :, nonzero
            ].T
            whitened_cols = [
                weighted_sum(vector_cols, row).alias(col)
                for col, row in zip(vector_cols, whitening)
            ]
            objectives.append(np.sqrt(eigvals[nonzero]).sum())
            # The first iteration starts from a non-orthonormal basis, so its objective is not comparable.
            if (
                len(objectives) > 3
                and objectives[-1] - objectives[-2] <= tolerance * objectives[-1]
            ):
                break
            release(checkpoint)
            checkpoint, posts = totals, totals.where("product_row IS NULL").select(
                "post_id", *whitened_cols
            )
        users = apply_per_block(posts, _project_to_users, "user_id long").select(
            "user_id", *whitened_cols
        )
        with_norm = users.withColumn(
            "length", sqrt(sum(F.col(col) ** 2 for col in vector_cols))
        )
        normalized_cols = (
            zeroifnull(try_divide(col, "length")).alias(col) for col in vector_cols
        )
        embeddings = materialize(
            with_norm.select("user_id", *normalized_cols), "directions"
        )
    release(routing_table, checkpoint, totals)
    return embeddings


def _build_normalized_edges(likes: DataFrame) -> DataFrame:
    edges = likes.select("user_id", "post_id", lit(1.0).alias("strength"))
    for key in ("user_id", "post_id"):
        degrees = likes.groupBy(key).count()
        normalized_weight = F.col("strength") / sqrt(
            F.col("count") + degrees.agg(avg("count")).scalar()
        )
        edges = edges.join(degrees, key).select(
            "user_id", "post_id", normalized_weight.alias("strength")
        )
    return edges


class _UserBlock:
    """Sparse like matrix for a block of users. ``sums`` holds weighted sums of post vectors, by dimension and user."""

    def __init__(self, edges: pa.Table, posts: pa.Table):
        users, liked_posts = (
            edges[key].combine_chunks().dictionary_encode()
            for key in ("user_id", "post_id")
        )
        self.user_ids = users.dictionary.cast(pa.int64())
        self.post_ids = liked_posts.dictionary.cast(pa.int64())
        self._users = users.indices.to_numpy()
        self._posts = liked_posts.indices.to_numpy()
        self._strengths = edges["strength"].to_numpy()
        vectors = posts.take(
            pc.index_in(liked_posts.dictionary, posts["post_id"])
        ).drop_columns(["block", "post_id"])
        self.axes = vectors.column_names
        self.sums = self._passed_on(
            [col.to_numpy() for col in vectors.columns], self._posts, self._users
        )

    def post_sums(self) -> np.ndarray:
        return self._passed_on(self.sums, self._users, self._posts)

    def _passed_on(
        self,
        vectors: Sequence[np.ndarray],
        src_indices: np.ndarray,
        dst_indices: np.ndarray,
    ) -> np.ndarray:
        return np.array(
            [
                np.bincount(dst_indices, self._strengths * vector[src_indices])
                for vector in vectors
            ]
        )


def _project_to_users(edges: pa.Table, posts: pa.Table) -> pa.Table:
    block = _UserBlock(edges, posts)
    return pa.table([block.user_ids, *block.sums], ["user_id", *block.axes])


def _power_iteration_step(edges: pa.Table, posts: pa.Table) -> pa.Table:
    """Compute a block's partial sums of the next post vectors and of each ``product_row`` of the user Gram matrix."""
    block = _UserBlock(edges, posts)
    gram = np.einsum("iu,ju->ij", block.sums, block.sums)
    partials = [
        pa.table([block.post_ids, *block.post_sums()], ["post_id", *block.axes]),
        pa.table([np.arange(len(gram)), *gram], ["product_row", *block.axes]),
    ]
    return pa.concat_tables(partials, promote_options="default").select(
        ["post_id", "product_row", *block.axes]
    )
