"""Edges of the message graph. An undirected edge is stored once, as its ``low`` and ``high`` endpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, inline, least, struct


def to_undirected_edges(
    df: DataFrame, src_col: str, dst_col: str, *extra_cols: Column | str
) -> DataFrame:
    """Order endpoints as ``low`` and ``high``, dropping self-loops and null endpoints. Duplicates are kept."""
    valid_edges = df.where(col(src_col) != col(dst_col))
    return valid_edges.select(
        least(src_col, dst_col).alias("low"),
        greatest(src_col, dst_col).alias("high"),
        *extra_cols,
    )


def build_contact_edges(messages: DataFrame) -> DataFrame:
    """Build one edge per user pair with a message between them, marked ``mutual`` if each messaged the other."""
    by_pair = to_undirected_edges(
        messages, "user_id", "receiver_id", "user_id"
    ).groupBy("low", "high")
    return by_pair.agg((F.min("user_id") < F.max("user_id")).alias("mutual"))


def to_bidirectional_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each undirected edge into two (``node``, ``neighbour``) rows, one per direction."""
    endpoint_pairs = [("low", "high"), ("high", "low")]
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in endpoint_pairs
    ]
    return edges.select(inline(array(*directions)), *extra_cols)


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = df.join(
        labels.select(col("node").alias(column), col("label").alias("new")),
        column,
        "left",
    )
    return labelled.withColumn(column, coalesce("new", column)).select(df.columns)
