"""Helpers for comparing pairs of experiment groups. Side *a* is the control and side *b* the treatment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, when

from feedgauge.relational.frames import literal_table, with_blank_rows

Pair = tuple[int, int]

PAIR = ("group_a", "group_b")
SIDES = ("a", "b")


def get_distinct_groups(pairs: Sequence[Pair]) -> list[int]:
    """Return the distinct group ids in ``pairs``, sorted."""
    return sorted({group for pair in pairs for group in pair})


def build_pair_sides(spark: SparkSession, pairs: Sequence[Pair]) -> DataFrame:
    """Build a lookup table with two rows per distinct pair, mapping each ``side`` to its ``exp_group``."""
    rows = [
        (*pair, side, group)
        for pair in dict.fromkeys(pairs)
        for side, group in zip(SIDES, pair)
    ]
    return literal_table(
        spark, rows, "group_a int, group_b int, side string, exp_group int"
    )


def expand_by_pair(
    df: DataFrame, pairs: Sequence[Pair], keep_empty: bool = False
) -> DataFrame:
    """Repeat each row for every pair that contains its group, adding ``group_a``, ``group_b`` and ``side``.

    With ``keep_empty``, each side also gets a null placeholder row so that empty pairs survive aggregation.
    """
    pair_sides = build_pair_sides(df.sparkSession, pairs)
    paired_df = df.join(broadcast(pair_sides), "exp_group")
    return with_blank_rows(paired_df, pair_sides) if keep_empty else paired_df


def value_for_side(side: str, column: str) -> Column:
    """Return ``column`` for rows on the given side, and null otherwise."""
    return when(col("side") == side, col(column))
