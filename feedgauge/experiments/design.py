"""Experiment design: group assignment, split independence checks and sample size estimation."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from feedgauge.experiments.inference import sample_variance
from feedgauge.functions.hashing import hash_group
from feedgauge.functions.measures import unpivot_metrics
from feedgauge.relational.frames import literal_table, with_blank_rows
from feedgauge.session import shuffle_partitions

# Default salt and number of groups for group assignment.
SALT = "exp_mess_1"
N_GROUPS = 5

_PLANS_PER_BLOCK = 64
_SPLIT_PAIR = ("experiment_a", "experiment_b")


def get_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the distinct users with activity in the feed or the messenger."""
    return feed.select("user_id").unionByName(messages.select("user_id")).distinct()


def assign_groups(
    df: DataFrame,
    id_column: str = "user_id",
    salt: str = SALT,
    n_groups: int = N_GROUPS,
) -> DataFrame:
    """Add a deterministic ``assigned_group`` from a salted hash of the id. Change the salt for a new split."""
    return df.withColumn("assigned_group", hash_group(id_column, salt, n_groups))


def check_split_independence(users: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square statistic and Cramer's V between the splits of every pair of plans.

    Experiments can share users only if their splits are independent. To scale to any number of plans, they are
    compared in blocks: each user is hashed once per plan in a block pair, and only contingency table counts are
    aggregated.
    """
    cell_counts = _count_contingency_cells(users, plans)
    with_marginals = cell_counts.withColumns(
        {
            "users": F.sum("count").over(Window.partitionBy(*_SPLIT_PAIR)),
            "row_users": F.sum("count").over(Window.partitionBy(*_SPLIT_PAIR, "row")),
            "column_users": F.sum("count").over(
                Window.partitionBy(*_SPLIT_PAIR, "column")
            ),
        }
    )
    expected = col("row_users").cast("double") * col("column_users") / col("users")
    # This form sums to the standard chi-square statistic, and empty cells contribute zero, so they can be omitted.
    chi_square_term = col("count") * (col("count") - expected) / expected
    pair_stats = with_marginals.groupBy(*_SPLIT_PAIR, "users").agg(
        greatest(F.sum(chi_square_term), lit(0.0)).alias("chi_square"),
        (count_distinct("row") - 1).alias("free_rows"),
        (count_distinct("column") - 1).alias("free_columns"),
    )
    cramers_v_squared = try_divide(
        "chi_square", col("users") * least("free_rows", "free_columns")
    )
    return pair_stats.select(
        *_SPLIT_PAIR,
        "users",
        "chi_square",
        (col("free_rows") * col("free_columns")).alias("dof"),
        sqrt(cramers_v_squared).alias("cramers_v"),
    )


def estimate_sample_sizes(
    users: DataFrame,
    metrics: Sequence[str],
    lift_percents: Sequence[int],
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Estimate ``users_needed`` per group to detect each relative lift in each metric with a two-sided test."""
    # Round the quantiles to six decimal places to match published z-tables.
    z = sum(round(NormalDist().inv_cdf(level), 6) for level in (1 - alpha / 2, power))
    all_metrics = literal_table(users.sparkSession, zip(metrics), "metric string")
    effect = col("metric_mean") * col("lift_pct") / 100
    sample_size = try_divide(2 * z**2 * col("metric_variance"), effect**2)
    return (
        with_blank_rows(users.select(unpivot_metrics(metrics)), all_metrics)
        .groupBy("metric")
        .agg(
            count("value").alias("users"),
            avg("value").alias("metric_mean"),
            sample_variance(col("value")).alias("metric_variance"),
        )
        .withColumn("lift_pct", explode(lit(list(lift_percents))))
        .select(
            "metric",
            "lift_pct",
            "users",
            "metric_mean",
            "metric_variance",
            sample_size.alias("users_needed"),
        )
    )


def _build_plan_block_pairs(plans: DataFrame) -> DataFrame:
    """Hash plans with at least two groups into blocks, then pair each block with itself and every later block."""
    multi_group_plans = plans.where("n_groups >= 2")
    n_blocks = multi_group_plans.count() // _PLANS_PER_BLOCK + 1
    blocks = multi_group_plans.groupBy(
        pmod(F.hash("experiment_id"), lit(n_blocks)).alias("block")
    ).agg(collect_list(struct("experiment_id", "salt", "n_groups")).alias("splits"))
    block_pairs = blocks.withColumn(
        "other_block", explode(sequence("block", lit(n_blocks - 1)))
    )
    return block_pairs.join(blocks.toDF("other_block", "other_splits"), "other_block")


def _count_contingency_cells(users: DataFrame, plans: DataFrame) -> DataFrame:
    def assign_group(split: Column) -> Column:
        group = hash_group("user_id", split["salt"], split["n_groups"])
        return struct(split["experiment_id"].alias("plan"), group.alias("group"))

    n_shards = shuffle_partitions(users.sparkSession)
    sharded = users.withColumn(
        "shard", pmod(xxhash64("user_id"), lit(n_shards))
    ).repartition(n_shards, "user_id")
    blocks = _build_plan_block_pairs(plans).withColumn(
        "shard", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    is_same_block = col("block") == col("other_block")
    other_groups = when(is_same_block, col("groups")).otherwise(
        transform("other_splits", assign_group)
    )
    assignment_a = least("one", "other")
    assignment_b = greatest("one", "other")
    return (
        sharded.join(blocks, "shard")
        .withColumn("groups", transform("splits", assign_group))
        .select(
            is_same_block.alias("same_block"), "groups", other_groups.alias("others")
        )
        .select("same_block", "others", explode_outer("groups").alias("one"))
        .select("same_block", "one", explode_outer("others").alias("other"))
        .where(~col("same_block") | (col("one.plan") < col("other.plan")))
        .select(
            assignment_a["plan"],
            assignment_b["plan"],
            assignment_a["group"],
            assignment_b["group"],
        )
        .toDF(*_SPLIT_PAIR, "row", "column")
        .groupBy(*_SPLIT_PAIR, "row", "column")
        .count()
    )
