"""Sampling, A/A tests and the Poisson bootstrap.

Random draws depend only on the seed and the data's keys, never on row order or partitioning. Results are
therefore deterministic across reruns and task retries after executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from feedgauge.experiments.inference import compute_side_moments, with_ttest
from feedgauge.experiments.pairs import (
    PAIR,
    SIDES,
    Pair,
    expand_by_pair,
    value_for_side,
)
from feedgauge.experiments.units import filter_assigned_units, compute_group_ratio
from feedgauge.relational.ranking import running_totals, top_per_group
from feedgauge.scratch import materialize
from feedgauge.session import task_slots

SEED = 42
SAMPLE_SIZE = 500
AA_REPLICATES = 10_000
BOOTSTRAP_REPLICATES = 2_000

_NUMBERING_SHARDS = 1024
_BROADCAST_UNITS = 1_000_000


def sample_per_group(
    units: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED, replicates: int = 1
) -> DataFrame:
    """Sample up to ``n`` units per group and ``replicate``, uniformly and without replacement.

    Every unit is ranked once per replicate. See ``aa_pvalues`` for a cheaper approach to thousands of replicates.
    """
    replicated = filter_assigned_units(units).withColumn(
        "replicate", explode(sequence(lit(0), lit(replicates - 1)))
    )
    random_order = [xxhash64(lit(seed), "replicate", "exp_group", "user_id"), "user_id"]
    return top_per_group(
        replicated, ["replicate", "exp_group"], random_order, n, "position"
    ).drop("position")


def aa_pvalues(
    units: DataFrame,
    metric: str,
    pair: Pair,
    replicates: int = AA_REPLICATES,
    n: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Run Student's t-test on repeated subsamples from the two groups of an A/A test.

    A valid split gives uniformly distributed p-values. Each subsample has ``n`` units, or half the group if it
    has fewer than ``n``. Row positions are sampled and then joined to the metric values, so sampling costs
    ``replicates * n`` regardless of group size. ``units_a`` and ``units_b`` hold the group sizes.
    """
    spark = units.sparkSession
    valid_units = expand_by_pair(units.where(col(metric).isNotNull()), [pair])
    metric_values = materialize(valid_units.select("side", "user_id", metric), "values")
    sizes = (
        metric_values.agg(
            *(count(value_for_side(side, metric)).alias(side) for side in SIDES)
        )
        .first()
        .asDict()
    )

    shard = pmod(xxhash64("user_id"), lit(_NUMBERING_SHARDS))
    indexed_values = running_totals(metric_values, ["side"], shard, "user_id", lit(1))
    side_offset = when(col("side") == "a", 0).otherwise(sizes["a"])
    lookup = indexed_values.select(
        (side_offset + col("weight_before")).alias("position"), "side", metric
    )
    join_strategy = "broadcast" if sum(sizes.values()) <= _BROADCAST_UNITS else "merge"

    replicate_ids = spark.range(
        replicates, numPartitions=min(replicates, task_slots(spark))
    )
    replicate_ids = replicate_ids.select(col("id").cast("int").alias("replicate"))
    samples = _sample_positions(replicate_ids, sizes, n, seed).join(
        lookup.hint(join_strategy), "position"
    )
    moments = replicate_ids.join(
        compute_side_moments(samples, metric, ["replicate"]), "replicate", "left"
    )
    test_results = with_ttest(moments.fillna(0, ["n_a", "n_b"]), equal_variance=True)
    return test_results.withColumns(
        {f"units_{side}": lit(size).cast("long") for side, size in sizes.items()}
    )


def compute_false_positive_rate(
    test_results: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Summarize the output of ``aa_pvalues`` in one row with the percentage of significant replicates."""
    false_positive_pct = try_divide(100 * count_if(col("p_value") <= alpha), count("*"))
    return test_results.agg(
        *(F.max(f"units_{side}").alias(f"units_{side}") for side in SIDES),
        *(F.max(f"n_{side}").alias(f"sample_{side}") for side in SIDES),
        count("*").alias("replicates"),
        false_positive_pct.alias("false_positive_pct"),
    )


def poisson_bootstrap(
    units: DataFrame,
    numerator: str = "likes",
    denominator: str = "views",
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Generate bootstrap replicates of each group's pooled ``ratio`` of two counts (Hanley and MacGibbon, 2006).

    Each unit gets a Poisson(1) weight per replicate. For ``k`` units in a group with identical counts, only the
    sum of their weights matters, and that sum is Poisson(k). One draw per distinct pair of counts therefore
    gives exactly the same distribution, at a cost that is nearly independent of the number of users.
    """
    histogram = (
        filter_assigned_units(units)
        .groupBy("exp_group", numerator, denominator)
        .count()
        .withColumn("stream", xxhash64(lit(seed), "exp_group", numerator, denominator))
        .fillna(0, [numerator, denominator])
        .repartition(task_slots(units.sparkSession), "stream")
    )

    def compute_weighted_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, numerators, denominators, unit_counts, seeds = (
                column.to_numpy() for column in batch.columns
            )
            for group in np.unique(groups):
                totals = np.zeros((2, replicates), np.int64)
                for i in np.flatnonzero(groups == group):
                    rng = np.random.default_rng(seeds[i].view(np.uint64))
                    totals += np.outer(
                        (numerators[i], denominators[i]),
                        rng.poisson(unit_counts[i], replicates),
                    )
                columns = [
                    np.full(replicates, group),
                    np.arange(replicates, dtype=np.int32),
                    *totals,
                ]
                yield pa.record_batch(
                    columns, ["exp_group", "replicate", "above", "below"]
                )

    weighted_columns = [f"weighted_{numerator}", f"weighted_{denominator}"]
    return (
        histogram.mapInArrow(
            compute_weighted_sums,
            "exp_group int, replicate int, above long, below long",
        )
        .groupBy("exp_group", "replicate")
        .agg(
            F.sum("above").alias(weighted_columns[0]),
            F.sum("below").alias(weighted_columns[1]),
        )
        .withColumn("ratio", try_divide(*weighted_columns))
    )


def bootstrap_lift(
    units: DataFrame,
    pairs: Sequence[Pair],
    confidence: float = 0.95,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute the pooled CTR lift (treatment minus control) with a percentile bootstrap confidence interval.

    ``share_positive`` is the fraction of replicates with a positive lift.
    """
    units = materialize(units.select("exp_group", "likes", "views"), "units")
    observed = (
        expand_by_pair(compute_group_ratio(units), pairs, keep_empty=True)
        .groupBy(*PAIR)
        .agg(_lift("ctr_diff"))
    )
    tail_probability = (1 - confidence) / 2
    intervals = (
        expand_by_pair(
            poisson_bootstrap(units, replicates=replicates, seed=seed), pairs
        )
        .groupBy(*PAIR, "replicate")
        .agg(_lift("lift"))
        .groupBy(*PAIR)
        .agg(
            percentile("lift", tail_probability).alias("ci_low"),
            percentile("lift", 1 - tail_probability).alias("ci_high"),
            avg((col("lift") > 0).cast("int")).alias("share_positive"),
        )
    )
    return observed.join(intervals, list(PAIR), "left")


def _lift(name: str) -> Column:
    return (
        F.max(value_for_side("b", "ratio")) - F.max(value_for_side("a", "ratio"))
    ).alias(name)


def _sample_positions(
    replicate_ids: DataFrame, sizes: Mapping[str, int], n: int, seed: int
) -> DataFrame:
    """Sample row positions for each replicate. Side b's positions are offset by the size of side a."""
    side_ranges = [(0, sizes["a"]), (sizes["a"], sizes["b"])]

    def draw_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Process in chunks to limit memory to about a million positions at a time.
            for chunk in np.array_split(
                batch["replicate"].to_numpy(), 1 + batch.num_rows * n // 500_000
            ):
                positions = []
                for replicate in chunk:
                    rng = np.random.default_rng([seed % 2**64, replicate])
                    samples = [
                        offset
                        + rng.choice(size, n if size >= n else size // 2, replace=False)
                        for offset, size in side_ranges
                    ]
                    positions.append(np.concatenate(samples))
                columns = [chunk, pa.array(positions, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["replicate", "positions"])

    sampled_positions = replicate_ids.mapInArrow(
        draw_positions, "replicate int, positions array<long>"
    )
    return sampled_positions.select("replicate", explode("positions").alias("position"))
