"""Experiment analysis jobs. Each returns its persisted result; histograms are written alongside it for plotting.

Results are keyed by all run parameters and assignments by salt, so a rerun overwrites only its own output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.experiments import design, portfolio, resampling
from feedgauge.experiments.inference import (
    TEST_COLUMNS,
    compare_sensitivity,
    welch_ttest,
)
from feedgauge.experiments.pairs import (
    PAIR,
    SIDES,
    Pair,
    get_distinct_groups,
    expand_by_pair,
    value_for_side,
    build_pair_sides,
)
from feedgauge.experiments.units import (
    SMOOTHING,
    experiment_units,
    compute_lifetime_ctr,
    linearize,
    smoothed_ctr,
)
from feedgauge.graph.components import contact_clusters
from feedgauge.operators.histograms import histogram, metric_histograms
from feedgauge.relational.frames import with_blank_rows
from feedgauge.scratch import materialize
from feedgauge.sources import schemas, tables
from feedgauge.sources.logs import Readable, read_with_schema, read_feed, read_messages

_REPLICATE_BINS = 30


def assign_users(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    salt: str = design.SALT,
    n_groups: int = design.N_GROUPS,
) -> DataFrame:
    """Assign all app users to groups by salted hash and persist the assignments."""
    users = design.get_active_users(
        read_feed(spark, feed), read_messages(spark, messages)
    )
    assignments = design.assign_groups(users, "user_id", salt, n_groups)
    return tables.publish_results(
        assignments, target, "split", tables.make_run_label(salt, n_groups)
    )


def assign_contact_clusters(
    spark: SparkSession,
    messages: Readable,
    target: str,
    salt: str = design.SALT,
    n_groups: int = design.N_GROUPS,
) -> DataFrame:
    """Assign senders to groups by mutual-contact cluster to prevent treatment spillover between groups."""
    clusters = contact_clusters(read_messages(spark, messages))
    assignments = design.assign_groups(clusters, "cluster_id", salt, n_groups)
    return tables.publish_results(
        assignments, target, "split", tables.make_run_label(salt, n_groups)
    )


def sample_users(
    spark: SparkSession,
    feed: Readable,
    start: date,
    end: date,
    sample_size: int = resampling.SAMPLE_SIZE,
    seed: int = resampling.SEED,
) -> DataFrame:
    """Draw a reproducible random sample of users from each experiment group."""
    units = experiment_units(read_feed(spark, feed), start, end)
    return resampling.sample_per_group(units, sample_size, seed).drop("replicate")


def aa_test(
    spark: SparkSession,
    feed: Readable,
    target: str,
    start: date,
    end: date,
    groups: Pair,
    sample_size: int = resampling.SAMPLE_SIZE,
    replicates: int = resampling.AA_REPLICATES,
    seed: int = resampling.SEED,
) -> DataFrame:
    """Run an A/A test: about 5% of subsamples from two untreated groups should differ significantly in CTR."""
    publish = _make_publisher(
        target, start, end, [groups], size=sample_size, replicates=replicates, seed=seed
    )
    units = experiment_units(read_feed(spark, feed), start, end, groups)
    p_values = resampling.aa_pvalues(
        units, "ctr", groups, replicates, sample_size, seed
    )
    replicates_df = publish(p_values, "replicates")
    publish(histogram(replicates_df, "p_value", _REPLICATE_BINS), "histogram")
    return publish(resampling.compute_false_positive_rate(replicates_df), "result")


def smoothed_ctr_test(
    spark: SparkSession,
    feed: Readable,
    target: str,
    start: date,
    end: date,
    groups: Pair,
    alpha: float = SMOOTHING,
) -> DataFrame:
    """Compare control and treatment with Welch's t-test on CTR smoothed towards each group's pooled rate."""
    publish = _make_publisher(target, start, end, [groups], alpha=float(alpha))
    units = experiment_units(read_feed(spark, feed), start, end, groups)
    smoothed = materialize(smoothed_ctr(units, alpha), "smoothed")
    histograms = metric_histograms(smoothed, ["ctr", "smoothed_ctr"], by=["exp_group"])
    publish(histograms, "histogram")

    ctr_exprs = [
        F.max(value_for_side(side, "group_ctr")).alias(f"pooled_ctr_{side}")
        for side in SIDES
    ]
    pooled_ctr = (
        expand_by_pair(smoothed, [groups], keep_empty=True)
        .groupBy(*PAIR)
        .agg(*ctr_exprs)
    )
    result = pooled_ctr.join(
        welch_ttest(smoothed, "smoothed_ctr", [groups]), list(PAIR)
    )
    return publish(result, "result")


def bootstrap_ctr(
    spark: SparkSession,
    feed: Readable,
    target: str,
    start: date,
    end: date,
    groups: Pair,
    replicates: int = resampling.BOOTSTRAP_REPLICATES,
    seed: int = resampling.SEED,
) -> DataFrame:
    """Bootstrap the pooled CTR of control and treatment to compare their distributions."""
    publish = _make_publisher(
        target, start, end, [groups], replicates=replicates, seed=seed
    )
    units = experiment_units(read_feed(spark, feed), start, end, groups)
    bootstrap_df = resampling.poisson_bootstrap(units, replicates=replicates, seed=seed)
    replicates_df = publish(
        bootstrap_df.withColumnRenamed("ratio", "ctr"), "replicates"
    )
    publish(
        histogram(replicates_df, "ctr", _REPLICATE_BINS, ["exp_group"]), "histogram"
    )
    return replicates_df


def linearized_likes_test(
    spark: SparkSession,
    feed: Readable,
    target: str,
    start: date,
    end: date,
    pairs: Sequence[Pair],
) -> DataFrame:
    """Test each pair on linearized likes and report whether that metric is more sensitive than raw CTR."""
    publish = _make_publisher(target, start, end, pairs)
    events = read_feed(spark, feed)
    control_ctr = materialize(
        compute_lifetime_ctr(events, [control for control, _ in pairs]), "controls"
    )
    units = expand_by_pair(
        experiment_units(events, start, end, get_distinct_groups(pairs)), pairs
    )
    linearized = materialize(linearize(units, control_ctr), "linearized")
    histograms = histogram(linearized, "linearized_likes", by=[*PAIR, "exp_group"])
    publish(histograms, "histogram")

    padded_units = with_blank_rows(linearized, build_pair_sides(spark, pairs))
    result = (
        compare_sensitivity(padded_units, "ctr", "linearized_likes")
        .join(control_ctr.toDF("group_a", "control_ctr"), "group_a", "left")
        .select(*PAIR, "control_ctr", *TEST_COLUMNS, "p_value_ctr", "improved")
    )
    return publish(result, "result")


def experiment_scorecard(
    spark: SparkSession, feed: Readable, plans: Readable, target: str
) -> DataFrame:
    """Evaluate all planned experiments, overwrite their scorecard partitions and return the full table."""
    scorecard = portfolio.scorecard(
        read_feed(spark, feed), read_with_schema(spark, plans, schemas.EXPERIMENT_PLANS)
    )
    tables.overwrite_partitions(scorecard, target, ["experiment_id"], summary=True)
    return tables.read_table(spark, target, scorecard.schema)


def _make_publisher(
    target: str, start: date, end: date, pairs: Sequence[Pair], **params: float
) -> Callable[[DataFrame, str], DataFrame]:
    pairs_label = "_".join(f"{control}vs{treatment}" for control, treatment in pairs)
    param_labels = (f"{name}{value}" for name, value in params.items())
    return tables.make_publisher(
        target, "test", tables.make_run_label(start, end, pairs_label, *param_labels)
    )
