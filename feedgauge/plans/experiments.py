"""Plans for the two recommendation experiments, pre-experiment checks and the experiment portfolio."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.experiments import (
    design,
    inference,
    portfolio,
    priors,
    readouts,
    resampling,
    units,
)
from feedgauge.experiments.pairs import PAIR, Pair, get_distinct_groups, expand_by_pair
from feedgauge.jobs import experiments as jobs
from feedgauge.operators import histograms
from feedgauge.operators.sketches import metric_quantiles
from feedgauge.plans import inputs
from feedgauge.plans.settings import (
    AA_GROUPS,
    AA_WEEK,
    SIMILAR_POSTS_TEST,
    STORED_GROUPS,
    TEST_WEEK,
    TESTS,
    Period,
)
from feedgauge.scratch import materialize, new_scratch_path


def assign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five groups and write the assignments."""
    return jobs.assign_users(
        spark, *inputs.log_paths(data_dir), new_scratch_path(spark, "assignment")
    )


def split_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that active users' group assignments are independent for each pair of planned experiments."""
    users_df = design.get_active_users(*inputs.logs(spark, data_dir))
    return design.check_split_independence(
        users_df, inputs.experiment_plans(spark, data_dir)
    )


def experiment_sample_size(
    spark: SparkSession, data_dir: str, period: Period = AA_WEEK
) -> DataFrame:
    """Estimate the sample size per group needed to detect lifts of 1% to 10%, using the A/A period as a baseline."""
    user_metrics_df = units.compute_user_metrics(inputs.feed(spark, data_dir), *period)
    return design.estimate_sample_sizes(
        user_metrics_df, units.UNIT_METRICS, [1, 2, 5, 10]
    )


def student_ttest_pairs(
    spark: SparkSession, data_dir: str, period: Period = AA_WEEK
) -> DataFrame:
    """Run Student's t-test on user CTR for each pair of groups in the A/A period."""
    aa_units_df = _load_experiment_units(spark, data_dir, period, STORED_GROUPS)
    return inference.student_ttest(
        aa_units_df, "ctr", list(combinations(STORED_GROUPS, 2))
    )


def sample_per_group(
    spark: SparkSession, data_dir: str, period: Period = AA_WEEK
) -> DataFrame:
    """Draw a reproducible sample of 500 users from each group in the A/A period."""
    return jobs.sample_users(spark, inputs.path(data_dir, "feed_actions"), *period)


def aa_pvalues(
    spark: SparkSession,
    data_dir: str,
    period: Period = AA_WEEK,
    groups: Pair = AA_GROUPS,
) -> DataFrame:
    """Run a t-test on each of 10,000 pairs of subsamples from two untreated groups."""
    aa_units_df = _load_experiment_units(spark, data_dir, period, groups)
    return resampling.aa_pvalues(aa_units_df, "ctr", groups).drop("units_a", "units_b")


def aa_test_job(
    spark: SparkSession,
    data_dir: str,
    period: Period = AA_WEEK,
    groups: Pair = AA_GROUPS,
) -> DataFrame:
    """Run the A/A test, write the results and return the false positive rate."""
    feed_path = inputs.path(data_dir, "feed_actions")
    output_path = new_scratch_path(spark, "aa-test")
    return jobs.aa_test(spark, feed_path, output_path, *period, groups)


def experiment_units(
    spark: SparkSession, data_dir: str, period: Period = TEST_WEEK
) -> DataFrame:
    """Compute likes, views and CTR per group and user in the test period."""
    return _load_experiment_units(spark, data_dir, period)


def group_sizes(
    spark: SparkSession, data_dir: str, period: Period = TEST_WEEK
) -> DataFrame:
    """Count the units with a non-null value for each metric, by group."""
    return units.compute_group_sizes(_load_experiment_units(spark, data_dir, period))


def group_summary(
    spark: SparkSession, data_dir: str, period: Period = TEST_WEEK
) -> DataFrame:
    """Compute the size, pooled CTR and mean CTR of each group."""
    return units.summarize_groups(_load_experiment_units(spark, data_dir, period))


def approx_user_quantiles(
    spark: SparkSession, data_dir: str, period: Period = TEST_WEEK
) -> DataFrame:
    """Compute approximate percentiles of each metric by group."""
    assigned_units_df = units.filter_assigned_units(
        _load_experiment_units(spark, data_dir, period)
    )
    return metric_quantiles(
        assigned_units_df, units.UNIT_METRICS, [5, 25, 50, 75, 95, 99], by=["exp_group"]
    )


def smoothed_ctr_users(
    spark: SparkSession, data_dir: str, period: Period = TEST_WEEK
) -> DataFrame:
    """Smooth each user's CTR towards their group's pooled CTR."""
    return units.smoothed_ctr(_load_experiment_units(spark, data_dir, period)).drop(
        "ctr"
    )


def smoothing_prior_fit(
    spark: SparkSession, data_dir: str, period: Period = TEST_WEEK
) -> DataFrame:
    """Fit the CTR smoothing weight for each group."""
    return priors.fit_smoothing_weight(_load_experiment_units(spark, data_dir, period))


def smoothed_ctr_test_job(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    groups: Pair = SIMILAR_POSTS_TEST,
) -> DataFrame:
    """Run the t-test on smoothed CTR and write the results."""
    feed_path = inputs.path(data_dir, "feed_actions")
    output_path = new_scratch_path(spark, "smoothed-ctr")
    return jobs.smoothed_ctr_test(spark, feed_path, output_path, *period, groups).drop(
        *PAIR
    )


def linearized_likes_users(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    pairs: Sequence[Pair] = TESTS,
) -> DataFrame:
    """Compute each user's linearized likes: ``likes - control_ctr * views``."""
    linearized_df = units.linearized_likes(inputs.feed(spark, data_dir), *period, pairs)
    return linearized_df.withColumnRenamed("group_a", "control_group").select(
        "exp_group",
        "user_id",
        "control_group",
        "likes",
        "views",
        "linearized_likes",
        "linearized_in_window",
    )


def linearized_likes_test_job(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    pairs: Sequence[Pair] = TESTS,
) -> DataFrame:
    """Run the t-test on linearized likes for each experiment and write the results."""
    feed_path = inputs.path(data_dir, "feed_actions")
    output_path = new_scratch_path(spark, "linearized-likes")
    return jobs.linearized_likes_test(spark, feed_path, output_path, *period, pairs)


def smoothing_sensitivity(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    pairs: Sequence[Pair] = TESTS,
) -> DataFrame:
    """Compare test sensitivity on smoothed and raw CTR for each experiment."""
    smoothed_df = units.smoothed_ctr(
        _load_experiment_units(spark, data_dir, period, get_distinct_groups(pairs))
    )
    return inference.compare_sensitivity(
        expand_by_pair(smoothed_df, pairs, keep_empty=True), "ctr", "smoothed_ctr"
    )


def metric_histograms(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    groups: Pair = SIMILAR_POSTS_TEST,
) -> DataFrame:
    """Build histograms of raw CTR, smoothed CTR and linearized likes for both groups of an experiment."""
    control_group, _ = groups
    smoothed_df = units.smoothed_ctr(
        _load_experiment_units(spark, data_dir, period, groups)
    )
    control_ctr_df = units.compute_lifetime_ctr(
        inputs.feed(spark, data_dir), [control_group]
    )
    metrics_df = materialize(
        units.linearize(expand_by_pair(smoothed_df, [groups]), control_ctr_df),
        "metrics",
    )
    return histograms.metric_histograms(
        metrics_df, ["ctr", "smoothed_ctr", "linearized_likes"], by=["exp_group"]
    )


def bootstrap_ctr_job(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    groups: Pair = SIMILAR_POSTS_TEST,
) -> DataFrame:
    """Generate and write 2,000 bootstrap replicates of one experiment's pooled CTRs."""
    feed_path = inputs.path(data_dir, "feed_actions")
    output_path = new_scratch_path(spark, "bootstrap")
    return jobs.bootstrap_ctr(spark, feed_path, output_path, *period, groups)


def bootstrap_lift_interval(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    pairs: Sequence[Pair] = TESTS,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each experiment's lift in pooled CTR."""
    return resampling.bootstrap_lift(
        _load_experiment_units(spark, data_dir, period, get_distinct_groups(pairs)),
        pairs,
    )


def pooled_ctr_delta_test(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    pairs: Sequence[Pair] = TESTS,
) -> DataFrame:
    """Test the difference in pooled CTR for each experiment using the delta method."""
    return inference.pooled_ctr_test(
        _load_experiment_units(spark, data_dir, period, get_distinct_groups(pairs)),
        pairs,
    )


def rank_sum_test(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    pairs: Sequence[Pair] = TESTS,
) -> DataFrame:
    """Run a Mann-Whitney U (rank-sum) test on user CTR for each experiment."""
    return inference.rank_sum_test(
        _load_experiment_units(spark, data_dir, period, get_distinct_groups(pairs)),
        "ctr",
        pairs,
    )


def bucketed_ctr_test(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    pairs: Sequence[Pair] = TESTS,
) -> DataFrame:
    """Run a t-test on bucket-level CTR for each experiment, hashing users into 50 buckets per group."""
    return readouts.bucketed_ctr_test(
        _load_experiment_units(spark, data_dir, period, get_distinct_groups(pairs)),
        pairs,
    )


def welch_ttest_by_segment(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    groups: Pair = SIMILAR_POSTS_TEST,
) -> DataFrame:
    """Run Welch's t-test on one experiment's CTR within each platform, source, gender and age segment."""
    feed_df = inputs.feed(spark, data_dir)
    return readouts.segment_ctr_tests(feed_df, *period, [groups]).drop(*PAIR)


def cumulative_daily_test(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    pairs: Sequence[Pair] = TESTS,
) -> DataFrame:
    """Test each experiment's cumulative CTR as of the end of each day."""
    return readouts.cumulative_ctr_tests(inputs.feed(spark, data_dir), *period, pairs)


def cuped_test(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    pairs: Sequence[Pair] = TESTS,
) -> DataFrame:
    """Test CUPED-adjusted likes per user for each experiment, using the previous week's likes as the covariate."""
    return readouts.cuped_test(inputs.feed(spark, data_dir), *period, pairs)


def messenger_guardrail_test(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    pairs: Sequence[Pair] = TESTS,
) -> DataFrame:
    """Test messages sent per user as a guardrail metric for each experiment."""
    return readouts.messenger_guardrail_test(
        *inputs.logs(spark, data_dir), *period, pairs
    )


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all planned experiments on likes, views and CTR, and write the scorecard."""
    feed_path = inputs.path(data_dir, "feed_actions")
    plans_path = inputs.path(data_dir, "experiment_plans")
    return jobs.experiment_scorecard(
        spark, feed_path, plans_path, new_scratch_path(spark, "scorecard")
    )


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each planned experiment for sample ratio mismatch against a 50/50 split and for users in both arms."""
    feed_df = inputs.feed(spark, data_dir)
    plans_df = inputs.experiment_plans(spark, data_dir)
    return portfolio.sample_ratio_check(feed_df, plans_df)


def _load_experiment_units(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    groups: Sequence[int] | None = None,
) -> DataFrame:
    return units.experiment_units(inputs.feed(spark, data_dir), *period, groups)
