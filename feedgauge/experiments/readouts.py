"""Experiment readouts: segment breakdowns, cumulative results, variance reduction and guardrail metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    covar_samp,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from feedgauge.experiments.inference import (
    sample_variance,
    run_ttest_by_side,
    welch_ttest,
)
from feedgauge.experiments.pairs import PAIR, Pair, get_distinct_groups, expand_by_pair
from feedgauge.experiments.units import experiment_units
from feedgauge.functions.hashing import hash_group
from feedgauge.functions.measures import (
    ctr,
    unpivot_dimensions,
    gender_label,
    is_like,
    sums,
)
from feedgauge.functions.periods import in_lookback_window, in_date_range
from feedgauge.operators.monitoring import SEGMENT_KEY
from feedgauge.relational.frames import literal_table, with_blank_rows
from feedgauge.scratch import materialize


def segment_ctr_tests(
    feed: DataFrame,
    start: date,
    end: date,
    pairs: Sequence[Pair],
    dimensions: Sequence[str] = ("os", "source", "gender", "age"),
) -> DataFrame:
    """Run Welch's t-test on user CTR for each value of each dimension to find heterogeneous treatment effects."""
    labelled_feed = feed.withColumn("gender", gender_label())
    segment_units = (
        experiment_units(
            labelled_feed, start, end, get_distinct_groups(pairs), by=dimensions
        )
        .select("*", unpivot_dimensions(dimensions))
        .groupBy(*SEGMENT_KEY, "exp_group", "user_id")
        .agg(*sums("likes", "views"))
    )
    return welch_ttest(
        segment_units.withColumn("ctr", ctr()), "ctr", pairs, SEGMENT_KEY
    )


def cumulative_ctr_tests(
    feed: DataFrame, start: date, end: date, pairs: Sequence[Pair]
) -> DataFrame:
    """Run Welch's t-test on cumulative user CTR as of the end of each day (``through_date``)."""
    groups = get_distinct_groups(pairs)
    user_window = Window.partitionBy("exp_group", "user_id").orderBy("event_date")
    cumulative_ctrs = experiment_units(
        feed, start, end, groups, by=["event_date"]
    ).select(
        "exp_group",
        "event_date",
        coalesce(date_sub(lead("event_date").over(user_window), 1), lit(end)).alias(
            "holds_until"
        ),
        try_divide(
            F.sum("likes").over(user_window), F.sum("views").over(user_window)
        ).alias("ctr"),
    )
    group_date_ranges = literal_table(
        feed.sparkSession,
        [(group, start, end) for group in groups],
        "exp_group int, event_date date, holds_until date",
    )
    through_date = explode(sequence("event_date", "holds_until"))
    daily_units = with_blank_rows(cumulative_ctrs, group_date_ranges).withColumn(
        "through_date", through_date
    )
    return welch_ttest(daily_units, "ctr", pairs, ["through_date"])


def cuped_test(
    feed: DataFrame,
    start: date,
    end: date,
    pairs: Sequence[Pair],
    lookback_days: int = 7,
) -> DataFrame:
    """Run Welch's t-test on likes per user, CUPED-adjusted for pre-period likes (Deng et al., 2013).

    ``theta`` is the regression slope of likes on pre-period likes across both groups, or 0 if pre-period likes
    have no variance.
    """
    pre_period_likes = (
        feed.where(in_lookback_window(start, lookback_days) & is_like())
        .groupBy("user_id")
        .count()
    )
    units = experiment_units(feed, start, end, get_distinct_groups(pairs)).join(
        pre_period_likes, "user_id", "left"
    )
    observed = materialize(
        units.select("exp_group", "likes", zeroifnull("count").alias("earlier")),
        "units",
    )
    paired_units = expand_by_pair(observed, pairs, keep_empty=True)
    slope = try_divide(covar_samp("likes", "earlier"), sample_variance(col("earlier")))
    cuped_params = paired_units.groupBy(*PAIR).agg(
        zeroifnull(slope).alias("theta"), avg("earlier").alias("usual")
    )
    adjusted_likes = col("likes") - col("theta") * (col("earlier") - col("usual"))
    # Safe to broadcast: there is only one row per requested pair.
    adjusted_units = paired_units.join(broadcast(cuped_params), list(PAIR)).withColumn(
        "adjusted", adjusted_likes
    )
    return run_ttest_by_side(adjusted_units, "adjusted", [*PAIR, "theta"])


def bucketed_ctr_test(
    units: DataFrame, pairs: Sequence[Pair], n_buckets: int = 50, salt: str = "buckets"
) -> DataFrame:
    """Hash users into buckets and run Welch's t-test on the pooled bucket CTRs, which are approximately normal."""
    bucket = hash_group("user_id", salt, n_buckets).alias("bucket")
    bucket_totals = units.groupBy("exp_group", bucket).agg(*sums("likes", "views"))
    return welch_ttest(bucket_totals.withColumn("ctr", ctr()), "ctr", pairs)


def messenger_guardrail_test(
    feed: DataFrame, messages: DataFrame, start: date, end: date, pairs: Sequence[Pair]
) -> DataFrame:
    """Run Welch's t-test on messages sent per unit to check whether a feed change hurts messenger usage."""
    message_counts = (
        messages.where(in_date_range(start, end)).groupBy("user_id").count()
    )
    units = experiment_units(feed, start, end, get_distinct_groups(pairs)).join(
        message_counts, "user_id", "left"
    )
    return welch_ttest(
        units.withColumn("messages", zeroifnull("count")), "messages", pairs
    )
