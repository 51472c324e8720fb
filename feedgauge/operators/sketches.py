"""Approximate aggregations that shuffle mergeable, bounded-size sketches instead of raw keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from feedgauge.functions.measures import (
    unpivot_metrics,
    is_like,
    is_view,
    count_likes_and_views,
)
from feedgauge.functions.periods import DAY
from feedgauge.operators.audience import ACTIVE_USER_WINDOW_DAYS
from feedgauge.operators.series import spanning_calendar
from feedgauge.operators.tallies import union_logs

PLATFORMS = ("all", "iOS", "Android")

# 2**14 HyperLogLog registers give a standard error of 0.8%; small cardinalities are nearly exact.
_PRECISION = 14
# Quantiles have a relative rank error of at most 1/10,000.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch that tracks this many keys has a count error below 0.04% of all rows.
_TRACKED_KEYS = 10_000
_MERGE_SHARDS = 64


def daily_user_sketches(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active users per day and platform."""
    user_id = col("user_id")
    platform_users = {
        name: user_id if name == "all" else when(col("os") == name, user_id)
        for name in PLATFORMS
    }
    sketches = [
        hll_sketch_agg(users, _PRECISION).alias(name)
        for name, users in platform_users.items()
    ]
    daily_sketches = union_logs(feed, messages).groupBy("event_date").agg(*sketches)
    return daily_sketches.unpivot("event_date", list(PLATFORMS), "platform", "sketch")


def active_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate ``dau``, ``wau`` and ``mau`` per calendar day and platform, without reading the logs."""
    active_user_counts = [
        _estimate_distinct_count(
            hll_union_agg(when(col("age") < days, col("sketch")), True)
        ).alias(name)
        for name, days in ACTIVE_USER_WINDOW_DAYS.items()
    ]
    estimates = (
        sketches.withColumn(
            "age",
            explode(sequence(lit(0), lit(max(ACTIVE_USER_WINDOW_DAYS.values()) - 1))),
        )
        .groupBy(date_add("event_date", "age").alias("event_date"), "platform")
        .agg(*active_user_counts)
    )
    calendar = spanning_calendar(sketches, "event_date", DAY)
    date_platforms = calendar.withColumn("platform", explode(lit(list(PLATFORMS))))
    return date_platforms.join(estimates, ["event_date", "platform"], "left").fillna(
        0, list(ACTIVE_USER_WINDOW_DAYS)
    )


def post_reach(feed: DataFrame) -> DataFrame:
    """Compute exact views and likes, and approximate distinct ``viewers`` and ``likers``, per post."""
    action_filters = {"viewers": is_view(), "likers": is_like()}
    estimates = [
        _estimate_distinct_count(
            hll_sketch_agg(when(condition, col("user_id")), _PRECISION)
        ).alias(name)
        for name, condition in action_filters.items()
    ]
    return (
        feed.where(col("post_id").isNotNull() & (is_view() | is_like()))
        .groupBy("post_id")
        .agg(*count_likes_and_views(), *estimates)
        .select("post_id", "views", "likes", *action_filters)
    )


def metric_quantiles(
    df: DataFrame, metrics: Sequence[str], percentiles: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Return an ``estimate`` of each percentile per group and metric, with the exact non-null count as ``units``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        df.select(*by, unpivot_metrics(metrics))
        .where(col("value").isNotNull())
        .groupBy(*by, "metric")
        .agg(
            count("*").alias("units"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select(*by, "metric", "units", inline(arrays_zip("pct", "estimate")))
        .select(*by, "metric", "pct", "units", "estimate")
    )


def heavy_keys(
    log: DataFrame, key_columns: Mapping[str, str], min_share: float = 0.0045
) -> DataFrame:
    """Find heavy hitters: keys estimated to account for at least ``min_share`` of a log's rows.

    ``key_columns`` maps each ``kind`` label to its column. One scan builds a frequent-items sketch per column
    and task. These are merged in two stages, so that no single task receives the whole cluster's sketches.
    """
    if min_share * _TRACKED_KEYS < 10:
        raise ValueError(
            f"A share of {min_share} is too small to be told from the sketch's error"
        )
    max_tracked = lit(_TRACKED_KEYS)
    top_k = lit(int(2 / min_share))
    shards = (
        log.withColumn("shard", spark_partition_id() % _MERGE_SHARDS)
        .groupBy("shard")
        .agg(
            array(
                *(
                    _frequent_items_summary(kind, column)
                    for kind, column in key_columns.items()
                )
            ).alias("summaries")
        )
    )
    merged = (
        shards.select(inline("summaries"))
        .groupBy("kind")
        .agg(
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("total_rows").alias("total_rows"),
        )
    )
    return (
        merged.select(
            "*", inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
        )
        .where(
            col("item").isNotNull() & (col("count") >= min_share * col("total_rows"))
        )
        .select(
            "kind",
            col("item").alias("key_id"),
            col("count").alias("est_rows"),
            "total_rows",
        )
    )


def _frequent_items_summary(kind: str, column: str) -> Column:
    sketch = call_function("approx_top_k_accumulate", col(column), lit(_TRACKED_KEYS))
    return struct(
        lit(kind).alias("kind"),
        sketch.alias("sketch"),
        count(column).alias("total_rows"),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    return coalesce(hll_sketch_estimate(sketch), lit(0))
