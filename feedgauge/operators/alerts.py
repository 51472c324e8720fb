"""Seasonal anomaly detection, with threshold tuning and alert drilldown.

An alert fires when a metric is above both or below both of its baselines, its values exactly a day and a week earlier,
and deviates enough from each. Deviation is ``smaller / larger - 1``, so it is negative for both spikes and drops: at
the default threshold an alert fires at 3/4 of both baselines or less, and at 4/3 of both or more.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    to_date,
    try_divide,
    when,
)

from feedgauge.functions.measures import (
    unpivot_dimensions,
    unpivot_metrics,
    gender_label,
)
from feedgauge.functions.periods import (
    DAY,
    QUARTER_HOUR,
    WEEK,
    bucket_start,
    in_time_range,
    timestamp_literal,
)
from feedgauge.operators.monitoring import METRICS, SEGMENT_KEY, closed_range
from feedgauge.operators.series import PERIODS, bucket_calendar, lag_by_days
from feedgauge.operators.tallies import LOG_NAMES, union_logs, sum_event_counts
from feedgauge.relational.frames import literal_table, with_blank_rows

THRESHOLD = 0.25
ALERT_COLUMNS = (
    "bucket_ts",
    "metric",
    "current_value",
    "diff_day",
    "diff_week",
    "direction",
)


def seasonal_baselines(
    buckets: DataFrame, metrics: Sequence[str] = METRICS, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per bucket and metric with ``current_value``, ``day_value`` and ``week_value``."""
    unpivoted = buckets.select(
        *by, "bucket_ts", unpivot_metrics(metrics, "current_value")
    )
    return unpivoted.withColumns(
        {
            f"{period}_value": lag_by_days(
                "current_value", "bucket_ts", days, [*by, "metric"]
            )
            for period, days in PERIODS.items()
        }
    )


def score_anomalies(baselines: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Apply the alert rule, adding both deviations, ``is_alert`` and ``direction``. Null values never fire."""
    deviations = {
        f"diff_{period}": _relative_deviation(col(f"{period}_value"))
        for period in PERIODS
    }
    return (
        baselines.withColumns(deviations)
        .withColumn("is_alert", _is_alert(lit(threshold)))
        .withColumn("direction", when(col("is_alert"), _direction()))
    )


def firing_alerts(
    buckets: DataFrame, threshold: float = THRESHOLD, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per segment, bucket and metric that triggers an alert."""
    scores = score_anomalies(seasonal_baselines(buckets, by=by), threshold)
    return scores.where("is_alert").select(*by, *ALERT_COLUMNS)


def current_alerts(buckets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return the alerts firing in the latest available bucket, with their baselines."""
    latest_bucket = buckets.agg(F.max("bucket_ts").alias("bucket_ts"))
    scores = score_anomalies(seasonal_baselines(buckets), threshold)
    return (
        scores.where("is_alert")
        .drop("is_alert")
        .join(latest_bucket, "bucket_ts", "left_semi")
    )


def threshold_sweep(buckets: DataFrame, threshold_pcts: Sequence[int]) -> DataFrame:
    """Count ``scored`` buckets, ``alerts`` and days with an alert per metric and candidate threshold."""
    scores = score_anomalies(seasonal_baselines(buckets))
    comparable = scores.dropna(subset=["current_value", "day_value", "week_value"])
    scores_by_threshold = comparable.withColumn(
        "threshold_pct", explode(lit(list(threshold_pcts)))
    )
    threshold_grid = literal_table(
        buckets.sparkSession,
        product(METRICS, threshold_pcts),
        "metric string, threshold_pct int",
    )
    is_alert = _is_alert(col("threshold_pct") / 100)
    return (
        with_blank_rows(scores_by_threshold, threshold_grid)
        .groupBy("metric", "threshold_pct")
        .agg(
            count("bucket_ts").alias("scored"),
            count_if(is_alert).alias("alerts"),
            count_distinct(when(is_alert, to_date("bucket_ts"))).alias("alert_days"),
        )
    )


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Merge alerts in consecutive buckets with the same metric and direction into incidents.

    A bucket's severity is the smaller of its two absolute deviations; ``peak_severity`` is the incident's maximum.
    """
    return (
        alerts.withColumn("run", _consecutive_run_id("metric", "direction"))
        .groupBy("metric", "direction", "run")
        .agg(
            F.min("bucket_ts").alias("start_ts"),
            (F.max("bucket_ts") + QUARTER_HOUR).alias("end_ts"),
            count("*").alias("buckets"),
            F.max(least(F.abs("diff_day"), F.abs("diff_week"))).alias("peak_severity"),
        )
        .select("metric", "start_ts", "end_ts", "direction", "buckets", "peak_severity")
    )


def outage_alerts(
    feed: DataFrame, messages: DataFrame, now: datetime, days: int = 7
) -> DataFrame:
    """Return the closed buckets in which a log has no rows, which the seasonal rule cannot detect.

    ``is_alert`` is set if the same bucket had rows both a day and a week earlier. ``gap_start`` is the first
    of the consecutive empty buckets, clamped to the start of the range.
    """
    start, end = closed_range(now, days)
    events = union_logs(feed, messages).where(in_time_range(start - WEEK, end))
    calendar = bucket_calendar(feed.sparkSession, start - WEEK, end)
    expected_buckets = calendar.withColumn("log_name", explode(lit(list(LOG_NAMES))))
    counts = (
        with_blank_rows(
            events.withColumn("bucket_ts", bucket_start("event_time")), expected_buckets
        )
        .groupBy("log_name", "bucket_ts")
        .agg(count("event_time").alias("row_count"))
    )
    baseline_counts = {
        f"{period}_rows": lag_by_days("row_count", "bucket_ts", offset, ["log_name"])
        for period, offset in PERIODS.items()
    }
    return (
        counts.withColumns(baseline_counts)
        .where((col("row_count") == 0) & (col("bucket_ts") >= timestamp_literal(start)))
        .withColumn("is_alert", (col("day_rows") > 0) & (col("week_rows") > 0))
        .withColumn("run", _consecutive_run_id("log_name"))
        .withColumn(
            "gap_start", F.min("bucket_ts").over(Window.partitionBy("log_name", "run"))
        )
        .drop("row_count", "run")
    )


def alert_drilldown(
    feed: DataFrame,
    messages: DataFrame,
    bucket: datetime,
    dimensions: Sequence[str] = ("os", "source", "gender", "age"),
) -> DataFrame:
    """Break down one bucket's change in likes, views and messages by dimension value.

    ``excess`` is the count minus the mean of its two baselines; ``excess_share`` is its fraction of the
    metric's total excess.
    """
    starts = {
        "current": bucket,
        **{period: bucket - days * DAY for period, days in PERIODS.items()},
    }
    bucket_filter = reduce(
        or_, (in_time_range(start, start + QUARTER_HOUR) for start in starts.values())
    )
    events = (
        union_logs(feed, messages)
        .where(bucket_filter)
        .withColumn("gender", gender_label())
    )
    event_counts = sum_event_counts(
        events, bucket_start("event_time").alias("bucket_ts"), *dimensions
    )
    count_exprs = [
        F.sum(
            when(col("bucket_ts") == timestamp_literal(start), col("n")).otherwise(0)
        ).alias(f"{name}_count")
        for name, start in starts.items()
    ]
    total_excess = F.sum("excess").over(Window.partitionBy("metric", "dimension"))
    return (
        event_counts.select("*", unpivot_dimensions(dimensions))
        .select("*", unpivot_metrics(["likes", "views", "messages"], "n", "long"))
        .where("n > 0")
        .groupBy("metric", *SEGMENT_KEY)
        .agg(*count_exprs)
        .withColumn(
            "excess", col("current_count") - (col("day_count") + col("week_count")) / 2
        )
        .withColumn("excess_share", try_divide("excess", total_excess))
    )


def _relative_deviation(baseline: Column) -> Column:
    current = col("current_value")
    ratio = try_divide(least(current, baseline), greatest(current, baseline))
    # least and greatest skip nulls, which would turn a missing value into a deviation of 0.
    return when(current.isNotNull() & baseline.isNotNull(), ratio - 1)


def _direction() -> Column:
    current = col("current_value")
    day = col("day_value")
    week = col("week_value")
    return when((current > day) & (current > week), "up").when(
        (current < day) & (current < week), "down"
    )


def _is_alert(threshold: Column) -> Column:
    breaches_threshold = (col("diff_day") <= -threshold) & (
        col("diff_week") <= -threshold
    )
    return coalesce(_direction().isNotNull() & breaches_threshold, lit(False))


def _consecutive_run_id(*by: str) -> Column:
    """Return an ID shared by all rows in a run of consecutive buckets (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("bucket_ts"))
    return col("bucket_ts") - row_number * lit(QUARTER_HOUR)
