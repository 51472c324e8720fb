"""Plans for 15-minute monitoring metrics and alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.periods import QUARTER_HOUR, as_utc, floor_time, on_any_day
from feedgauge.jobs.reports import check_alerts
from feedgauge.operators import alerts, monitoring, quality
from feedgauge.plans import inputs
from feedgauge.plans.settings import RUN_TIME
from feedgauge.scratch import new_scratch_path


def anomaly_alerts_job(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Score the latest closed bucket and publish its alerts."""
    return check_alerts(
        spark, *inputs.log_paths(data_dir), new_scratch_path(spark, "alerts"), now
    )


def monitor_metrics(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Compute the six monitoring metrics for the last week's closed buckets with rows in both logs."""
    return monitoring.monitor_metrics(*inputs.logs(spark, data_dir), now)


def gapless_monitor_metrics(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Compute the six monitoring metrics for every closed bucket of the last week, zero-filling missing counts."""
    return monitoring.monitor_metrics(
        *inputs.logs(spark, data_dir), now, fill_gaps=True
    )


def feed_buckets(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Compute feed metrics per closed bucket over the full history."""
    return monitoring.feed_buckets(inputs.feed(spark, data_dir), now, days=None)


def message_buckets(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Compute messenger metrics per closed bucket over the full history."""
    return monitoring.message_buckets(inputs.messages(spark, data_dir), now, days=None)


def anomaly_backtest(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Backtest the alert rule on every historical bucket and metric."""
    return alerts.score_anomalies(
        alerts.seasonal_baselines(_load_bucket_history(spark, data_dir, now))
    )


def alert_day_overlay(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return each metric for today, yesterday and a week ago, aligned by time of day."""
    today = as_utc(now).date()
    date_filter = on_any_day(monitoring.overlay_days(today).values())
    feed, messages = (log.where(date_filter) for log in inputs.logs(spark, data_dir))
    return monitoring.day_overlay(
        monitoring.monitor_metrics(feed, messages, now), today
    )


def outage_alerts(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Find the last week's 15-minute buckets in which a product logged no events."""
    return alerts.outage_alerts(*inputs.logs(spark, data_dir), now)


def segment_alerts(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return all historical alerts for each platform and each acquisition source."""
    buckets = monitoring.segment_metrics(
        *inputs.logs(spark, data_dir), now, ["os", "source"]
    )
    return alerts.firing_alerts(buckets, by=monitoring.SEGMENT_KEY)


def alert_threshold_sweep(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Count the alerts each metric would have raised at seven candidate thresholds."""
    return alerts.threshold_sweep(
        _load_bucket_history(spark, data_dir, now), [10, 15, 20, 25, 30, 40, 50]
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Merge consecutive alerts into incidents over the full history."""
    return alerts.alert_episodes(
        alerts.firing_alerts(_load_bucket_history(spark, data_dir, now))
    )


def alert_drilldown(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Break down the latest closed bucket's deviation from its baseline by segment."""
    return alerts.alert_drilldown(
        *inputs.logs(spark, data_dir), floor_time(now) - QUARTER_HOUR
    )


def bucket_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each bucket's data completeness at close and at later offsets."""
    return quality.bucket_completeness(*inputs.logs(spark, data_dir))


def _load_bucket_history(
    spark: SparkSession, data_dir: str, now: datetime
) -> DataFrame:
    return monitoring.monitor_metrics(*inputs.logs(spark, data_dir), now, days=None)
