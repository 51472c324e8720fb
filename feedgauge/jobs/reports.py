"""Daily reports and the 15-minute alert check, published as tables for downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from feedgauge.functions.periods import DAY, as_utc, on_any_day, in_date_range
from feedgauge.operators import kpis
from feedgauge.operators.adhoc import query_logs
from feedgauge.operators.alerts import THRESHOLD, current_alerts
from feedgauge.operators.monitoring import day_overlay, monitor_metrics, overlay_days
from feedgauge.operators.series import metric_series
from feedgauge.operators.tallies import union_logs
from feedgauge.scratch import materialize
from feedgauge.sources.logs import Readable, read_feed, read_messages
from feedgauge.sources.tables import (
    overwrite_partitions,
    publish_results,
    make_publisher,
    read_days,
    list_partition_dates,
)

# Just after midnight the latest closed bucket is yesterday's, so its week-over-week baseline is eight days back.
_ALERT_HISTORY_DAYS = 8


def feed_report(
    spark: SparkSession, feed: Readable, target: str, run_date: date, days: int = 7
) -> DataFrame:
    """Publish the feed ``digest`` (latest day) and ``trend`` by run date and return the report for all days."""
    daily_kpis = materialize(
        kpis.feed_headlines(read_feed(spark, feed), run_date, days), "feed-headlines"
    )
    report = kpis.feed_report(daily_kpis)
    trend = metric_series(daily_kpis, "event_date", kpis.FEED_PANELS)
    publish_results(report.where("is_digest"), f"{target}/digest", "run_date", run_date)
    publish_results(trend, f"{target}/trend", "run_date", run_date)
    return report


def app_report(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    run_date: date,
    user_days: str | None = None,
) -> DataFrame:
    """Publish yesterday's ``digest``, ``overview`` and ``trend`` for both products and return the digest.

    Identifying new users requires a 100-day lookback over both logs. If ``user_days`` is set, finalized daily users
    are cached at that path and later runs scan only the last three weeks. Rows that arrive after their day is
    finalized do not mark a user as previously seen.
    """
    report_date = run_date - DAY
    series = materialize(
        _build_app_series(spark, feed, messages, run_date, user_days), "app-series"
    )
    _publish_trends(series, target, report_date)
    return publish_results(
        kpis.app_digest(series, report_date),
        f"{target}/digest",
        "report_date",
        report_date,
    )


def app_trends(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    run_date: date,
    user_days: str | None = None,
) -> DataFrame:
    """Publish only the app's eight-day ``overview`` and its ``trend`` panels, and return the panels."""
    return _publish_trends(
        _build_app_series(spark, feed, messages, run_date, user_days),
        target,
        run_date - DAY,
    )


def check_alerts(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    now: datetime,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score the latest closed bucket, publish its ``alerts`` and their ``context``, and return the alerts.

    Both tables are partitioned by time bucket, so a retry overwrites only that bucket's rows. The
    context holds each firing metric's time series for today, yesterday and a week ago.
    """
    bucket_metrics, latest_ts = _get_recent_bucket_metrics(
        read_feed(spark, feed), read_messages(spark, messages), now
    )
    alerts = current_alerts(bucket_metrics, threshold)
    if latest_ts is None:
        return alerts
    publish = make_publisher(target, "bucket", f"{latest_ts:%Y%m%dT%H%M}")
    published_alerts = publish(alerts, "alerts")
    publish(
        day_overlay(bucket_metrics, as_utc(now).date()).join(
            published_alerts, "metric", "left_semi"
        ),
        "context",
    )
    return published_alerts


def ask_logs(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run an ad hoc SQL query over ``feed_actions`` and ``message_actions``, binding its ``:name`` parameters."""
    return query_logs(
        read_feed(spark, feed), read_messages(spark, messages), sql, parameters
    )


def _build_app_series(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    run_date: date,
    user_days: str | None,
) -> DataFrame:
    logs = read_feed(spark, feed), read_messages(spark, messages)
    finalized_users = (
        _load_finalized_daily_users(union_logs(*logs), user_days, run_date)
        if user_days
        else None
    )
    return kpis.app_series(*logs, run_date, settled_users=finalized_users)


def _load_finalized_daily_users(
    events: DataFrame, path: str, run_date: date
) -> DataFrame:
    """Backfill missing partitions at ``path`` and return the users for each finalized day in the lookback window."""
    spark = events.sparkSession
    columns = ["event_date", "user_id"]
    dates = [
        run_date - days_ago * DAY
        for days_ago in range(kpis.LOOKBACK_DAYS, kpis.SETTLING_DAYS, -1)
    ]
    if missing_dates := sorted(
        set(dates) - set(list_partition_dates(spark, path, dates[0], dates[-1]))
    ):
        backfill_df = events.where(
            in_date_range(missing_dates[0], missing_dates[-1])
            & col("event_date").isin(missing_dates)
        )
        overwrite_partitions(
            backfill_df.select(columns).distinct(), path, ["event_date"]
        )
    return read_days(spark, path, events.select(columns).schema, dates[0], dates[-1])


def _publish_trends(series: DataFrame, target: str, report_date: date) -> DataFrame:
    publish = make_publisher(target, "report_date", report_date)
    overview = publish(kpis.app_overview_daily(series), "overview")
    return publish(metric_series(overview, "event_date", kpis.APP_PANELS), "trend")


def _get_recent_bucket_metrics(
    feed: DataFrame, messages: DataFrame, now: datetime
) -> tuple[DataFrame, datetime | None]:
    """Return the bucketed metrics for an alert check and the start time of the latest bucket.

    The latest bucket is usually today's, so three days suffice. The full window is scanned only if today has none yet.
    """
    today = as_utc(now).date()
    for date_filter in (on_any_day(overlay_days(today).values()), lit(True)):
        metrics = monitor_metrics(
            feed.where(date_filter),
            messages.where(date_filter),
            now,
            _ALERT_HISTORY_DAYS,
        )
        bucket_metrics = materialize(metrics, "buckets")
        epoch_seconds = bucket_metrics.agg(unix_seconds(F.max("bucket_ts"))).first()[0]
        latest_ts = (
            None
            if epoch_seconds is None
            else datetime.fromtimestamp(epoch_seconds, timezone.utc)
        )
        if latest_ts is not None and latest_ts.date() == today:
            break
    return bucket_metrics, latest_ts
