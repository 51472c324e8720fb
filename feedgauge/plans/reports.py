"""Plans for the daily reports and their underlying KPIs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.periods import DAY
from feedgauge.jobs import reports
from feedgauge.operators import kpis
from feedgauge.operators.series import metric_series
from feedgauge.plans import inputs
from feedgauge.plans.settings import RUN_DATE
from feedgauge.scratch import new_scratch_path

AUDIENCE_SPLIT = """
    WITH sightings AS (
        SELECT event_date, user_id, true AS in_feed FROM feed_actions
        UNION ALL
        SELECT event_date, user_id, false FROM message_actions
    ), users AS (
        SELECT event_date, bool_or(in_feed) AS reads, bool_or(NOT in_feed) AS writes
        FROM sightings
        WHERE event_date BETWEEN :first_day AND :last_day
        GROUP BY event_date, user_id
    )
    SELECT event_date,
           count_if(NOT writes) AS feed_only,
           count_if(NOT reads) AS messages_only,
           count_if(reads AND writes) AS both_products
    FROM users
    GROUP BY event_date
"""


def feed_report_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the feed report and return its seven days of metrics."""
    output_path = new_scratch_path(spark, "feed-report")
    return reports.feed_report(
        spark, inputs.path(data_dir, "feed_actions"), output_path, run_date
    )


def app_report_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the app report and return its ten headline KPIs."""
    return reports.app_report(
        spark,
        *inputs.log_paths(data_dir),
        new_scratch_path(spark, "app-report"),
        run_date,
    )


def app_trend_series(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the app overview and return the time series for its three trend panels."""
    return reports.app_trends(
        spark,
        *inputs.log_paths(data_dir),
        new_scratch_path(spark, "app-trends"),
        run_date,
    )


def app_overview_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all daily feed and messenger KPIs for the last eight days in wide format."""
    return kpis.app_overview_daily(
        kpis.app_series(*inputs.logs(spark, data_dir), run_date)
    )


def feed_trend_series(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the time series for the feed report's four trend panels over the full history."""
    daily_kpis = kpis.feed_headlines(inputs.feed(spark, data_dir), run_date, days=None)
    return metric_series(daily_kpis, "event_date", kpis.FEED_PANELS)


def feed_kpis_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute daily feed KPIs over the full history."""
    return kpis.feed_kpis_daily(inputs.feed(spark, data_dir), run_date, days=None)


def message_kpis_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute daily messenger KPIs over the full history."""
    return kpis.message_kpis_daily(
        inputs.messages(spark, data_dir), run_date, days=None
    )


def active_users_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count app-wide daily active users, in total and per platform, over the full history."""
    return kpis.active_users_daily(*inputs.logs(spark, data_dir), run_date, days=None)


def first_seen(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each user's first active date within the new-user lookback window."""
    return kpis.first_seen(*inputs.logs(spark, data_dir), run_date)


def new_users_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count new users per day of the report window, in total and by source."""
    return kpis.new_users_daily(*inputs.logs(spark, data_dir), run_date)


def kpi_period_change(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the day-over-day and week-over-week change of each daily KPI per acquisition source."""
    return kpis.kpi_period_change(
        *inputs.logs(spark, data_dir), run_date, by=["source"]
    )


def latest_snapshot_by_segment(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the latest feed KPIs per platform and source, with their staleness in days."""
    return kpis.segment_freshness(
        inputs.feed(spark, data_dir), run_date, by=["os", "source"]
    )


def adhoc_log_sql(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Query the daily audience overlap between the products over the last 30 days with parameterized SQL."""
    params = {"first_day": run_date - 30 * DAY, "last_day": run_date - DAY}
    return reports.ask_logs(spark, *inputs.log_paths(data_dir), AUDIENCE_SPLIT, params)
