"""Daily activity per user and the slice table aggregated from it."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.periods import DAY
from feedgauge.jobs import slices
from feedgauge.operators import activity
from feedgauge.plans import inputs
from feedgauge.plans.settings import RUN_DATE
from feedgauge.scratch import materialize, new_scratch_path
from feedgauge.sources import schemas, tables


def daily_slices_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write yesterday's activity by gender, age and platform."""
    return slices.load_slices(
        spark, *inputs.log_paths(data_dir), new_scratch_path(spark, "slices"), run_date
    )


def daily_slices_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill the slice table for all days before the run date."""
    target = new_scratch_path(spark, "slices")
    return slices.backfill_slices(
        spark, *inputs.log_paths(data_dir), target, "history", run_date - DAY
    )


def slice_table_upsert(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reload the last week into a copy of the existing slice table, and return the whole table."""
    target = new_scratch_path(spark, "slices")
    slices.import_slices(spark, inputs.path(data_dir, "slice_history"), target)
    slices.load_slices(spark, *inputs.log_paths(data_dir), target, run_date, days=7)
    return tables.read_table(spark, target, schemas.SLICES)


def slice_catalog_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load history, then yesterday, into a catalog table from logs without ``loaded_at``; return weekly totals."""
    database = f"feedgauge_{uuid.uuid4().hex}"
    location = new_scratch_path(spark, "database")
    spark.sql(f"CREATE DATABASE {database} LOCATION :folder", {"folder": location})
    logs = [log.drop("loaded_at") for log in inputs.logs(spark, data_dir)]
    yesterday = run_date - DAY
    try:
        slices.load_slices_into_table(spark, *logs, database, "slices", yesterday - DAY)
        slices.load_slices_into_table(
            spark, *logs, database, "slices", yesterday, first=yesterday
        )
        return materialize(
            activity.weekly_slices(spark.table(f"{database}.slices")), "weeks"
        )
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def slice_table_repair(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Deduplicate rows that retries appended to the existing slice table, and flag incomplete days."""
    target = new_scratch_path(spark, "repair")
    return slices.repair_slice_table(
        spark, inputs.path(data_dir, "slice_history"), target, run_date
    )


def user_activity_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the six activity counters per day and profile, over all history."""
    target = new_scratch_path(spark, "activity")
    return slices.load_user_activity(
        spark, *inputs.log_paths(data_dir), target, run_date
    )


def message_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messenger activity per day and user, including users who only sent or only received."""
    return activity.message_user_daily(inputs.messages(spark, data_dir))


def feed_user_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count views and likes per day and profile, over all history."""
    return activity.feed_user_daily(inputs.feed(spark, data_dir), run_date, days=None)


def messages_sent_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count messages sent and distinct receivers per day and profile, over all history."""
    return activity.messages_sent_daily(
        inputs.messages(spark, data_dir), run_date, days=None
    )


def messages_received_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count messages received and distinct senders per day and user, over all history."""
    return activity.messages_received_daily(
        inputs.messages(spark, data_dir), run_date, days=None
    )


def platform_slices(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute daily totals per platform. Unlike the slice table, these include senders who received nothing."""
    sent = messages_sent_daily(spark, data_dir, run_date)
    senders = activity.message_profiles(
        sent, messages_received_daily(spark, data_dir, run_date), how="left"
    )
    user_activity = activity.user_activity_daily(
        feed_user_daily(spark, data_dir, run_date), senders
    )
    return activity.slice_by(user_activity, "os")
