"""Jobs that load, reload, backfill and repair the nightly activity tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from feedgauge import filesystem
from feedgauge.functions.periods import DAY, in_date_range
from feedgauge.operators import activity
from feedgauge.operators.quality import repair_slices
from feedgauge.operators.series import spanning_calendar
from feedgauge.operators.tallies import union_logs
from feedgauge.relational.frames import distinct_values
from feedgauge.sources import catalog, schemas, tables
from feedgauge.sources.logs import Readable, read_with_schema, read_feed, read_messages

logger = logging.getLogger(__name__)


def write_daily_slices(
    slices: DataFrame, target: str, first: date | None, last: date
) -> None:
    """Overwrite the given date range of the slice table with ``slices``, creating the table if needed."""
    tables.replace_days(
        slices.select(schemas.SLICES.names), target, first, last, summary=True
    )


def load_slices(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    run_date: date,
    days: int = 1,
) -> DataFrame:
    """Load slices for the ``days`` days before the run date, overwriting those partitions.

    Returns the persisted rows. Other partitions are unchanged, so the job is safe to retry.
    """
    first = run_date - days * DAY
    last = run_date - DAY
    events = union_logs(read_feed(spark, feed), read_messages(spark, messages))
    write_daily_slices(
        activity.daily_slices(events.where(in_date_range(first, last))),
        target,
        first,
        last,
    )
    return tables.read_days(spark, target, schemas.SLICES, first, last)


def load_slices_into_table(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    database: str,
    table: str,
    last: date,
    first: date | None = None,
) -> DataFrame:
    """Load slices from ``first`` (default: the start of the logs) through ``last`` into a catalog table.

    Creates the table if needed and fails before writing if its columns do not match. Only the given date range is
    overwritten. Returns the full table, read from the catalog.
    """
    events = union_logs(read_feed(spark, feed), read_messages(spark, messages))
    table_name = catalog.ensure_daily_table(spark, database, table, schemas.SLICES)
    catalog.replace_table_days(
        activity.daily_slices(events.where(in_date_range(first, last))),
        table_name,
        first,
        last,
    )
    return spark.table(table_name)


def backfill_slices(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    run_name: str,
    last: date,
    first: date | None = None,
    days_per_step: int = 60,
) -> DataFrame:
    """Backfill slices in batches from ``first`` (default: the start of the logs) through ``last``.

    Each batch writes a completion marker under ``run_name``. Rerunning with the same name resumes from the
    first incomplete batch; a new name rebuilds everything. Returns the persisted rows for the date range.
    """
    events = union_logs(read_feed(spark, feed), read_messages(spark, messages))
    event_dates = sorted(
        distinct_values(events.where(in_date_range(first, last)), "event_date")
    )
    boundaries = event_dates[days_per_step::days_per_step]
    for start, end in zip(
        [first, *boundaries], [*(boundary - DAY for boundary in boundaries), last]
    ):
        marker_path = f"{target}/_backfills/{run_name}/{start or 'start'}_{end}"
        if filesystem.exists(spark, marker_path):
            logger.info("Days through %s are already rebuilt", end)
            continue
        write_daily_slices(
            activity.daily_slices(events.where(in_date_range(start, end))),
            target,
            start,
            end,
        )
        filesystem.touch(spark, marker_path)
        logger.info("Rebuilt days through %s", end)
    return tables.read_days(spark, target, schemas.SLICES, first, last)


def import_slices(spark: SparkSession, slices: Readable, target: str) -> None:
    """Copy slice rows unchanged from another store into the slice table, overwriting the partitions they cover."""
    source_df = read_with_schema(spark, slices, schemas.SLICES)
    tables.overwrite_partitions(source_df, target, ["event_date"], summary=True)


def repair_slice_table(
    spark: SparkSession, slices: Readable, target: str, run_date: date
) -> DataFrame:
    """Deduplicate a slice table that retries appended to and return the repaired rows.

    Publishes ``repaired``, ``dropped`` (the removed rows) and ``reload`` (incomplete or missing dates within
    the table's date range) under the run date. The input table is not modified.
    """
    publish = tables.make_publisher(target, "run_date", run_date)
    source_df = read_with_schema(spark, slices, schemas.SLICES)
    repaired_df = publish(repair_slices(source_df), "repaired")
    publish(source_df.exceptAll(repaired_df.select(source_df.columns)), "dropped")

    daily_status = repaired_df.select("event_date", "day_complete").distinct()
    reload_reason = when(col("day_complete").isNull(), "missing").when(
        ~col("day_complete"), "incomplete"
    )
    calendar = spanning_calendar(repaired_df, "event_date", DAY).join(
        daily_status, "event_date", "left"
    )
    publish(
        calendar.select("event_date", reload_reason.alias("reason")).dropna(), "reload"
    )
    return repaired_df


def load_user_activity(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    run_date: date,
    days: int | None = None,
) -> DataFrame:
    """Write and return per-user activity for the ``days`` days before the run date (default: all)."""
    messages_df = read_messages(spark, messages)
    message_activity = activity.message_profiles(
        activity.messages_sent_daily(messages_df, run_date, days),
        activity.messages_received_daily(messages_df, run_date, days),
    )
    feed_activity = activity.feed_user_daily(read_feed(spark, feed), run_date, days)
    user_activity = activity.user_activity_daily(feed_activity, message_activity)
    first = None if days is None else run_date - days * DAY
    last = run_date - DAY
    tables.replace_days(user_activity, target, first, last)
    return tables.read_days(spark, target, user_activity.schema, first, last)
