"""Streaming bucket metrics and alerts, which avoid rescanning a week of events every 15 minutes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedgauge.functions.measures import ctr
from feedgauge.functions.periods import DAY, bucket_start
from feedgauge.operators.alerts import THRESHOLD, firing_alerts
from feedgauge.operators.monitoring import (
    COUNT_METRICS,
    METRICS,
    both_products_active,
    aggregate_user_metrics,
)
from feedgauge.operators.series import PERIODS
from feedgauge.operators.tallies import LOG_NAMES, union_logs, sum_event_counts
from feedgauge.scratch import materialize, release
from feedgauge.session import user_state_sized_for
from feedgauge.sources import tables
from feedgauge.sources.logs import (
    Readable,
    input_size_bytes,
    stream_feed,
    stream_messages,
)
from feedgauge.streaming.batches import (
    add_batch,
    add_to_totals,
    first_sightings,
    for_each_batch,
)

_BUCKET = ("event_date", "bucket_ts")
_METRICS_SCHEMA = (
    "bucket_ts timestamp, users_feed long, users_messages long, likes long, views long, ctr double, "
    "messages long"
)
_ALERTS_SCHEMA = (
    "bucket_ts timestamp, metric string, current_value double, diff_day double, diff_week double, "
    "direction string"
)


def start_monitor_metrics(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    watermark: str = "30 minutes",
    interval: str | None = None,
    max_lead_minutes: int | None = None,
) -> StreamingQuery:
    """Append each bucket's six metrics to a table once, when event time has passed its end by ``watermark``.

    State holds one row of counts per user and open bucket. Late rows for an already written bucket are dropped.
    All buckets of a backlog are open at once, so the input size at first start sets the number of state partitions.

    One device with its clock in the future would advance the watermark and close every bucket early. With
    ``max_lead_minutes``, rows whose ``event_time`` exceeds ``loaded_at`` by more than that are excluded from the
    metrics and written to the ``premature`` table instead.
    """
    check_clock_skew = max_lead_minutes is not None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = materialize(batch_df, "buckets")
        add_batch(
            staged_df.where("bucket_ts IS NOT NULL").select("bucket_ts", *METRICS),
            f"{target}/metrics",
            batch_id,
        )
        if check_clock_skew:
            add_batch(
                staged_df.where("bucket_ts IS NULL").select("event.*"),
                f"{target}/premature",
                batch_id,
            )
        release(staged_df)

    events_df = union_logs(
        stream_feed(spark, feed, check_clock_skew),
        stream_messages(spark, messages, check_clock_skew),
    )
    is_future_dated = lit(False)
    if check_clock_skew:
        is_future_dated = col("event_time") > col("loaded_at") + timedelta(
            minutes=max_lead_minutes
        )
    watermarked_df = events_df.where(~is_future_dated).withWatermark(
        "event_time", watermark
    )
    user_counts_df = sum_event_counts(
        watermarked_df, window("event_time", "15 minutes"), "user_id"
    )
    metrics_df = aggregate_user_metrics(user_counts_df, "window").where(
        both_products_active()
    )
    output_df = metrics_df.select(col("window.start").alias("bucket_ts"), *METRICS)
    if check_clock_skew:
        output_df = output_df.unionByName(
            events_df.where(is_future_dated).select(struct("*").alias("event")), True
        )
    with user_state_sized_for(
        spark, input_size_bytes(spark, feed) + input_size_bytes(spark, messages)
    ):
        return for_each_batch(output_df, process_batch, target, interval)


def start_alerts(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    threshold: float = THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that keeps the bucket metrics and alerts tables correct for arbitrarily late data.

    A watermark cannot allow unbounded lateness, so the state store retains the users of every bucket and each batch
    only increments the stored metrics. A batch then rescores the dates it updates and the dates that use them as a
    baseline, which may revise or retract earlier alerts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df, updated_dates = add_to_totals(
            batch_df, f"{target}/totals", batch_id, _BUCKET, COUNT_METRICS
        )
        if updated_dates:
            metrics_df = totals_df.withColumn("ctr", ctr())
            tables.overwrite_partitions(
                metrics_df, f"{target}/metrics", ["event_date"], summary=True
            )
            _rescore_alerts(
                spark, target, metrics_df.schema, set(updated_dates), threshold
            )

    events_df = union_logs(stream_feed(spark, feed), stream_messages(spark, messages))
    bucketed_df = events_df.withColumn("bucket_ts", bucket_start("event_time"))
    user_indicators = (
        (col("log_name") == log_name).cast("int").alias(f"users_{log_name}")
        for log_name in LOG_NAMES
    )
    new_users_df = first_sightings(
        bucketed_df, [*_BUCKET, "log_name", "user_id"]
    ).select(*_BUCKET, *user_indicators)
    increments_df = bucketed_df.select(
        *_BUCKET, "likes", "views", "messages"
    ).unionByName(new_users_df, allowMissingColumns=True)
    with user_state_sized_for(
        spark, input_size_bytes(spark, feed) + input_size_bytes(spark, messages)
    ):
        return for_each_batch(increments_df, process_batch, target, interval, "update")


def read_metrics(spark: SparkSession, target: str) -> DataFrame:
    """Read the bucket metrics written by either stream."""
    return tables.read_table(
        spark, f"{target}/metrics", StructType.fromDDL(_METRICS_SCHEMA)
    )


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read the current alerts."""
    return tables.read_table(
        spark, f"{target}/alerts", StructType.fromDDL(_ALERTS_SCHEMA)
    )


def _rescore_alerts(
    spark: SparkSession,
    target: str,
    schema: StructType,
    updated_dates: set[date],
    threshold: float,
) -> None:
    existing_dates = set(
        tables.list_partition_dates(spark, f"{target}/metrics", None, date.max)
    )
    # The bucket that was open before this batch is on an updated date or on the latest unchanged date.
    latest_unchanged_dates = sorted(existing_dates - updated_dates)[-1:]
    dates_to_rescore = (
        _expand_by_baseline_offsets(updated_dates, 1) & existing_dates
    ).union(latest_unchanged_dates)
    history_df = tables.read_partitions(
        spark,
        f"{target}/metrics",
        schema,
        "event_date",
        _expand_by_baseline_offsets(dates_to_rescore, -1) | {max(existing_dates)},
    )
    # The latest bucket contains the latest event, so it is the only one still open.
    is_closed = col("bucket_ts") < history_df.agg(F.max("bucket_ts")).scalar()
    alerts_df = firing_alerts(
        history_df.where(is_closed & both_products_active()), threshold
    )
    rescored_df = alerts_df.withColumn("event_date", to_date("bucket_ts")).where(
        col("event_date").isin(dates_to_rescore)
    )
    tables.replace_partitions(
        rescored_df, f"{target}/alerts", "event_date", dates_to_rescore, summary=True
    )


def _expand_by_baseline_offsets(dates: Iterable[date], direction: int) -> set[date]:
    """Return the given dates plus those shifted forward (1) or backward (-1) by each baseline period."""
    return {
        day + direction * offset * DAY
        for day in dates
        for offset in (0, *PERIODS.values())
    }
