"""Data quality checks on the logs and stored results: invalid values, duplicates and late-arriving rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    unix_micros,
    when,
)

from feedgauge.functions.measures import unpivot_metrics, sums
from feedgauge.functions.periods import (
    DAY,
    HOUR,
    MICROSECOND,
    QUARTER_HOUR,
    bucket_start,
)
from feedgauge.operators.activity import COUNTERS, DIMENSIONS, SLICE_KEY
from feedgauge.operators.tallies import EVENT_COUNTERS, union_logs
from feedgauge.sources.schemas import FEED_EVENT_COLUMNS, MESSAGE_EVENT_COLUMNS

# Daily metrics are published at 11:00 on the following day.
PUBLICATION_DELAY = DAY + 11 * HOUR

_COMPLETENESS_DELAYS = {
    "at_close": timedelta(0),
    "after_15m": QUARTER_HOUR,
    "after_1h": HOUR,
    "after_1d": DAY,
}


def log_quality_audit(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count total rows, duplicate rows and rows with invalid values per log and day."""
    feed_checks = _build_quality_checks(
        col("post_id"),
        col("action").isin("view", "like"),
        col("exp_group").between(0, 4),
    )
    message_checks = _build_quality_checks(col("receiver_id"), lit(True), lit(True))
    feed_audit = _audit_log(
        "feed", feed.groupBy("event_date", *FEED_EVENT_COLUMNS).count(), feed_checks
    )
    message_audit = _audit_log(
        "messages",
        messages.groupBy("event_date", *MESSAGE_EVENT_COLUMNS).count(),
        message_checks,
    )
    return feed_audit.unionByName(message_audit)


def bucket_completeness(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count rows loaded by bucket close and by later cutoffs, with the maximum delay, per log and bucket."""
    arrival_micros = unix_micros("loaded_at")
    late_micros = (
        arrival_micros - unix_micros("bucket_ts") - QUARTER_HOUR // MICROSECOND
    )
    delay_seconds = (arrival_micros - unix_micros("event_time")) / 1e6
    return (
        union_logs(feed, messages)
        .withColumn("bucket_ts", bucket_start("event_time"))
        .groupBy("log_name", "bucket_ts")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(late_micros <= delay // MICROSECOND).alias(name)
                for name, delay in _COMPLETENESS_DELAYS.items()
            ),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def compare_published_and_restated(
    feed: DataFrame, messages: DataFrame, delay: timedelta = PUBLICATION_DELAY
) -> DataFrame:
    """Compare five daily metrics as ``published`` (``delay`` after the day began) and ``restated`` from all rows."""
    on_time = col("loaded_at") < col("event_date").cast("timestamp") + delay
    versions = {"published": on_time, "restated": lit(True)}
    count_structs = [
        struct(
            lit(version).alias("version"),
            *(
                F.sum(when(condition, col(name)).otherwise(0)).alias(name)
                for name in EVENT_COUNTERS
            ),
        )
        for version, condition in versions.items()
    ]
    per_user = (
        union_logs(feed, messages)
        .groupBy("event_date", "user_id")
        .agg(array(*count_structs).alias("tallies"))
    )
    daily_metrics = (
        per_user.select("event_date", inline("tallies"))
        .groupBy("event_date", "version")
        .agg(
            count_if(col("feed_rows") > 0).alias("dau_feed"),
            count_if(col("messages") > 0).alias("dau_msg"),
            F.sum("messages").alias("msgs"),
            *sums("likes", "views"),
        )
        .select(
            "*",
            unpivot_metrics(
                ["dau_feed", "dau_msg", "likes", "views", "msgs"], data_type="long"
            ),
        )
    )
    return daily_metrics.groupBy("event_date", "metric").agg(
        *(
            F.max(when(col("version") == version, col("value"))).alias(version)
            for version in versions
        )
    )


def repair_slices(slices: DataFrame) -> DataFrame:
    """Deduplicate rows appended by retries to one per slice, adding ``copies`` and ``day_complete``.

    Late events only increase counters, so the row with the highest counters is the latest and is kept intact.
    A day is complete if all dimensions are present and all their totals match.
    """
    deduplicated = (
        slices.groupBy(*SLICE_KEY)
        .agg(F.max(struct(*COUNTERS)).alias("greatest"), count("*").alias("copies"))
        .select(*SLICE_KEY, "greatest.*", "copies")
        .repartition("event_date")
    )
    dimension_window = Window.partitionBy("event_date", "dimensions")
    day_window = Window.partitionBy("event_date")
    is_expected = col("dimensions").isin(*DIMENSIONS)
    totals = when(
        is_expected, array(*(F.sum(name).over(dimension_window) for name in COUNTERS))
    )
    all_present = size(
        collect_set(when(is_expected, col("dimensions"))).over(day_window)
    ) == len(DIMENSIONS)
    totals_match = F.min("totals").over(day_window) == F.max("totals").over(day_window)
    flagged = deduplicated.withColumn("totals", totals).withColumn(
        "day_complete", all_present & totals_match
    )
    return flagged.drop("totals")


def _build_quality_checks(
    target: Column, valid_action: Column, valid_group: Column
) -> dict[str, Column]:
    """Map each check name to the condition that a valid row satisfies."""
    return {
        "null_target": target.isNotNull(),
        "bad_action": valid_action,
        "bad_os": col("os").isin("iOS", "Android"),
        "bad_source": col("source").isin("organic", "ads"),
        "bad_gender": col("gender").isin(0, 1),
        "bad_age": col("age").between(1, 120),
        "bad_group": valid_group,
    }


def _audit_log(
    log_name: str, events: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    occurrences = col("count")
    return events.groupBy(lit(log_name).alias("log_name"), "event_date").agg(
        F.sum(occurrences).alias("row_count"),
        F.sum(occurrences - 1).alias("repeated_rows"),
        *(
            F.sum(when(is_valid, 0).otherwise(occurrences)).alias(name)
            for name, is_valid in checks.items()
        ),
    )
