"""Daily KPIs for the feed, the messenger and the app as a whole.

``as_of`` is the run date and is excluded because it is incomplete. ``days=None`` means all history.
Days without events are omitted, so that an outage is not mistaken for a true zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    bround,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from feedgauge.functions.measures import ctr, count_likes_and_views, sums
from feedgauge.functions.periods import (
    DAY,
    MICROSECOND,
    in_lookback_window,
    in_time_range,
    start_of_day,
)
from feedgauge.operators.series import latest_snapshot, period_change
from feedgauge.operators.tallies import EVENT_COUNTERS, union_logs
from feedgauge.relational.frames import distinct_values
from feedgauge.relational.skew import join_lookup
from feedgauge.scratch import materialize

# A user with no activity for this many days counts as new.
LOOKBACK_DAYS = 100
# Days older than this are settled: no more late-arriving rows are expected for them.
SETTLING_DAYS = 21

# Trend panel titles mapped to their metrics, for the app and feed reports.
APP_PANELS = {
    "Events": ("events_all",),
    "DAU": ("users", "users_ios", "users_android"),
    "New users": ("new_users", "new_users_ads", "new_users_organic"),
}
FEED_PANELS = {metric: (metric,) for metric in ("dau", "likes", "views", "ctr")}

_DIGEST_METRICS = (
    "events",
    *APP_PANELS["DAU"],
    *APP_PANELS["New users"],
    "likes",
    "views",
    "mpu",
)
_FEED_METRICS = ("dau_feed", "likes", "views", "ctr")
_MESSAGE_METRICS = ("dau_msg", "msgs", "mpu")
_PLATFORMS = {"users_ios": "iOS", "users_android": "Android"}
_NEW_USER_METRICS = ("new_users", "new_users_organic", "new_users_ads")


def feed_headlines(
    feed: DataFrame, as_of: date, days: int | None = 7, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``dau``, ``likes``, ``views`` and ``ctr`` per day and segment."""
    grouped = feed.where(in_lookback_window(as_of, days)).groupBy(*by, "event_date")
    counts = grouped.agg(
        count_distinct("user_id").alias("dau"), *count_likes_and_views()
    )
    return counts.withColumn("ctr", ctr())


def feed_kpis_daily(feed: DataFrame, as_of: date, days: int | None = 8) -> DataFrame:
    """Compute daily active users, likes, views, their sum ``events``, distinct posts, likes per user and CTR."""
    counts = (
        feed.where(in_lookback_window(as_of, days))
        .groupBy("event_date")
        .agg(
            count_distinct("user_id").alias("dau_feed"),
            count_distinct("post_id").alias("posts"),
            *count_likes_and_views(),
        )
    )
    return counts.select(
        "event_date",
        "dau_feed",
        "likes",
        "views",
        (col("likes") + col("views")).alias("events"),
        "posts",
        try_divide("likes", "dau_feed").alias("lpu"),
        ctr().alias("ctr"),
    )


def message_kpis_daily(
    messages: DataFrame, as_of: date, days: int | None = 8, by: Sequence[str] = ()
) -> DataFrame:
    """Compute distinct senders (``dau_msg``), messages (``msgs``) and their ratio (``mpu``) per day and segment."""
    return (
        messages.where(in_lookback_window(as_of, days))
        .groupBy(*by, "event_date")
        .agg(count_distinct("user_id").alias("dau_msg"), count("*").alias("msgs"))
        .withColumn("mpu", try_divide("msgs", "dau_msg"))
    )


def active_users_daily(
    feed: DataFrame, messages: DataFrame, as_of: date, days: int | None = 8
) -> DataFrame:
    """Count daily active users of either product, in total and per platform. A user can be on both platforms."""
    return (
        union_logs(feed, messages)
        .where(in_lookback_window(as_of, days))
        .groupBy("event_date", "user_id")
        .agg(*_platform_flags())
        .groupBy("event_date")
        .agg(
            count("*").alias("users"),
            *(count_if(name).alias(name) for name in _PLATFORMS),
        )
    )


def first_seen(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each user's ``start_date``: their first day in either log within the lookback window."""
    recent_events = _get_lookback_events(feed, messages, as_of, lookback_days)
    return recent_events.groupBy("user_id").agg(F.min("event_date").alias("start_date"))


def new_user_counts() -> list[Column]:
    """Return count aggregates over distinct (new user, source) rows. A user with two sources counts twice."""
    return [
        count("*").alias("new_users"),
        count_if(col("source") == "organic").alias("new_users_organic"),
        count_if(col("source") == "ads").alias("new_users_ads"),
    ]


def new_users_daily(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    days: int = 8,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count users on their ``first_seen`` date, in total and by acquisition source.

    A source appears on a user's first day if and only if its earliest date for that user is that day, so one
    scan of the lookback window is enough and no join back to the logs is needed.
    """
    recent_events = _get_lookback_events(feed, messages, as_of, lookback_days)
    return (
        recent_events.groupBy("user_id", "source")
        .agg(F.min("event_date").alias("event_date"))
        .withColumn(
            "start_date", F.min("event_date").over(Window.partitionBy("user_id"))
        )
        .where(
            (col("event_date") == col("start_date"))
            & (col("start_date") >= as_of - days * DAY)
        )
        .groupBy("event_date")
        .agg(*new_user_counts())
    )


def app_series(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    days: int = 8,
    settled_users: DataFrame | None = None,
) -> DataFrame:
    """Build a wide table of the four daily series plus ``events_all``, with nulls where a series lacks a day.

    All user metrics come from one aggregation of both logs; only distinct posts need a separate, narrow scan.
    If ``settled_users`` (the active users per settled ``event_date``) is given, logs for those days are not read.
    """
    per_user = _aggregate_user_days(
        _build_report_counts(feed, messages, as_of, days, settled_users), as_of, days
    )
    totals = per_user.groupBy("event_date").agg(
        count("*").alias("users"),
        count_if(col("feed_rows") > 0).alias("dau_feed"),
        count_if(col("messages") > 0).alias("dau_msg"),
        F.sum("messages").alias("msgs"),
        *sums("likes", "views"),
        *(count_if(name).alias(name) for name in _PLATFORMS),
        *(
            F.sum(when(col("is_new"), col(name))).alias(name)
            for name in _NEW_USER_METRICS
        ),
    )
    posts = (
        feed.where(in_lookback_window(as_of, days))
        .groupBy("event_date")
        .agg(count_distinct("post_id").alias("posts"))
    )
    derived_metrics = {
        "events": col("likes") + col("views"),
        "lpu": try_divide("likes", "dau_feed"),
        "ctr": ctr(),
        "mpu": try_divide("msgs", "dau_msg"),
    }

    def mask_missing_days(user_count_column: str, *metrics: str) -> list[Column]:
        has_data = (col(user_count_column) > 0) & (col("event_date") < as_of)
        return [
            when(has_data, col(name)).alias(name)
            for name in (user_count_column, *metrics)
        ]

    daily_metrics = totals.join(posts, "event_date", "left").withColumns(
        derived_metrics
    )
    return daily_metrics.select(
        "event_date",
        *mask_missing_days(
            "dau_feed", "likes", "views", "events", "posts", "lpu", "ctr"
        ),
        *mask_missing_days(*_MESSAGE_METRICS),
        *_NEW_USER_METRICS,
        *mask_missing_days("users", *_PLATFORMS),
    ).withColumn("events_all", col("events") + col("msgs"))


def app_overview_daily(series: DataFrame) -> DataFrame:
    """Filter ``app_series`` to days with feed events, messages and at least one new user."""
    return series.dropna(subset=["dau_feed", "dau_msg", "new_users"])


def app_digest(series: DataFrame, report_date: date) -> DataFrame:
    """Return one day's ten headline KPIs from ``app_series``, with period changes for all but ``events``."""
    report_date_df = series.sparkSession.range(1).select(
        lit(report_date).alias("event_date")
    )
    daily_metrics = series.join(report_date_df, "event_date", "full").withColumn(
        "events", col("events_all")
    )
    include_change = col("metric") != "events"
    return (
        period_change(daily_metrics, _DIGEST_METRICS)
        .where(col("event_date") == report_date)
        .withColumns(
            {
                name: when(include_change, col(name))
                for name in ("change_day", "change_week")
            }
        )
        .withColumnRenamed("event_date", "report_date")
    )


def feed_report(headlines: DataFrame) -> DataFrame:
    """Add CTR as a percentage to ``feed_headlines`` and flag the latest day as the digest."""
    latest = latest_snapshot(headlines, "event_date").select(
        "event_date", lit(True).alias("is_digest")
    )
    with_ctr_percent = headlines.withColumn("ctr_percent", bround("ctr", 6) * 100)
    return with_ctr_percent.join(latest, "event_date", "left").fillna(
        False, "is_digest"
    )


def kpi_period_change(
    feed: DataFrame, messages: DataFrame, as_of: date, by: Sequence[str] = ()
) -> DataFrame:
    """Compute day-over-day and week-over-week changes in both products' daily KPIs, per segment."""
    feed_kpis = feed_headlines(feed, as_of, None, by).withColumnRenamed(
        "dau", "dau_feed"
    )
    message_kpis = message_kpis_daily(messages, as_of, None, by)
    feed_changes = period_change(feed_kpis, _FEED_METRICS, by)
    return feed_changes.unionByName(period_change(message_kpis, _MESSAGE_METRICS, by))


def segment_freshness(feed: DataFrame, as_of: date, by: Sequence[str]) -> DataFrame:
    """Return each segment's latest ``feed_headlines``, with its lag behind yesterday as ``days_stale``.

    The latest dates are computed first, so that distinct users are only counted for those dates.
    """
    # Struct equality is null-safe for fields, so this join key also matches segments with null values.
    events = feed.where(in_lookback_window(as_of)).withColumn("segment", struct(*by))
    latest = events.groupBy(*by).agg(F.max("event_date").alias("event_date"))
    latest = materialize(
        latest.select(struct(*by).alias("segment"), "event_date"), "latest-days"
    )
    candidates = events.where(
        col("event_date").isin(distinct_values(latest, "event_date"))
    )
    latest_kpis = feed_headlines(
        join_lookup(candidates, latest, latest.columns), as_of, None, by
    )
    return latest_kpis.withColumn(
        "days_stale", datediff(lit(as_of - DAY), "event_date")
    )


def _platform_flags() -> list[Column]:
    return [bool_or(col("os") == os).alias(name) for name, os in _PLATFORMS.items()]


def _build_report_counts(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    days: int,
    settled_users: DataFrame | None,
) -> DataFrame:
    """Return event counts for the report window, and at least one row per user and day for the earlier lookback."""
    if settled_users is None:
        return _get_lookback_events(feed, messages, as_of, max(days, LOOKBACK_DAYS))
    scan_days = max(days, SETTLING_DAYS)
    in_settled_range = col("event_date").between(
        as_of - LOOKBACK_DAYS * DAY, as_of - (scan_days + 1) * DAY
    )
    recent_events = _get_lookback_events(feed, messages, as_of, scan_days)
    return recent_events.unionByName(
        settled_users.where(in_settled_range), allowMissingColumns=True
    )


def _aggregate_user_days(event_counts: DataFrame, as_of: date, days: int) -> DataFrame:
    """Aggregate event counts, platform flags, source counts and ``is_new`` per user and report day.

    Earlier days only establish that a user is not new, so they are collapsed into one date before the shuffle.
    """
    report_start = as_of - days * DAY
    day = col("event_date")
    start_date = F.min(when(day >= as_of - LOOKBACK_DAYS * DAY, day)).over(
        Window.partitionBy("user_id")
    )
    return (
        event_counts.groupBy(
            "user_id",
            greatest(day, lit(report_start - DAY)).alias("event_date"),
            "source",
        )
        .agg(*sums(*EVENT_COUNTERS), *_platform_flags())
        .repartition("user_id")
        .groupBy("user_id", "event_date")
        .agg(
            *sums(*EVENT_COUNTERS),
            *(bool_or(name).alias(name) for name in _PLATFORMS),
            *new_user_counts(),
        )
        .withColumn("is_new", day == start_date)
        .where(day >= report_start)
    )


def _get_lookback_events(
    feed: DataFrame, messages: DataFrame, as_of: date, days: int
) -> DataFrame:
    # Both bounds are inclusive, so an event at exactly midnight on the run date counts.
    end = start_of_day(as_of)
    return union_logs(feed, messages).where(
        in_time_range(end - days * DAY, end + MICROSECOND)
    )
