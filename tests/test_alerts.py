"""Tests for the alert rule and its input metrics."""

from datetime import timedelta

from feedgauge.operators import alerts, monitoring
from tests.builders import at, frame, like, logs, message, view
from tests.compare import assert_rows

# Columns: current, day-ago and week-ago values; deviation from each baseline; alert flag; direction.
ALERT_RULE_CASES = [
    (75, 100, 100, -0.25, -0.25, True, "down"),
    (76, 100, 100, -0.24, -0.24, False, None),
    (125, 100, 100, -0.2, -0.2, False, None),
    (200, 100, 100, -0.5, -0.5, True, "up"),
    (100, 50, 200, -0.5, -0.5, False, None),
    (50, 100, 60, -0.5, -1 / 6, False, None),
    (0, 100, 100, -1, -1, True, "down"),
    (5, 0, 0, -1, -1, True, "up"),
    (0, 0, 100, None, -1, False, None),
    (100, None, 50, None, -0.5, False, None),
    (None, 50, 50, None, None, False, None),
]


def test_alert_rule_edge_cases(spark):
    baselines = frame(
        spark,
        ALERT_RULE_CASES,
        "current_value double, day_value double, week_value double",
    )
    assert_rows(alerts.score_anomalies(baselines), ALERT_RULE_CASES)


def test_excludes_open_buckets_and_buckets_missing_from_one_log(spark):
    complete_bucket_events = [
        view(1, "06-14 00:00"),
        like(1, "06-14 00:14:59.999999"),
        message(2, 1, "06-14 00:05"),
    ]
    other_events = [
        view(1, "06-14 00:15"),
        view(1, "06-14 00:45"),
        message(2, 1, "06-14 00:45"),
    ]
    log_dfs = logs(spark, complete_bucket_events + other_events)
    now = at("06-14 00:50")
    first_bucket = ("00:00", 1, 1, 1, 1, 1.0, 1)
    assert_rows(
        monitoring.monitor_metrics(*log_dfs, now).drop("event_date", "bucket_ts"),
        [first_bucket],
    )
    filled = monitoring.monitor_metrics(*log_dfs, now, days=0, fill_gaps=True).drop(
        "event_date", "bucket_ts"
    )
    assert_rows(
        filled,
        [first_bucket, ("00:15", 1, 0, 0, 1, 0.0, 0), ("00:30", 0, 0, 0, 0, None, 0)],
    )


def test_bucket_width_is_configurable(spark):
    feed, _ = logs(
        spark, [view(1, "06-14 10:05"), view(2, "06-14 10:55"), view(3, "06-14 11:05")]
    )
    hourly_buckets = monitoring.feed_buckets(
        feed, at("06-14 11:50"), width=timedelta(hours=1)
    )
    assert_rows(hourly_buckets.select("hm", "users_feed"), [("10:00", 2)])


def test_gap_or_direction_change_ends_episode(spark):
    alert_rows = [
        ("10:00", "up", -0.3),
        ("10:15", "up", -0.6),
        ("10:30", "down", -0.4),
        ("11:00", "down", -0.9),
    ]
    alerts_df = frame(
        spark,
        [
            (at(f"06-14 {time}"), "likes", direction, diff, -0.5)
            for time, direction, diff in alert_rows
        ],
        "bucket_ts timestamp, metric string, direction string, diff_day double, diff_week double",
    )
    episodes = alerts.alert_episodes(alerts_df).select(
        "end_ts", "buckets", "peak_severity"
    )
    assert_rows(
        episodes,
        [
            (at("06-14 10:30"), 2, 0.5),
            (at("06-14 10:45"), 1, 0.4),
            (at("06-14 11:15"), 1, 0.5),
        ],
    )


def test_outage_alerts_fire_only_for_buckets_with_baseline_traffic(spark):
    baseline_events = [
        view(1, "06-07 00:15"),
        view(1, "06-13 00:15"),
        view(1, "06-13 00:00"),
    ]
    outages = alerts.outage_alerts(
        *logs(spark, [*baseline_events, view(1, "06-14 00:30")]),
        at("06-14 01:00"),
        days=0,
    )
    start = at("06-14 00:00")
    assert_rows(
        outages.where("log_name = 'feed'").select("bucket_ts", "is_alert", "gap_start"),
        [
            (start, False, start),
            (at("06-14 00:15"), True, start),
            (at("06-14 00:45"), False, at("06-14 00:45")),
        ],
    )
