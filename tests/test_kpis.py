"""Test daily KPIs, period-over-period changes and ad-hoc SQL."""

import pytest

from feedgauge.operators import audience, kpis
from feedgauge.operators.adhoc import query_logs
from feedgauge.operators.series import latest_snapshot, period_change
from tests.builders import day, feed_log, frame, like, logs, message, view
from tests.compare import assert_rows

TODAY = day("06-14")


def test_new_users_daily_handles_edge_cases(spark):
    seen_in_messenger = [message(1, 2, "05-25 10:00"), view(1)]
    dormant = [view(2, "03-05 23:59:59"), view(2)]
    just_within_lookback = [view(3, "03-06 00:00"), view(3)]
    two_sources = [view(4, source="ads"), message(4, 1)]
    around_midnight = [
        view(5, "06-14 00:00", source=None),
        view(6, "06-14 00:00:00.000001"),
    ]
    log_dfs = logs(
        spark,
        seen_in_messenger
        + dormant
        + just_within_lookback
        + two_sources
        + around_midnight,
    )
    assert_rows(
        kpis.new_users_daily(*log_dfs, TODAY),
        [(day("06-13"), 3, 2, 1), (TODAY, 1, 0, 0)],
    )


def test_user_inactive_for_full_lookback_counts_as_new(spark):
    log_dfs = logs(
        spark, [view(1, "03-01"), view(1, "06-08"), view(2, "03-01"), view(2, "06-09")]
    )
    assert_rows(
        audience.new_users_history(*log_dfs),
        [(day("03-01"), 2, 2, 0, 0), (day("06-09"), 1, 1, 0, 1)],
    )


def test_period_change_is_null_when_comparison_date_is_missing(spark):
    values = [
        (day("06-01"), 50),
        (day("06-06"), 0),
        (day("06-07"), 80),
        (day("06-08"), 100),
        (day("06-10"), 7),
    ]
    changes_df = period_change(
        frame(spark, values, "event_date date, likes long"), ["likes"]
    )
    expected = [
        (50, None, None),
        (0, None, None),
        (80, None, None),
        (100, 0.25, 1.0),
        (7, None, None),
    ]
    assert_rows(changes_df.select("value", "change_day", "change_week"), expected)


def test_latest_snapshot_returns_latest_row_per_segment(spark):
    series_df = frame(
        spark,
        [("a", 1, 10), ("a", 3, None), (None, 2, 30)],
        "segment string, step int, value int",
    )
    assert_rows(
        latest_snapshot(series_df, "step", ["segment"]), [("a", 3, None), (None, 2, 30)]
    )


def test_digest_uses_latest_available_date_when_yesterday_is_missing(spark):
    feed_df = feed_log(
        spark,
        [like(1, "06-08"), like(1, "06-10"), *[view(1, "06-10")] * 3, view(1, "06-14")],
    )
    report_df = kpis.feed_report(kpis.feed_headlines(feed_df, TODAY)).select(
        "event_date", "ctr_percent", "is_digest"
    )
    assert_rows(report_df, [(day("06-08"), None, False), (day("06-10"), 33.3333, True)])


def test_query_parameters_prevent_sql_injection(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1' = '1"
    log_dfs = logs(spark, [view(1), view(2, os=payload)])
    sql = "SELECT user_id, '{braces}' FROM feed_actions WHERE os = :os -- a closing comment"
    assert_rows(query_logs(*log_dfs, sql, {"os": payload}), [(2, "{braces}")])


def test_query_logs_preserves_session_temp_views_and_caches(spark):
    session = spark.newSession()
    session.range(3).createTempView("message_actions")
    feed_df, messages_df = logs(session, [message(1, 2)])
    messages_df.cache()
    assert_rows(
        query_logs(feed_df, messages_df, "SELECT receiver_id FROM message_actions;"),
        [(2,)],
    )
    assert [table.name for table in session.catalog.listTables()] == ["message_actions"]
    assert (
        session.table("message_actions").count() == 3
        and messages_df.storageLevel.useMemory
    )
    messages_df.unpersist()


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT count(*) FROM feed_actions; -- done",
        "DESCRIBE feed_actions",
        "EXPLAIN TABLE message_actions",
    ],
)
def test_query_logs_accepts_arbitrary_statements(spark, sql):
    assert query_logs(*logs(spark, [view(1)]), sql).collect()
