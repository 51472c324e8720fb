"""Tests for daily activity and dimension slices against hand-computed results for one day."""

import pytest

from feedgauge.operators import activity
from feedgauge.operators.tallies import union_logs
from tests.builders import day, like, logs, message, view
from tests.compare import assert_rows, collect_rows

TODAY = day("06-14")
ANDROID = {"os": "Android"}

# User 3 only sends and user 4 only receives. User 1 sends from two platforms.
EVENTS = [
    *(view(1), view(1), like(1), view(3, **ANDROID)),
    *(message(1, 2), message(1, 2), message(1, 4, **ANDROID), message(3, 2, **ANDROID)),
    message(2, 1, gender=1, age=30, **ANDROID),
]
SLICES = [
    ("gender", "male", 3, 1, 2, 3, 2, 2),
    ("gender", "female", 0, 0, 3, 1, 1, 2),
    ("age", "20", 3, 1, 2, 3, 2, 2),
    ("age", "30", 0, 0, 3, 1, 1, 2),
    ("os", "iOS", 2, 1, 1, 2, 1, 1),
    ("os", "Android", 1, 0, 4, 2, 2, 3),
]


def message_profiles(messages, how="inner"):
    sent = activity.messages_sent_daily(messages, TODAY)
    received = activity.messages_received_daily(messages, TODAY)
    return activity.message_profiles(sent, received, how)


def test_daily_slices_from_raw_logs(spark):
    assert_rows(
        activity.daily_slices(union_logs(*logs(spark, EVENTS))).drop("event_date"),
        SLICES,
    )


def test_slices_from_user_table_count_only_previous_day(spark):
    other_days = [
        view(1, "06-12 23:59:59.999999"),
        view(1, "06-14 00:00"),
        message(4, 3, "06-14 00:00"),
    ]
    feed, messages = logs(spark, EVENTS + other_days)
    users = activity.user_activity_daily(
        activity.feed_user_daily(feed, TODAY), message_profiles(messages)
    )
    assert_rows(activity.dimension_slices(users).drop("event_date"), SLICES)
    assert_rows(activity.slice_by(users, "os").drop("event_date"), SLICES[4:])


@pytest.mark.parametrize(("how", "senders"), [("inner", {1, 2}), ("left", {1, 2, 3})])
def test_join_type_controls_whether_send_only_users_are_kept(spark, how, senders):
    assert {
        user
        for (user,) in collect_rows(
            message_profiles(logs(spark, EVENTS)[1], how), "user_id"
        )
    } == senders


def test_feed_and_message_join_is_null_safe(spark):
    null_attributes = {"os": None, "gender": None, "age": None}
    feed, messages = logs(
        spark, [view(1, **null_attributes), message(1, 1, **null_attributes)]
    )
    users = activity.user_activity_daily(
        activity.feed_user_daily(feed, TODAY), message_profiles(messages)
    )
    assert_rows(users, [(day("06-13"), 1, None, "female", None, 1, 0, 1, 1, 1, 1)])


def test_message_with_null_receiver_counts_only_as_sent(spark):
    _, messages = logs(spark, [message(1, None), message(1, 2), message(1, 2)])
    assert_rows(
        activity.message_user_daily(messages).drop("event_date"),
        [(1, 3, 1, 0, 0), (2, 0, 0, 2, 1)],
    )
