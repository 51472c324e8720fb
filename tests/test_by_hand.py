"""Tests for plans on small logs, with expected results computed by hand independently of any SQL."""

import math

import pytest

from feedgauge.experiments.design import check_split_independence
from feedgauge.experiments.units import compute_group_sizes
from feedgauge.plans.catalog import discover_plans
from tests.awkward import write_tables
from tests.builders import at, day, frame, like, message, units, view
from tests.compare import assert_rows, md5_group

WEEK_AGO, YESTERDAY = day("06-06"), day("06-13")
FROM_ADS = {"post_id": 2, "os": "Android", "source": "ads"}

# One active user a week ago, none the day before yesterday, and three yesterday.
AUDIENCE = [
    *(view(1, "06-06 10:00"), like(1, "06-06 10:01"), message(1, 2, "06-06 10:03")),
    *(
        view(1),
        view(1),
        view(
            1, post_id=None, os="Android", action="share", loaded_at=at("06-13 13:00")
        ),
    ),
    *(
        view(2, **FROM_ADS),
        like(2, **FROM_ADS),
        message(3, 1),
        message(3, None),
        message(1, 1),
    ),
]
# Views fall from four to three, which is exactly the alert threshold.
DROP = [
    row
    for time, views in (("06-07 19:30", 4), ("06-13 19:30", 4), ("06-14 19:30", 3))
    for row in (*[view(1, time)] * views, message(1, 2, time))
]
# Two users per group. The last two entries fall in the pre-experiment week.
EXPERIMENT = [
    action(user, time, exp_group=group)
    for group, user, time, likes, views in [
        *(
            (1, 1, "06-01", 0, 2),
            (1, 2, "06-01", 2, 2),
            (2, 3, "06-01", 1, 4),
            (2, 4, "06-02", 4, 4),
        ),
        *((1, 2, "05-25", 1, 4), (2, 4, "05-25", 1, 0)),
    ]
    for action in [like] * likes + [view] * views
]
FIRST_DAY_ONLY = {"start_date": day("06-01"), "end_date": day("06-01")}
PLAN = {
    "experiment_id": 1,
    "salt": "a",
    "n_groups": 2,
    "control_group": 1,
    "treatment_group": 2,
    **FIRST_DAY_ONLY,
}

# Plan name -> (input events, result filter, expected rows). Extra trailing result columns are not compared.
CASES = {
    "feed_kpis_daily": (
        AUDIENCE,
        "true",
        [(WEEK_AGO, 1, 1, 1, 2, 1, 1.0, 1.0), (YESTERDAY, 2, 1, 3, 4, 2, 0.5, 1 / 3)],
    ),
    "message_kpis_daily": (
        AUDIENCE,
        "true",
        [(WEEK_AGO, 1, 1, 1.0), (YESTERDAY, 2, 3, 1.5)],
    ),
    "active_users_daily": (
        AUDIENCE,
        "true",
        [(WEEK_AGO, 1, 1, 0), (YESTERDAY, 3, 2, 2)],
    ),
    "first_seen": (AUDIENCE, "true", [(1, WEEK_AGO), (2, YESTERDAY), (3, YESTERDAY)]),
    "app_overview_daily": (
        AUDIENCE,
        "event_date > '2023-06-06'",
        [(YESTERDAY, 2, 1, 3, 4, 2, 0.5, 1 / 3, 2, 3, 1.5, 2, 1, 1, 3, 2, 2, 7)],
    ),
    "app_report_job": (
        AUDIENCE,
        "true",
        [
            (YESTERDAY, metric, value, None, change_week)
            for metric, value, change_week in [
                *(
                    ("events", 7.0, None),
                    ("likes", 1.0, 0.0),
                    ("views", 3.0, 2.0),
                    ("mpu", 1.5, 0.5),
                ),
                *(
                    ("users", 3.0, 2.0),
                    ("users_ios", 2.0, 1.0),
                    ("users_android", 2.0, None),
                ),
                *(
                    ("new_users", 2.0, 1.0),
                    ("new_users_organic", 1.0, 0.0),
                    ("new_users_ads", 1.0, None),
                ),
            ]
        ],
    ),
    "app_trend_series": (
        AUDIENCE,
        "panel = 'Events'",
        [("Events", "events_all", WEEK_AGO, 3), ("Events", "events_all", YESTERDAY, 7)],
    ),
    "cohort_retention": (
        AUDIENCE,
        "source = 'organic'",
        [
            (cohort, "organic", age, 1, 1, 1.0)
            for cohort, age in ((WEEK_AGO, 0), (WEEK_AGO, 7), (YESTERDAY, 0))
        ],
    ),
    "activation_funnel": (
        AUDIENCE,
        "viewed > 0",
        [
            (WEEK_AGO, "organic", 1, 1, 1, 1, 180.0),
            (YESTERDAY, "ads", 1, 1, 1, 0, None),
        ],
    ),
    "rolling_active_users": (
        AUDIENCE,
        "event_date >= '2023-06-12'",
        [(day("06-12"), 0, 1, 1, 0.0), (YESTERDAY, 3, 3, 3, 1.0)],
    ),
    "audience_cube": (
        AUDIENCE,
        "event_date > '2023-06-06' AND dimensions IN ('all', 'os')",
        [
            (YESTERDAY, "all", None, None, None, 3, 1, 3, 3),
            (YESTERDAY, "os", None, "iOS", None, 2, 0, 2, 3),
            (YESTERDAY, "os", None, "Android", None, 2, 1, 1, 0),
        ],
    ),
    "top_posts_daily": (
        AUDIENCE,
        "event_date > '2023-06-06'",
        [(YESTERDAY, 1, 1, 2, 1, 0, 0.0), (YESTERDAY, 2, 2, 1, 1, 1, 1.0)],
    ),
    "log_quality_audit": (
        AUDIENCE,
        "event_date > '2023-06-06'",
        [
            ("feed", YESTERDAY, 5, 1, 1, 1, 0, 0, 0, 0, 0),
            ("messages", YESTERDAY, 3, 0, 1, 0, 0, 0, 0, 0, 0),
        ],
    ),
    "bucket_completeness": (
        AUDIENCE,
        "row_count = 5",
        [("feed", at("06-13 12:00"), 5, 4, 4, 5, 5, 3600.0)],
    ),
    "alert_day_overlay": (
        DROP,
        "metric = 'views'",
        [("views", "19:30", 3.0, 4.0, 4.0)],
    ),
    "alert_drilldown": (
        DROP,
        "dimension = 'gender'",
        [
            ("views", "gender", "male", 3, 4, 4, -1.0, 1.0),
            ("messages", "gender", "male", 1, 1, 1, 0.0, None),
        ],
    ),
    "alert_threshold_sweep": (
        DROP,
        "alerts > 0",
        [("views", percent, 1, 1, 1) for percent in (10, 15, 20, 25)],
    ),
    "segment_alerts": (
        DROP,
        "dimension = 'os'",
        [("os", "iOS", at("06-14 19:30"), "views", 3.0, -0.25, -0.25, "down")],
    ),
    # The control group's CTR is 3/8 over all dates and 1/2 within the experiment period.
    "linearized_likes_users": (
        EXPERIMENT,
        "user_id % 2 = 0",
        [(1, 2, 1, 2, 2, 1.25, 1.0), (2, 4, 1, 4, 4, 2.5, 2.0)],
    ),
    "cuped_test": (
        EXPERIMENT,
        "group_a = 1",
        [(1, 2, 2.5, 2, 2, 1.0, 2.5, -math.sqrt(18), 2.0, 1 - math.sqrt(0.9))],
    ),
    "pooled_ctr_delta_test": (
        EXPERIMENT,
        "group_a = 1",
        [(1, 2, 2, 2, 0.5, 0.625, 0.5, 0.375, -0.2, math.erfc(0.2 / math.sqrt(2)))],
    ),
    "cumulative_daily_test": (
        EXPERIMENT,
        "group_a = 1 AND through_date IN ('2023-06-01', '2023-06-06')",
        [
            (1, 2, day("06-01"), 2, 1, 0.5, 0.25, None),
            (1, 2, day("06-06"), 2, 2, 0.5, 0.625, -0.2),
        ],
    ),
    "sample_ratio_check": (
        EXPERIMENT,
        "true",
        [(1, 2, 1, 0, 1 / 3, math.erfc(math.sqrt(1 / 6)))],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_plan_matches_hand_computed_results(spark, tmp_path, name):
    events, condition, expected = CASES[name]
    feed, messages = (
        [row for row in events if ("action" in row) == in_feed]
        for in_feed in (True, False)
    )
    data_dir = write_tables(
        tmp_path, feed_actions=feed, message_actions=messages, experiment_plans=[PLAN]
    )
    result = discover_plans()[name](spark, data_dir).where(condition)
    assert_rows(
        result.select(result.columns[: len(expected[0])]), expected, tolerance=1e-7
    )


def test_unit_without_views_counts_toward_group_size_but_has_no_ctr(spark):
    sizes = compute_group_sizes(
        units(spark, {0: [(1, 2), (1, 0)], 1: [(0, 5)], None: [(1, 1)]})
    )
    assert_rows(sizes.select("exp_group", "user_id", "ctr"), [(0, 2, 1), (1, 1, 1)])


def test_many_splits_with_same_salt_are_pairwise_dependent(spark):
    assert {md5_group(user, "same", 2) for user in range(4)} == {0, 1}
    plans = frame(
        spark,
        [(n, "same", 2) for n in range(1001)],
        "experiment_id long, salt string, n_groups int",
    )
    result = check_split_independence(spark.range(4).toDF("user_id"), plans).where(
        "experiment_a < experiment_b"
    )
    assert_rows(
        result.groupBy("users", "chi_square", "dof", "cramers_v").count(),
        [(4, 4.0, 1, 1.0, 500_500)],
    )
