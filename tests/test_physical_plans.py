"""Check physical plans for regressions that give correct results on small tables but fail at scale."""

import re

import pytest

from feedgauge.models.behaviour import impressions
from feedgauge.operators.activity import daily_slices
from feedgauge.operators.attributes import revised_hours
from feedgauge.operators.kpis import app_series
from feedgauge.operators.tallies import union_logs
from feedgauge.plans import inputs
from feedgauge.plans.catalog import discover_plans
from feedgauge.relational import skew
from tests.builders import day, frame
from tests.compare import assert_rows


def executed_operators(df):
    """Execute a DataFrame and return each physical operator's description. Reused exchanges are not traversed again."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    operators = []
    while stack:
        node = stack.pop()
        operators.append(node.verboseStringWithOperatorId())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return operators


def find_table_scans(operators, table):
    return [operator for operator in operators if f"{table}.parquet" in operator]


@pytest.mark.parametrize(
    "name",
    [
        "new_users_daily",
        "kpi_period_change",
        "anomaly_backtest",
        "segment_alerts",
        "outage_alerts",
        "audience_cube",
        "cohort_retention",
        "user_sessions",
        "smoothed_ctr_users",
        "pooled_ctr_delta_test",
        "rank_sum_test",
        "cumulative_daily_test",
        "sample_ratio_check",
    ],
)
def test_plan_scans_each_log_once_and_avoids_expensive_operators(
    spark, awkward_dir, name
):
    operators = executed_operators(discover_plans()[name](spark, awkward_dir))
    assert (
        len(find_table_scans(operators, "feed_actions")) == 1
        and len(find_table_scans(operators, "message_actions")) <= 1
    )
    assert not re.search(
        "Cartesian|NestedLoop|Python|SinglePartition", "".join(operators)
    )


@pytest.mark.parametrize(
    "name", ["experiment_units", "monitor_metrics", "alert_drilldown", "adhoc_log_sql"]
)
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, name):
    (scan,) = find_table_scans(
        executed_operators(discover_plans()[name](spark, awkward_dir)), "feed_actions"
    )
    assert "GreaterThanOrEqual(event_time" in scan and "LessThan(event_time" in scan
    assert "post_id" not in scan and "loaded_at" not in scan


def test_daily_slices_prunes_user_id_from_feed_scan(spark, awkward_dir):
    (scan,) = find_table_scans(
        executed_operators(daily_slices(union_logs(*inputs.logs(spark, awkward_dir)))),
        "feed_actions",
    )
    assert "user_id" not in scan


def test_app_series_scans_feed_twice_and_messages_once_without_expand(
    spark, awkward_dir
):
    operators = executed_operators(
        app_series(*inputs.logs(spark, awkward_dir), day("06-14"))
    )
    assert [
        len(find_table_scans(operators, table))
        for table in ("feed_actions", "message_actions")
    ] == [2, 1]
    assert not any("Expand" in operator for operator in operators)


def test_views_and_likes_are_aggregated_before_sorting(spark, awkward_dir):
    bottom_up_plan = "".join(
        reversed(executed_operators(impressions(inputs.feed(spark, awkward_dir))))
    )
    assert bottom_up_plan.index("Exchange") < bottom_up_plan.index("Sort")


def test_attribute_change_detection_avoids_sort_aggregate(spark, awkward_dir):
    log_df = union_logs(*inputs.logs(spark, awkward_dir))
    assert "SortAggregate" not in "".join(
        executed_operators(revised_hours(log_df, log_df))
    )


def test_sampling_applies_group_limit_before_shuffle(spark, awkward_dir):
    operators = executed_operators(
        discover_plans()["sample_per_group"](spark, awkward_dir)
    )
    assert any(
        "WindowGroupLimit" in operator and "Partial" in operator
        for operator in operators
    )


@pytest.mark.parametrize(("limit", "salted"), [(2, False), (1, True)])
def test_lookup_join_is_salted_only_above_broadcast_threshold(
    spark, monkeypatch, limit, salted
):
    monkeypatch.setattr(skew, "_BROADCAST_ROWS", limit)
    log_df = frame(spark, [(1, 10), (1, 11), (None, 12), (3, 13)], "key int, value int")
    joined_df = skew.join_lookup(
        log_df,
        frame(spark, [(1, "a"), (2, "b"), (None, "c")], "key int, name string"),
        ["key"],
    )
    assert_rows(joined_df, [(1, 10, "a"), (1, 11, "a")])
    assert ("_salt" in "".join(executed_operators(joined_df))) == salted


def test_audit_parallelism_scales_with_log_size(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        "feedgauge.filesystem.size", lambda *_: 400 * 2**20, raising=False
    )
    session = spark.newSession()
    operators = executed_operators(
        discover_plans()["log_quality_audit"](session, awkward_dir)
    )
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\)", "".join(operators))) == {
        "50"
    }
    assert int(session.conf.get("spark.sql.files.maxPartitionBytes")) == 16 * 2**20
