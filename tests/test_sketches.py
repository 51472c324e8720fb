"""Test that sketch estimates are within their documented error bounds of the exact results."""

import pytest

from feedgauge.plans import audience, audience_sql, experiments
from tests.compare import database, collect_rows


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimates, exact_counts, slack):
    for estimate, exact in zip(estimates, exact_counts, strict=True):
        assert abs(estimate - exact) <= (max(0.05 * exact, slack) if exact else 0)


def test_approx_active_users_within_tolerance(spark, folder):
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(audience.approx_active_users(spark, folder))
    }
    exact_sql = f"""
        SELECT event_date, platform, count(DISTINCT user_id) FILTER (event_date = day),
               count(DISTINCT user_id) FILTER (event_date - day < 7), count(DISTINCT user_id)
        FROM (SELECT event_date, unnest(['all', 'iOS', 'Android']) AS platform
              FROM ({audience_sql.ROLLING_ACTIVE_USERS}))
        LEFT JOIN (SELECT DISTINCT user_id, event_time::DATE AS day, unnest(['all', os]) AS seen_on
                   FROM (FROM feed_actions UNION ALL BY NAME FROM message_actions))
          ON seen_on = platform AND event_date - day BETWEEN 0 AND 29
        GROUP BY event_date, platform
    """
    for day, platform, *counts in database(folder).execute(exact_sql).fetchall():
        assert_estimates_close(estimates.pop((day, platform)), counts, slack=2)
    assert not estimates


def test_approx_post_reach_within_tolerance(spark, folder):
    exact_sql = """
        SELECT post_id, count(*) FILTER (action = 'view'), count(*) FILTER (action = 'like'),
               count(DISTINCT user_id) FILTER (action = 'view'), count(DISTINCT user_id) FILTER (action = 'like')
        FROM feed_actions WHERE post_id NOTNULL AND action IN ('view', 'like') GROUP BY ALL ORDER BY ALL
    """
    estimates = collect_rows(audience.approx_post_reach(spark, folder))
    for estimate, counts in zip(
        estimates, database(folder).execute(exact_sql).fetchall(), strict=True
    ):
        assert estimate[:3] == counts[:3]
        assert_estimates_close(estimate[3:], counts[3:], slack=1)


def test_approx_heavy_keys_within_tolerance(spark, folder):
    exact_sql = """
        SELECT kind, id, count(*), sum(count(*)) OVER (PARTITION BY kind)
        FROM (SELECT unnest(['feed_user', 'post']) AS kind, unnest([user_id, post_id]) AS id FROM feed_actions
              UNION ALL
              SELECT unnest(['sender', 'receiver']), unnest([user_id, receiver_id]) FROM message_actions)
        WHERE id NOTNULL GROUP BY kind, id
    """
    heavy_keys = {
        row[:2]: row[2:]
        for row in collect_rows(audience.approx_heavy_keys(spark, folder))
    }
    for kind, key, count, total in database(folder).execute(exact_sql).fetchall():
        if (kind, key) in heavy_keys:
            estimate, reported_total = heavy_keys.pop((kind, key))
            assert (
                reported_total == total
                and count >= 0.004 * total
                and abs(estimate - count) <= 0.001 * total
            )
        else:
            assert count < 0.005 * total
    assert not heavy_keys


def test_approx_user_quantiles_within_tolerance(spark, folder):
    units = experiments.experiment_units(spark, folder).toPandas()
    samples = (
        units.melt("exp_group", ["likes", "views", "ctr"])
        .dropna()
        .groupby(["exp_group", "variable"])
        .value
    )
    estimates = collect_rows(experiments.approx_user_quantiles(spark, folder))
    assert len(estimates) == 6 * len(samples)
    for group, metric, percentile, size, estimate in estimates:
        values = samples.get_group((group, metric))
        assert size == len(values) and estimate in set(values)
        assert (
            (values < estimate).mean() - 0.005
            <= percentile / 100
            <= (values <= estimate).mean() + 0.005
        )
