"""Check that operators that sort large groups in chunks match a full sort of each group."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, desc, when

from feedgauge.operators.engagement import user_sessions
from feedgauge.operators.histograms import histogram
from feedgauge.relational.asof import time_to_nearest
from feedgauge.relational.ranking import exact_median, top_per_group
from feedgauge.relational.skew import split_hot_keys
from tests.builders import at, frame, like, logs, message, view
from tests.compare import assert_rows


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("hot_rows", [120, 10**6], ids=["with_a_hot_key", "without"])
def test_time_to_nearest_matches_brute_force(spark, forward, strict, hot_rows):
    rng = random.Random(2)
    times = [
        datetime(1970, 1, 1) + timedelta(minutes=5 * step) for step in range(-30, 30)
    ]
    events = [
        (rng.choice([None, None, 1, 2, 3]), rng.choice(times), rng.random() < 0.6)
        for _ in range(200)
    ]
    expected = []
    for (key, time), probe_count in Counter(
        (key, time) for key, time, is_probe in events if is_probe
    ).items():
        gaps = [
            ts - time if forward else time - ts
            for k, ts, is_probe in events
            if k == key and not is_probe
        ]
        micros = [gap // timedelta(microseconds=1) for gap in gaps]
        expected.append(
            (
                key,
                time,
                min((gap for gap in micros if gap >= strict), default=None),
                probe_count,
            )
        )
    events_df = frame(spark, events, "key int, event_time timestamp, seeks boolean")
    result_df = time_to_nearest(
        events_df, ["key"], col("seeks"), forward, strict, hot_rows
    )
    assert_rows(
        result_df.groupBy("key", "event_time", "micros").sum("probes"), expected
    )


def test_split_hot_keys_routes_each_row_exactly_once(spark):
    df = spark.range(30_000).withColumn("key", when(col("id") % 3 > 0, col("id")))
    regular_df, hot_df = split_hot_keys(df, ["key"], limit=5000)
    assert (
        regular_df.count(),
        hot_df.count(),
        hot_df.where("key IS NULL").count(),
    ) == (20_000, 10_000, 10_000)


def test_exact_median_with_ties_negatives_and_nulls(spark):
    rng = random.Random(4)
    choices = [-1e9, -2.5, 0.0, 1e-9, 3.0, 3.0001, 3.0002, 7e12]
    groups = {size: rng.choices(choices, k=size) for size in range(1, 25)}
    counts = [
        (key, *entry)
        for key, values in groups.items()
        for entry in [*Counter(values).items(), (None, 9)]
    ]
    medians_df = exact_median(
        frame(spark, counts, "key int, value double, n long"), ["key"], "value", "n"
    )
    assert_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


@pytest.mark.parametrize("n", [3, 1500])
def test_top_per_group_with_small_and_large_n(spark, n):
    df = spark.range(4000).withColumn("big", col("id") >= 2)
    expected = [
        (1, False, 1),
        (0, False, 2),
        *((4000 - rank, True, rank) for rank in range(1, n + 1)),
    ]
    assert_rows(top_per_group(df, ["big"], [desc("id")], n, "rank"), expected)


def test_session_ends_only_when_inactivity_gap_is_exceeded(spark):
    rows = [
        view(1, "06-12 23:40"),
        message(1, 2, "06-13 00:10"),
        like(1, "06-13 00:40:00.000001"),
    ]
    last_ts = at("06-13 00:40:00.000001")
    expected = [
        (1, at("06-12 23:40"), at("06-13 00:10"), 2, 1, 0, 1),
        (1, last_ts, last_ts, 1, 0, 1, 0),
    ]
    assert_rows(user_sessions(*logs(spark, rows)), expected)


def test_histogram_includes_upper_bound_and_skips_null_and_non_finite_values(spark):
    df = frame(
        spark, zip([0.0, 1.0, 4.0, 4.0, None, float("nan"), float("-inf")]), "x double"
    )
    assert_rows(
        histogram(df, "x", 4), [(0, 0, 1, 1), (1, 1, 2, 1), (2, 2, 3, 0), (3, 3, 4, 2)]
    )


def test_histogram_widens_range_for_constant_group(spark):
    df = frame(spark, [(None, 3), (None, 3)], "key string, x int")
    assert_rows(
        histogram(df, "x", 2, ["key"]), [(None, 0, 2.5, 3.0, 0), (None, 1, 3.0, 3.5, 2)]
    )
