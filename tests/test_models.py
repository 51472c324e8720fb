"""Test ML models for holdout accuracy, detection of injected effects and absence of temporal data leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, when, xxhash64

from feedgauge.experiments.units import experiment_units
from feedgauge.models import (
    anomalies,
    behaviour,
    embedding,
    fitting,
    recommendations,
    seasonality,
    similarity,
    uplift,
)
from feedgauge.plans import inputs, models
from feedgauge.plans.settings import MODEL_CUTOFF, TEST_WEEK
from tests.builders import at, feed_log, frame, like, logs, message, view
from tests.compare import assert_matches_sql, assert_rows, database, collect_rows
from tests.costs import count_shuffled_rows


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def posts_liked(data_dir, condition):
    posts_by_user = defaultdict(set)
    query = f"SELECT user_id, post_id FROM feed_actions WHERE action = 'like' AND post_id NOTNULL AND {condition}"
    for user, post in database(data_dir).execute(query).fetchall():
        posts_by_user[user].add(post)
    return posts_by_user


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    pdf = models.bucket_forecast(spark, data_dir).toPandas()
    mae = (
        pdf[["forecast", "week_ago"]]
        .sub(pdf.actual, axis=0)
        .abs()
        .groupby(pdf.metric)
        .mean()
    )
    assert len(pdf) == 3 * 7 * 96 and (pdf.forecast >= 0).all()
    assert (mae.forecast / mae.week_ago).mean() < 0.95


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    log_dfs = inputs.logs(spark, awkward_dir)
    train_dfs = [log_df.where(col("event_date") < MODEL_CUTOFF) for log_df in log_dfs]
    full_df, past_df = (
        seasonality.bucket_forecast(*dfs, MODEL_CUTOFF).drop("actual")
        for dfs in (log_dfs, train_dfs)
    )
    assert_rows(full_df, collect_rows(past_df))


def test_anomaly_scores_flag_missing_likes_and_outage_but_not_daily_peak(spark):
    rng, rows = random.Random(3), []
    missing_likes_ts = at("06-10 12:00")
    outage_ts = at("06-11 18:30")
    for step in range(14 * 96):
        time = at("05-31 00:00") + step * timedelta(minutes=15)
        traffic_multiplier = 9 if step % 96 == 80 else 3 if time.hour >= 10 else 1
        for user in range(
            sum(rng.random() < 0.3 for _ in range(40 * traffic_multiplier))
        ):
            rows.append(view(user, time))
            rows += [like(user, time)] * (
                rng.random() < 0.6 and time != missing_likes_ts
            )
            rows += [message(user, 0, time)] * (
                rng.random() < 0.6 and time != outage_ts
            )
    scores_df = anomalies.learned_anomaly_scores(*logs(spark, rows), at("06-14 00:00"))
    top_rows = scores_df.orderBy(desc("score")).limit(2).orderBy("bucket_ts").collect()
    assert [(row.bucket_ts, row.direction) for row in top_rows] == [
        (missing_likes_ts, "down"),
        (outage_ts, "down"),
    ]
    assert top_rows[0].top_metric in ("ctr", "likes") and top_rows[1].top_metric in (
        "messages",
        "users_messages",
    )
    assert scores_df.where("p_value < 0.001").count() < 10


def test_anomaly_scores_flag_every_bucket_of_long_and_ongoing_outages(spark):
    active_days = (*range(8), *range(28, 31))
    times = [
        at("05-01") + timedelta(days, minutes=15 * bucket)
        for days in active_days
        for bucket in range(96)
    ]
    rows = [
        row
        for time in times
        for user in range(4)
        for row in (view(user, time), message(user, 0, time))
    ]
    scores = anomalies.learned_anomaly_scores(
        *logs(spark, rows), at("06-10 00:05")
    ).toPandas()
    assert len(scores) == 40 * 96
    assert ((scores.p_value < 0.001) == ~scores.bucket_ts.isin(times)).all()


def test_regression_fits_small_scale_features(spark):
    examples = [(0.004, True), (-0.004, False)] * 3 + [(0.004, False), (-0.004, True)]
    df = frame(spark, examples, "x double, y boolean")
    predictions_df = df.select(
        "x", fitting.fit_probability(df, ["x"], "y", penalty=1e-14)
    ).distinct()
    assert_rows(predictions_df, [(-0.004, 0.25), (0.004, 0.75)], tolerance=1e-4)


def test_clustering_converges_on_full_data_from_small_seed_sample(spark, monkeypatch):
    monkeypatch.setattr(fitting, "_SEEDING_POINTS", 3)
    df = frame(
        spark, [(n, 1, float(n)) for n in range(200)], "key long, weight long, x double"
    )
    sizes = collect_rows(
        df.groupBy(fitting.fit_clusters(df, ["x"], 2, restarts=1, seed=1)).count(),
        "count",
    )
    assert len(sizes) == 2 and sizes[0][0] >= 99


def test_user_ids_with_hash_collision_get_distinct_embeddings(spark):
    ids_df = spark.range(300_000).select(xxhash64("id").alias("id"))
    id_a, id_b = (
        ids_df.groupBy(F.hash("id"))
        .agg(collect_list("id").alias("ids"))
        .where("size(ids) = 2")
        .first()
        .ids
    )
    posts_by_group = {(id_a, 1, 2): (10, 11, 12), (id_b, 3, 4): (20, 21)}
    likes = [
        (user, post)
        for users, posts in posts_by_group.items()
        for user in users
        for post in posts
    ]
    result_df = embedding.compute_user_embeddings(
        frame(spark, likes, "user_id long, post_id long"), ["x", "y", "z"], 1, 0.01
    )
    user_vectors = {user: np.array(vector) for user, *vector in result_df.collect()}
    assert [
        user_vectors[id_a] @ user_vectors[user] for user in (1, id_b)
    ] == pytest.approx([1, 0], abs=1e-6)


def test_impressions_preaggregate_hot_key_before_single_shuffle(spark, monkeypatch):
    monkeypatch.setattr(behaviour, "_ROWS_PER_PAIR", 2000, raising=False)
    feed_df = feed_log(
        spark, [*map(view, range(1000)), *[like(0, "06-13 13:00")] * 5000]
    )
    expected = [(user, None if user else at("06-13 13:00")) for user in range(1000)]

    def assert_impressions():
        assert_rows(
            behaviour.impressions(feed_df).select("user_id", "liked_at"), expected
        )

    assert count_shuffled_rows(spark, assert_impressions) < 1500


def test_like_propensity_outperforms_baseline_on_holdout_views(spark, data_dir):
    pdf = models.like_propensity(spark, data_dir).toPandas()
    assert pdf.probability.between(0, 1, inclusive="neither").all()
    assert area_under_curve(pdf.liked, pdf.probability) > 0.6
    assert log_loss(pdf.liked, pdf.probability) < log_loss(pdf.liked, pdf.liked.mean())


def test_like_propensity_scores_new_views_without_label_leakage(spark, awkward_dir):
    feed_df = inputs.feed(spark, awkward_dir)
    predictions_df = behaviour.like_propensity(feed_df, MODEL_CUTOFF)
    labels_sql = """
        SELECT user_id, post_id, bool_or(action = 'like') AS liked FROM feed_actions WHERE post_id NOTNULL
        GROUP BY ALL HAVING min(event_time) FILTER (action = 'view') >= '2023-06-07'
    """
    assert_matches_sql(predictions_df.drop("probability"), labels_sql, awkward_dir)
    masked_df = behaviour.like_propensity(
        feed_df.where("action = 'view' OR event_date < '2023-06-07'"), MODEL_CUTOFF
    )
    assert_rows(masked_df.drop("liked"), collect_rows(predictions_df.drop("liked")))


def test_return_model_outperforms_baselines_on_holdout_week(spark, data_dir):
    pdf = models.user_return_model(spark, data_dir).toPandas()
    assert area_under_curve(pdf.returned, pdf.probability) > area_under_curve(
        pdf.returned, -pdf.days_idle
    )
    assert log_loss(pdf.returned, pdf.probability) < 0.85 * log_loss(
        pdf.returned, pdf.returned.mean()
    )


def test_return_model_scores_recent_users_without_label_leakage(spark, awkward_dir):
    log_dfs = inputs.logs(spark, awkward_dir)
    predictions_df = behaviour.user_return_model(*log_dfs, MODEL_CUTOFF)
    labels_sql = """
        SELECT user_id, (min(idle) FILTER (idle BETWEEN 1 AND 28))::INT AS days_idle,
               bool_or(idle BETWEEN -6 AND 0) AS returned
        FROM (SELECT user_id, DATE '2023-06-07' - event_time::DATE AS idle
              FROM (FROM feed_actions UNION ALL BY NAME FROM message_actions))
        GROUP BY ALL HAVING days_idle NOTNULL
    """
    assert_matches_sql(predictions_df.drop("probability"), labels_sql, awkward_dir)
    masked_df = behaviour.user_return_model(
        *(df.where("event_date < '2023-06-07'") for df in log_dfs), MODEL_CUTOFF
    )
    assert_rows(
        masked_df.drop("returned"), collect_rows(predictions_df.drop("returned"))
    )


def converged_kmeans_cost(points, rng):
    centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
    for _ in range(100):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = distances.argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == label].mean(axis=0)
                for label in np.unique(assignments)
            ]
        )
    return distances.min(axis=1).sum()


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(spark, request, folder):
    pdf = models.user_segments(spark, request.getfixturevalue(folder)).toPandas()
    points = np.log1p(pdf[["views", "likes", "messages", "active_days"]])
    cost = (
        ((points - points.groupby(pdf.segment).transform("mean")) ** 2).to_numpy().sum()
    )
    best_cost = min(
        converged_kmeans_cost(points.to_numpy(), np.random.default_rng(seed))
        for seed in range(10)
    )
    assert set(pdf.segment) == set(range(5))
    assert cost < 1.1 * best_cost


@pytest.mark.parametrize(
    ("counts", "segments"), [([1, 2, 500, 501, 502, 502], 5), ([3, 3, 9], 2)]
)
def test_no_empty_segments_given_enough_distinct_points(spark, counts, segments):
    rows = [view(user) for user, views in enumerate(counts) for _ in range(views)]
    assignments = collect_rows(
        behaviour.user_segments(*logs(spark, rows), restarts=1), "views", "segment"
    )
    assert (
        len(set(assignments))
        == len({segment for _, segment in assignments})
        == segments
    )


def test_segments_do_not_depend_on_partitioning(spark, awkward_dir):
    log_dfs = inputs.logs(spark, awkward_dir)
    repartitioned_result_df = behaviour.user_segments(
        *(log_df.repartition(5) for log_df in log_dfs)
    )
    assert_rows(
        repartitioned_result_df, collect_rows(behaviour.user_segments(*log_dfs))
    )


@pytest.mark.parametrize(
    ("users", "heavy_likes", "mask_bits"),
    [(12, 1000, 64), (12, 15, 64), (12, 1, 64), (90, 3, 20), (200, 3, 1024)],
)
def test_similar_posts_match_brute_force_across_heavy_user_thresholds(
    spark, monkeypatch, users, heavy_likes, mask_bits
):
    monkeypatch.setattr(similarity, "_MASKS_PER_BLOCK", 8)
    rng = random.Random(users)
    like_counts = [40, 40, 25, *(rng.randint(1, 12) for _ in range(users))]
    likes = [
        (user, post)
        for user, count in enumerate(like_counts)
        for post in rng.sample(range(-5, 35), count)
    ]
    likers = defaultdict(set)
    for user, post in likes:
        likers[post].add(user)
    neighbours = defaultdict(list)
    for post, other in permutations(likers, 2):
        if (overlap := len(likers[post] & likers[other])) >= 2:
            neighbours[post].append(
                (
                    -(overlap**2 / (len(likers[post]) * len(likers[other]))),
                    other,
                    overlap,
                )
            )
    expected = [
        (post, rank, other, overlap, (-neg_squared_cosine) ** 0.5)
        for post, candidates in neighbours.items()
        for rank, (neg_squared_cosine, other, overlap) in enumerate(
            sorted(candidates)[:3], 1
        )
    ]
    rows = [like(user, post_id=post) for user, post in likes + likes[:9]] + [
        like(1, post_id=None),
        view(2),
    ]
    assert_rows(
        similarity.similar_posts(feed_log(spark, rows), 3, heavy_likes, mask_bits),
        expected,
    )


def test_embedding_iterations_do_not_shuffle_user_rows(spark):
    likes_df = spark.range(6000).selectExpr("id AS user_id", "id % 30 AS post_id")
    assert (
        count_shuffled_rows(
            spark,
            lambda: embedding.compute_user_embeddings(likes_df, ["x", "y"], 1, 0.01),
        )
        < 5 * 6000
    )


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    train, holdout = (
        posts_liked(data_dir, f"event_time {operator} '2023-06-07'")
        for operator in ("<", ">=")
    )
    recommended = defaultdict(set)
    for row in models.recommend_from_similar_users(spark, data_dir).collect():
        recommended[row.user_id].add(row.post_id)
    popular = [
        post
        for post, _ in Counter(
            post for posts in train.values() for post in posts
        ).most_common(300)
    ]
    hits = sum(bool(recommended[user] & holdout[user]) for user in train)
    baseline_hits = sum(
        bool(
            holdout[user].intersection(
                [post for post in popular if post not in liked][:10]
            )
        )
        for user, liked in train.items()
    )
    assert hits > 2 * baseline_hits


def test_recommendations_are_complete_ranked_lists_excluding_liked_posts(
    spark, awkward_dir
):
    train = posts_liked(awkward_dir, "event_time < '2023-06-07'")
    candidate_posts = set().union(*train.values())
    recs_by_user = defaultdict(list)
    for user, *entry in collect_rows(
        recommendations.recommend_posts(inputs.feed(spark, awkward_dir), MODEL_CUTOFF)
    ):
        recs_by_user[user].append(entry)
    assert set(recs_by_user) <= set(train)
    for user, liked in train.items():
        ranks, posts, scores = (
            [entry[column] for entry in recs_by_user[user]] for column in range(3)
        )
        assert ranks == list(range(1, min(10, len(candidate_posts - liked)) + 1))
        assert len(set(posts)) == len(posts) and set(posts) <= candidate_posts - liked
        assert scores == sorted(scores, reverse=True)


def test_recommendations_do_not_depend_on_future_data_or_partitioning(spark, data_dir):
    feed_df = inputs.feed(spark, data_dir)
    train_df = feed_df.where(col("event_date") < MODEL_CUTOFF).repartition(5)
    result_df, expected_df = (
        recommendations.recommend_posts(df, MODEL_CUTOFF) for df in (train_df, feed_df)
    )
    assert_rows(result_df, collect_rows(expected_df))


def test_uplift_detects_platform_specific_treatment_effect(spark):
    rng = random.Random(5)
    rows = [like(-1, "06-01 12:00", exp_group=None, os=None, age=None)]
    for user in range(800):
        group = 1 + user % 2
        os = "iOS" if user % 4 < 2 else "Android"
        rate = 0.3 + (group == 2) * (0.2 if os == "iOS" else -0.1)
        attributes = {"exp_group": group, "os": os, "age": rng.randint(18, 60)}
        rows += [view(user, "06-01 12:00", **attributes)] * 20
        rows += [like(user, "06-01 12:00", **attributes)] * sum(
            rng.random() < rate for _ in range(20)
        )
    scores = uplift.treatment_uplift(
        feed_log(spark, rows), *TEST_WEEK, [(1, 2), (1, 9)]
    ).toPandas()
    enrolled = scores[(scores.group_b == 2) & (scores.user_id >= 0)]
    ios_users = enrolled[enrolled.user_id % 4 < 2]
    android_users = enrolled[enrolled.user_id % 4 >= 2]
    assert len(scores) == 2 * 801 and scores[scores.group_b == 9].uplift.isna().all()
    assert ios_users.roll_out.all() and not android_users.roll_out.any()
    assert (
        abs(ios_users.uplift - 0.2) < 4 * ios_users.uplift_se
    ).all() and enrolled.uplift_se.max() < 0.03


def test_holdout_users_with_higher_predicted_uplift_show_larger_effect(spark, data_dir):
    feed_df = inputs.feed(spark, data_dir)
    is_holdout = xxhash64("user_id") > 0
    masked_df = feed_df.withColumn("exp_group", when(~is_holdout, col("exp_group")))
    predictions_df = uplift.treatment_uplift(masked_df, *TEST_WEEK, [(1, 2)])
    users = (
        experiment_units(feed_df.where(is_holdout), *TEST_WEEK, [1, 2])
        .join(predictions_df, "user_id")
        .toPandas()
    )
    totals = users.groupby([users.uplift > users.uplift.median(), "exp_group"])[
        ["likes", "views"]
    ].sum()
    rates = totals.likes / totals.views
    assert rates[True, 2] - rates[True, 1] > rates[False, 2] - rates[False, 1] + 0.03
