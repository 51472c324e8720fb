"""Plans for machine learning models and message graph analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedgauge.experiments.pairs import Pair
from feedgauge.graph import communities, influence
from feedgauge.jobs.experiments import assign_contact_clusters
from feedgauge.models import (
    anomalies,
    behaviour,
    recommendations,
    seasonality,
    similarity,
    uplift,
)
from feedgauge.plans import inputs
from feedgauge.plans.settings import MODEL_CUTOFF, RUN_TIME, TEST_WEEK, TESTS, Period
from feedgauge.scratch import new_scratch_path


def contact_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign senders to five groups, keeping mutual-contact clusters together, and write the assignments."""
    output_path = new_scratch_path(spark, "assignment")
    return assign_contact_clusters(
        spark, inputs.path(data_dir, "message_actions"), output_path
    )


def message_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the message graph."""
    return communities.message_communities(inputs.messages(spark, data_dir))


def message_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each messenger account."""
    return influence.influence_rank(inputs.messages(spark, data_dir))


def bucket_forecast(
    spark: SparkSession, data_dir: str, run_date: date = MODEL_CUTOFF
) -> DataFrame:
    """Forecast one week of likes, views and messages in 15-minute buckets."""
    return seasonality.bucket_forecast(*inputs.logs(spark, data_dir), run_date)


def learned_anomaly_scores(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Compute a multivariate anomaly score for each past time bucket from all six metrics."""
    return anomalies.learned_anomaly_scores(*inputs.logs(spark, data_dir), now)


def like_propensity(
    spark: SparkSession, data_dir: str, run_date: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict the probability that a user likes a post shown to them."""
    return behaviour.like_propensity(inputs.feed(spark, data_dir), run_date)


def user_return_model(
    spark: SparkSession, data_dir: str, run_date: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict the probability that a recently active user returns within a week."""
    return behaviour.user_return_model(*inputs.logs(spark, data_dir), run_date)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments."""
    return behaviour.user_segments(*inputs.logs(spark, data_dir))


def similar_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar posts for each post, by cosine similarity of user likes."""
    return similarity.similar_posts(inputs.feed(spark, data_dir))


def recommend_from_similar_users(
    spark: SparkSession, data_dir: str, run_date: date = MODEL_CUTOFF
) -> DataFrame:
    """Recommend ten posts per user using collaborative filtering on likes."""
    return recommendations.recommend_posts(inputs.feed(spark, data_dir), run_date)


def treatment_uplift(
    spark: SparkSession,
    data_dir: str,
    period: Period = TEST_WEEK,
    pairs: Sequence[Pair] = TESTS,
) -> DataFrame:
    """Estimate per-user CTR uplift for each of the two new recommendation algorithms."""
    return uplift.treatment_uplift(inputs.feed(spark, data_dir), *period, pairs)
