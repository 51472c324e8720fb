"""User behaviour models: like propensity, return probability and segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedgauge.functions.algebra import logit
from feedgauge.functions.measures import is_like, is_view, sums
from feedgauge.functions.periods import (
    DAY,
    timestamp_literal,
    start_of_day,
    in_date_range,
)
from feedgauge.models.fitting import fit_clusters, fit_probability
from feedgauge.operators.tallies import union_logs, sum_event_counts
from feedgauge.relational.skew import split_hot_keys
from feedgauge.scratch import materialize, release

_FOLDS = 5
# Smooth each user's and post's like rate with this many pseudo-views at the global rate.
_PRIOR_VIEWS = 20
_ROWS_PER_PAIR = 500_000
_SEGMENT_COUNTS = ("views", "likes", "messages", "active_days")


def attribute_features() -> dict[str, Column]:
    """Encode user attributes as numeric features. Missing or implausible values default to the baseline, 0."""
    flags = {
        "on_ios": col("os") == "iOS",
        "from_ads": col("source") == "ads",
        "male": col("gender") == 0,
    }
    scaled_age = when(col("age").between(10, 100), (col("age") - 30) / 10)
    features = {**flags, "decades_over_30": scaled_age}
    return {name: zeroifnull(value.cast("double")) for name, value in features.items()}


def impressions(feed: DataFrame) -> DataFrame:
    """Return one row per user and viewed post with ``liked_at`` and the first view's ``event_time`` and attributes."""
    attributes = attribute_features()
    view = when(col("event_time").isNotNull(), struct("event_time", *attributes))
    actions = feed.where(col("post_id").isNotNull() & (is_view() | is_like()))
    time_filters = {"event_time": is_view(), "liked_at": is_like()}
    events = actions.withColumns(
        attributes
        | {name: when(cond, col("event_time")) for name, cond in time_filters.items()}
    )
    pair_keys = ["user_id", "post_id"]

    def aggregate_pairs(df: DataFrame) -> DataFrame:
        # Selecting the earliest attributes needs a sort aggregate, so reduce the raw rows with a hash aggregate first.
        return (
            df.groupBy(*pair_keys, *attributes)
            .agg(*(F.min(name).alias(name) for name in time_filters))
            .groupBy(pair_keys)
            .agg(F.min(view).alias("view"), F.min("liked_at").alias("liked_at"))
            .where(col("view").isNotNull())
            .select(*pair_keys, "view.*", "liked_at")
        )

    # Most pairs have one or two rows, so both aggregates share one shuffle. Only hot keys are pre-aggregated.
    regular_df, hot_df = split_hot_keys(
        events.select(*pair_keys, *attributes, *time_filters), pair_keys, _ROWS_PER_PAIR
    )
    aggregated = aggregate_pairs(regular_df.repartition(*pair_keys))
    return aggregated if hot_df is None else aggregated.union(aggregate_pairs(hot_df))


def like_propensity(feed: DataFrame, as_of: date) -> DataFrame:
    """Return the like ``probability`` and actual outcome for each user-post pair first viewed on or after ``as_of``.

    A logistic regression combines the user's and the post's historical like rates with the attributes of the
    first view. It is trained only on rows before ``as_of``. Training pairs use out-of-fold rates to prevent
    target leakage.
    """
    cutoff = timestamp_literal(start_of_day(as_of))
    pairs = materialize(impressions(feed), "impressions")
    pairs = pairs.withColumn("fold", pmod(xxhash64("user_id", "post_id"), lit(_FOLDS)))
    train = pairs.where(col("event_time") < cutoff).withColumn(
        "liked", (col("liked_at") < cutoff).eqNullSafe(True)
    )
    test = pairs.where(col("event_time") >= cutoff).withColumn("fold", lit(_FOLDS))

    global_rate = train.agg((count_if("liked") + 1) / (count("*") + 2)).first()[0]
    for key in ("user_id", "post_id"):
        rates = materialize(_out_of_fold_like_rates(train, key, global_rate), "rates")
        train, test = (df.join(rates, [key, "fold"], "left") for df in (train, test))
    features = ["user_id_lift", "post_id_lift", *attribute_features()]
    probability = fit_probability(train.fillna(0.0, features), features, "liked")
    return test.fillna(0.0, features).select(
        "user_id",
        "post_id",
        col("liked_at").isNotNull().alias("liked"),
        probability.alias("probability"),
    )


def user_return_model(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    recent_days: int = 28,
    horizon_days: int = 7,
    half_life_days: float = 14.0,
) -> DataFrame:
    """Predict the ``probability`` that each user active in the last ``recent_days`` returns on or after ``as_of``.

    The output includes the actual outcome within ``horizon_days``. Features cover each user's full history, with
    activity decayed exponentially by ``half_life_days``. The model is trained on a snapshot taken one horizon
    earlier, whose labels are known by ``as_of``.
    """
    train_date = as_of - horizon_days * DAY
    date_filter = in_date_range(None, as_of + (horizon_days - 1) * DAY)
    user_days = sum_event_counts(
        union_logs(feed, messages).where(date_filter), "user_id", "event_date"
    )
    days_ago = datediff("snapshot", "event_date")
    is_past = days_ago >= 1
    decay = when(is_past, 0.5 ** (days_ago / half_life_days))
    snapshots = materialize(
        user_days.withColumn("snapshot", explode(lit([train_date, as_of])))
        .groupBy("user_id", "snapshot")
        .agg(
            F.min(when(is_past, days_ago)).alias("days_idle"),
            F.max(when(is_past, days_ago)).alias("days_known"),
            count_if(is_past).alias("active_days"),
            count_if(days_ago.between(1, horizon_days)).alias("latest_days"),
            F.sum(decay).alias("visits"),
            *(
                F.sum(decay * col(name)).alias(name)
                for name in ("views", "likes", "messages")
            ),
            bool_or(days_ago.between(1 - horizon_days, 0)).alias("returned"),
        )
        .where(col("days_idle") <= recent_days),
        "snapshots",
    )
    count_cols = (
        "days_idle",
        "days_known",
        "active_days",
        "latest_days",
        "visits",
        "views",
        "likes",
        "messages",
    )
    # Inactivity is a stronger churn signal for a formerly daily user than for an occasional visitor.
    missed_visits = (
        (col("days_idle") - 1)
        * col("active_days")
        / (col("days_known") - col("days_idle") + 3)
    )
    features = {f"log_{name}": log1p(name) for name in count_cols} | {
        "log_missed": log1p(missed_visits)
    }
    features_df = snapshots.withColumns(features)
    probability = fit_probability(
        features_df.where(col("snapshot") == train_date), list(features), "returned"
    )
    return features_df.where(col("snapshot") == as_of).select(
        "user_id", "days_idle", "returned", probability.alias("probability")
    )


def user_segments(
    feed: DataFrame, messages: DataFrame, k: int = 5, restarts: int = 10, seed: int = 42
) -> DataFrame:
    """Return each user's lifetime counts and ``segment``, assigned by k-means on the log-transformed counts."""
    users = materialize(
        union_logs(feed, messages)
        .groupBy("user_id")
        .agg(
            *sums("views", "likes", "messages"),
            count_distinct("event_date").alias("active_days"),
        ),
        "users",
    )
    features = {f"log_{name}": log1p(name) for name in _SEGMENT_COUNTS}
    distinct_points = users.groupBy(*_SEGMENT_COUNTS).agg(count("*").alias("weight"))
    points = materialize(
        distinct_points.withColumns({"key": array(*_SEGMENT_COUNTS), **features}),
        "points",
    )
    segment = fit_clusters(points, list(features), k, restarts, seed)
    release(points)
    return users.withColumns(features).select(
        "user_id", *_SEGMENT_COUNTS, segment.alias("segment")
    )


def _out_of_fold_like_rates(
    pairs: DataFrame, key: str, global_rate: float
) -> DataFrame:
    """Compute the log-odds lift of the out-of-fold like rate over the global rate, per key and fold.

    The extra fold ``_FOLDS`` contains no training pairs, so its rate is computed from all folds.
    """
    is_out_of_fold = col("own_fold") != col("fold")
    smoothed_rate = (F.sum("liked") + _PRIOR_VIEWS * global_rate) / (
        F.sum("shown") + _PRIOR_VIEWS
    )
    return (
        pairs.groupBy(key, col("fold").alias("own_fold"))
        .agg(count("*").alias("shown"), count_if("liked").alias("liked"))
        .repartition(key)
        .withColumn("fold", explode(sequence(lit(0), lit(_FOLDS))))
        .where(is_out_of_fold)
        .groupBy(key, "fold")
        .agg((logit(smoothed_rate) - logit(lit(global_rate))).alias(f"{key}_lift"))
    )
