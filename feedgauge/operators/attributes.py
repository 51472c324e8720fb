"""User dimension derived from the logs: each user's attributes with their validity periods (SCD Type 2).

History is stored as attribute change points per user and hour. A late-arriving row therefore revises only one
user-hour, and a window partition holds at most one user-hour of rows or one row per hour.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)
from pyspark.sql.window import WindowSpec

from feedgauge.functions.periods import HOUR, bucket_start
from feedgauge.relational.frames import distinct_values
from feedgauge.scratch import materialize

ATTRIBUTES = ("os", "gender", "age", "source")

_USER_HOUR_KEY = ["user_id", "hour_ts"]


def revised_hours(log: DataFrame, increment: DataFrame) -> DataFrame:
    """Recompute change points for each user-hour in ``increment``, as of its latest load time (``revision``).

    Rows with the same event time are deduplicated by latest ``loaded_at``, then by ascending attributes, nulls last.
    """
    hour = bucket_start("event_time", HOUR).alias("hour_ts")
    affected_hours = increment.groupBy("user_id", hour).agg(
        F.max("loaded_at").alias("revision")
    )
    events = log.where(
        col("event_date").isin(distinct_values(increment, "event_date"))
    ).select("*", hour)
    dedup_window = _user_hour_window().orderBy(
        "event_time", desc("loaded_at"), *map(asc_nulls_last, ATTRIBUTES)
    )
    # Both windows share one sort, and compare plain columns, which is much cheaper than aggregating structs.
    matches_previous = [
        col(name).eqNullSafe(lag(name).over(_user_hour_window())) for name in ATTRIBUTES
    ]
    return (
        events.join(affected_hours, _USER_HOUR_KEY)
        .where(col("loaded_at") <= col("revision"))
        .withColumn("earlier_time", lag("event_time").over(dedup_window))
        .where(~col("event_time").eqNullSafe(col("earlier_time")))
        .withColumn(
            "unchanged", reduce(and_, matches_previous, col("earlier_time").isNotNull())
        )
        .where("NOT unchanged")
        .select(*_USER_HOUR_KEY, "revision", "event_time", *ATTRIBUTES)
    )


def latest_revisions(points: DataFrame) -> DataFrame:
    """Keep only the change points from the latest revision of each user-hour."""
    latest_revision = F.max("revision").over(Window.partitionBy(_USER_HOUR_KEY))
    return (
        points.withColumn("current", col("revision") == latest_revision)
        .where("current")
        .drop("current")
    )


def attribute_periods(points: DataFrame) -> DataFrame:
    """Return one row per user and attribute period, with a 1-based ``version``, ``valid_from`` and ``valid_to``."""
    user_window = Window.partitionBy("user_id").orderBy("hour_ts")
    end_states = points.groupBy(_USER_HOUR_KEY).agg(
        max_by(_attribute_struct(), "event_time").alias("ending")
    )
    previous_state = coalesce(
        lag(_attribute_struct()).over(_user_hour_window()), "inherited"
    )
    period_starts = materialize(
        points.join(
            end_states.select(
                *_USER_HOUR_KEY, lag("ending").over(user_window).alias("inherited")
            ),
            _USER_HOUR_KEY,
        )
        .withColumn("unchanged", _attribute_struct().eqNullSafe(previous_state))
        .where("NOT unchanged")
        .select(*_USER_HOUR_KEY, "event_time", *ATTRIBUTES),
        "periods",
    )
    hourly_summary = (
        period_starts.groupBy(_USER_HOUR_KEY)
        .agg(count("*").alias("versions"), F.min("event_time").alias("first_time"))
        .withColumn(
            "earlier_versions", F.sum("versions").over(user_window) - col("versions")
        )
        .withColumn("next_time", lead("first_time").over(user_window))
    )
    return period_starts.join(hourly_summary, _USER_HOUR_KEY).select(
        "user_id",
        (col("earlier_versions") + row_number().over(_user_hour_window()))
        .cast("int")
        .alias("version"),
        col("event_time").alias("valid_from"),
        coalesce(lead("event_time").over(_user_hour_window()), "next_time").alias(
            "valid_to"
        ),
        *ATTRIBUTES,
    )


def _attribute_struct() -> Column:
    return struct(*ATTRIBUTES)


def _user_hour_window() -> WindowSpec:
    return Window.partitionBy(_USER_HOUR_KEY).orderBy("event_time")
