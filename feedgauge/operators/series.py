"""Operators on aggregated time series: at most one row per point in time and segment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    try_divide,
    unix_seconds,
)

from feedgauge.functions.measures import unpivot_metrics
from feedgauge.functions.periods import QUARTER_HOUR, as_utc, timestamp_literal

# Comparison periods and their lengths in days.
PERIODS = {"day": 1, "week": 7}

_DAY_SECONDS = 86_400


def lag_by_days(
    value_column: str, time_column: str, days: int, by: Sequence[str]
) -> Column:
    """Return the value exactly ``days`` days earlier, or null if missing; never fall back to a nearby row.

    The window is partitioned by time of day, so each partition holds one row per day.
    """
    seconds = unix_seconds(col(time_column).cast("timestamp"))
    window = Window.partitionBy(*by, pmod(seconds, lit(_DAY_SECONDS))).orderBy(seconds)
    return F.max(value_column).over(
        window.rangeBetween(-days * _DAY_SECONDS, -days * _DAY_SECONDS)
    )


def period_change(
    series: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    periods: Mapping[str, int] = PERIODS,
) -> DataFrame:
    """Unpivot daily metrics and add a signed relative ``change_<period>`` for each comparison period.

    A change is null if the value is null, or the earlier value is missing, null or 0.
    """
    values = series.select(*by, "event_date", unpivot_metrics(metrics))
    baselines = {
        f"change_{period}": lag_by_days("value", "event_date", days, [*by, "metric"])
        for period, days in periods.items()
    }
    changes = {name: try_divide(col("value") - col(name), name) for name in baselines}
    return values.withColumns(baselines).withColumns(changes)


def latest_snapshot(
    series: DataFrame, time_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row for each segment, regardless of its age."""
    latest = series.groupBy(*by).agg(
        max_by(struct(*series.columns), time_column).alias("latest")
    )
    return latest.where(col("latest").isNotNull()).select("latest.*")


def metric_series(
    series: DataFrame, time_column: str, panels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot to a long ``(panel, metric, time, value)`` table for charts; ``panels`` lists each panel's metrics."""
    metric_structs = [
        struct(
            lit(panel).alias("panel"),
            lit(metric).alias("metric"),
            col(metric).alias("value"),
        )
        for panel, metrics in panels.items()
        for metric in metrics
    ]
    points = series.select(time_column, inline(array(*metric_structs)))
    return points.select("panel", "metric", time_column, "value")


def bucket_calendar(
    spark: SparkSession, start: datetime, end: datetime, width: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Generate a ``bucket_ts`` row for every complete bucket from ``start`` to ``end``."""
    buckets = spark.range((as_utc(end) - as_utc(start)) // width, numPartitions=1)
    return buckets.select(
        (timestamp_literal(start) + col("id") * lit(width)).alias("bucket_ts")
    )


def spanning_calendar(series: DataFrame, column: str, step: timedelta) -> DataFrame:
    """Generate one row per ``step`` from the minimum to the maximum of a date or timestamp column."""
    return series.agg(
        sequence(F.min(column), F.max(column), lit(step)).alias("steps")
    ).select(explode("steps").alias(column))
