"""Daily and weekly traffic seasonality, and forecasts based on it.

A bucket's expected count is the product of a daily *level*, a *weekday factor* and its time slot's *share* of
the daily total. Levels and factors are medians, which makes them robust to spikes and outages.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    dayofweek,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    median,
    nullif,
    percentile,
    pmod,
    sequence,
    size,
    sort_array,
    to_date,
    try_divide,
    unix_seconds,
    when,
)

from feedgauge.functions.measures import unpivot_metrics
from feedgauge.functions.periods import (
    DAY,
    QUARTER_HOUR,
    WEEK,
    bucket_start,
    in_time_range,
    start_of_day,
)
from feedgauge.operators.series import bucket_calendar, lag_by_days
from feedgauge.operators.tallies import union_logs, sum_event_counts
from feedgauge.scratch import materialize, supersede

_SLOTS_PER_DAY = DAY // QUARTER_HOUR
_NEIGHBOUR_SLOTS = 2
_MIN_SELF_WEIGHT = 0.25
# A squared deviation of 20 times the median one is about three standard deviations.
_PEAK_CONTRAST = 20
# Last week's growth ratio is clamped, then damped by this exponent before it is extrapolated.
_TREND_DAMPING = 0.5
_MAX_WEEKLY_GROWTH = 1.5


def slot_counts(buckets: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot gap-filled buckets to one ``value`` per metric, adding ``event_date`` and the time-of-day ``slot``."""
    slot = pmod(
        floor(unix_seconds("bucket_ts") / QUARTER_HOUR.seconds), lit(_SLOTS_PER_DAY)
    )
    event_date = to_date("bucket_ts").alias("event_date")
    return buckets.select(
        "bucket_ts",
        event_date,
        slot.alias("slot"),
        unpivot_metrics(metrics, data_type="long"),
    )


def slot_shares(counts: DataFrame) -> DataFrame:
    """Estimate each slot's ``share`` of each metric's daily total.

    A slot is shrunk towards the median of its neighbours unless its deviation from them is unusually large. This
    smooths noise but preserves recurring peaks, such as after a daily push notification. Each slot's busiest
    day is excluded so that a one-off spike is not mistaken for such a peak.
    """
    metric_window = Window.partitionBy("metric")
    is_centre = col("offset") == 0
    slots = (
        counts.groupBy("metric", "slot")
        .agg((F.sum("value") - F.max("value") + 1).alias("mass"))
        .repartition("metric")
        .withColumn(
            "offset", explode(sequence(lit(-_NEIGHBOUR_SLOTS), lit(_NEIGHBOUR_SLOTS)))
        )
        .groupBy(
            "metric",
            pmod(col("slot") + col("offset"), lit(_SLOTS_PER_DAY)).alias("slot"),
        )
        .agg(
            F.max(when(is_centre, col("mass"))).alias("own"),
            median(when(~is_centre, col("mass"))).alias("near"),
        )
    )
    deviation = col("own") - col("near")
    peak_weight = 1 - try_divide(
        _PEAK_CONTRAST * median("contrast").over(metric_window), "contrast"
    )
    return (
        slots.withColumn("contrast", deviation**2 / col("near"))
        .withColumn(
            "mass",
            col("near") + deviation * greatest(peak_weight, lit(_MIN_SELF_WEIGHT)),
        )
        .select(
            "metric",
            "slot",
            (col("mass") / F.sum("mass").over(metric_window)).alias("share"),
        )
    )


def daily_levels(counts: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute the ``weekday_factor``, seasonally ``adjusted`` total and rolling median ``level`` per metric and day.

    Partial days are scaled up by the shares of their available slots. Each week's contribution to the factors is
    weighted by its traffic, so noise from early low-traffic weeks does not outweigh the current seasonality.
    """
    daily_totals = (
        counts.join(shares, ["metric", "slot"])
        .groupBy("metric", "event_date")
        .agg((F.sum("value") / F.sum("share")).alias("total"))
        .repartition("metric")
    )
    rolling_window = (
        Window.partitionBy("metric").orderBy("event_date").rowsBetween(-3, 3)
    )
    weekday_window = Window.partitionBy("metric", dayofweek("event_date"))
    median_ratio = percentile(try_divide("total", "usual"), 0.5, ceil("usual")).over(
        weekday_window
    )
    factor = coalesce(nullif(median_ratio, lit(0.0)), lit(1.0))
    sorted_totals = col("nearby")
    middle_values = [
        get(sorted_totals, floor((size(sorted_totals) - i) / 2).cast("int"))
        for i in (0, 1)
    ]
    return (
        daily_totals.withColumn("usual", avg("total").over(rolling_window))
        .withColumn("weekday_factor", factor)
        .withColumn("adjusted", col("total") / col("weekday_factor"))
        .withColumn("nearby", sort_array(collect_list("adjusted").over(rolling_window)))
        .select(
            "metric",
            "event_date",
            "weekday_factor",
            "adjusted",
            (sum(middle_values) / 2).alias("level"),
        )
    )


def bucket_forecast(
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    metrics: Sequence[str] = ("likes", "views", "messages"),
) -> DataFrame:
    """Return a ``forecast`` for each 15-minute bucket of the week starting at ``as_of``, fitted on all earlier rows.

    The output includes the ``actual`` and ``week_ago`` counts, so the forecast can be compared with the alert
    rule's baseline.
    """
    events = union_logs(feed, messages).where(
        in_time_range(None, start_of_day(as_of) + WEEK)
    )
    observed = materialize(
        sum_event_counts(events, bucket_start("event_time").alias("bucket_ts")),
        "buckets",
    )
    # Include every day of the two trend weeks and the forecast week, plus any other day that has data.
    required_days = bucket_calendar(
        feed.sparkSession,
        start_of_day(as_of) - 2 * WEEK,
        start_of_day(as_of) + WEEK,
        DAY,
    )
    days = required_days.union(
        observed.select(bucket_start("bucket_ts", DAY))
    ).distinct()
    day_buckets = sequence(
        "bucket_ts", col("bucket_ts") + (DAY - QUARTER_HOUR), lit(QUARTER_HOUR)
    )
    buckets = (
        days.select(explode(day_buckets).alias("bucket_ts"))
        .join(observed, "bucket_ts", "left")
        .fillna(0)
    )
    counts = slot_counts(supersede(observed, buckets, "buckets"), metrics)
    history = counts.where(col("event_date") < as_of)
    shares = slot_shares(history)
    return (
        counts.withColumn(
            "week_ago", lag_by_days("value", "bucket_ts", WEEK.days, ["metric"])
        )
        .join(
            _forecast_next_week(daily_levels(history, shares), as_of),
            ["metric", "event_date"],
        )
        .join(shares, ["metric", "slot"])
        .withColumn("forecast", col("total") * col("share"))
        .select(
            "metric", "bucket_ts", col("value").alias("actual"), "week_ago", "forecast"
        )
    )


def _forecast_next_week(daily_df: DataFrame, as_of: date) -> DataFrame:
    """Forecast each metric's daily ``total`` for the seven days starting at ``as_of``."""
    weeks_ago = ceil(datediff(lit(as_of), "event_date") / WEEK.days)
    levels = {
        name: median(when(weeks_ago == lag, col("adjusted"))).over(
            Window.partitionBy("metric")
        )
        for name, lag in (("last_week", 1), ("week_before", 2))
    }
    growth = coalesce(try_divide("last_week", "week_before"), lit(1.0))
    clamped_growth = greatest(
        lit(1 / _MAX_WEEKLY_GROWTH), least(lit(_MAX_WEEKLY_GROWTH), growth)
    )
    total = col("last_week") * clamped_growth**_TREND_DAMPING * col("weekday_factor")
    return (
        daily_df.withColumns(levels)
        .where(weeks_ago == 1)
        .select(
            "metric",
            date_add("event_date", WEEK.days).alias("event_date"),
            total.alias("total"),
        )
    )
