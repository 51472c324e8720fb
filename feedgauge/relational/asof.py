"""As-of joins that match events to the nearest earlier or later event with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from feedgauge.functions.measures import sums
from feedgauge.functions.periods import MICROSECOND, QUARTER_HOUR
from feedgauge.relational.frames import join_null_safe
from feedgauge.relational.skew import split_hot_keys

_SLOT_MICROS = QUARTER_HOUR // MICROSECOND


def time_to_nearest(
    events: DataFrame,
    keys: Sequence[str],
    is_probe: Column,
    forward: bool = False,
    strict: bool = False,
    hot_key_threshold: int = 200_000,
) -> DataFrame:
    """Compute the time from each probe event to the nearest candidate with the same key (an as-of self-join).

    No event pairs are generated. A regular key takes one shuffle and one sort; a key with more than about
    ``hot_key_threshold`` events is split into time slots, which are processed in parallel.

    Args:
        is_probe: True for events that need a match (the left side), false for match candidates (the right side).
        forward: Match the earliest later event instead of the latest earlier one.
        strict: Exclude candidates with the same timestamp as the probe.

    Returns:
        The probes' keys and ``event_time``, plus ``micros``, the time to the match (null if unmatched).
        Identical probes may be aggregated into one row; the ``probes`` column holds their count.
    """
    # Negate the timestamps so that a forward search can reuse the backward search.
    sign = -1 if forward else 1
    ts = sign * unix_micros("event_time")
    timeline = events.select(
        *keys,
        ts.alias("clock"),
        when(~is_probe, ts).alias("mark"),
        is_probe.cast("long").alias("probes"),
    )
    regular_df, hot_df = split_hot_keys(timeline, keys, hot_key_threshold)
    matched = regular_df.withColumn("match", _latest_event_time(keys, strict))
    if hot_df is not None:
        matched = matched.unionByName(_asof_match_by_slot(hot_df, keys, strict))
    return matched.where("probes > 0").select(
        *keys,
        timestamp_micros(sign * col("clock")).alias("event_time"),
        "probes",
        (col("clock") - col("match")).alias("micros"),
    )


def _latest_event_time(partition_cols: Sequence[str], strict: bool) -> Column:
    # "mark" is null for probes, so null ordering decides whether they match a candidate with the same timestamp.
    tiebreak = asc_nulls_first("mark") if strict else asc_nulls_last("mark")
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("clock", tiebreak)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.max("mark").over(window)


def _asof_match_by_slot(
    timeline: DataFrame, keys: Sequence[str], strict: bool
) -> DataFrame:
    """Aggregate identical events and match within each slot, falling back to the latest candidate in earlier slots."""
    slot_keys = [*keys, "slot"]
    slotted = timeline.withColumn(
        "slot", col("clock") - pmod("clock", lit(_SLOT_MICROS))
    )
    prior_slots_window = (
        Window.partitionBy(*keys)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallbacks = (
        slotted.groupBy(*slot_keys)
        .agg(F.max("mark").alias("mark"))
        .select(*slot_keys, F.max("mark").over(prior_slots_window).alias("carried"))
    )
    aggregated = slotted.groupBy(*slot_keys, "clock", "mark").agg(*sums("probes"))
    matched = join_null_safe(
        aggregated.withColumn("match", _latest_event_time(slot_keys, strict)),
        fallbacks,
        slot_keys,
    )
    return matched.withColumn("match", coalesce("match", "carried")).drop(
        "slot", "carried"
    )
