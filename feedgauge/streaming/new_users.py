"""Streaming hourly counts of first-time users."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
    to_date,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from feedgauge.functions.periods import HOUR, bucket_start
from feedgauge.operators.tallies import union_logs
from feedgauge.session import add_package_to_workers
from feedgauge.sources import tables
from feedgauge.sources.logs import Readable, stream_feed, stream_messages
from feedgauge.streaming.batches import add_to_totals, for_each_batch

_COUNTS_SCHEMA = "hour_ts timestamp, new_users long, via_feed long, via_messages long"
_PREAGGREGATION_ROWS = 1_000_000


def start_new_users(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    interval: str | None = None,
    user_groups: int = 4096,
) -> StreamingQuery:
    """Start a stream that maintains hourly counts of first-time users, split by the product they used first.

    The state stores one ``entry`` per user, which encodes the time and product of their first event. If a late event
    predates it, the old entry is retracted with weight -1 and the new one is emitted with weight 1.

    Users are hashed into ``user_groups`` buckets that are each updated in one call, which is much cheaper than a call
    per user. A bucket's state takes 16 bytes per user and is rewritten whenever one of its users changes.
    ``user_groups`` must stay the same across restarts of a stream.
    """

    def process_batch(deltas: DataFrame, batch_id: int) -> None:
        first_seen = timestamp_micros(shiftright("entry", 1))
        increments = deltas.select(
            to_date(first_seen).alias("event_date"),
            bucket_start(first_seen, HOUR).alias("hour_ts"),
            col("weight").alias("new_users"),
            (col("weight") * col("entry").bitwiseAND(1)).alias("via_messages"),
        )
        keys = ["event_date", "hour_ts"]
        counters = ["new_users", "via_messages"]
        totals, affected_dates = add_to_totals(
            increments, f"{target}/totals", batch_id, keys, counters
        )
        counts = totals.where("new_users > 0").withColumn(
            "via_feed", col("new_users") - col("via_messages")
        )
        tables.replace_partitions(
            counts, f"{target}/counts", "event_date", affected_dates, summary=True
        )

    add_package_to_workers(spark)
    # Entries sort by event time; the low bit breaks ties in favor of feed events.
    entry = (2 * unix_micros("event_time") + col("messages")).alias("entry")
    events = union_logs(
        stream_feed(spark, feed), stream_messages(spark, messages)
    ).select("user_id", entry)
    preaggregated = events.mapInPandas(_preaggregate_first_seen, events.schema)
    grouped = preaggregated.withColumn(
        "group", pmod(xxhash64("user_id"), lit(user_groups))
    ).groupBy("group")
    deltas = grouped.applyInPandasWithState(
        _update_first_seen_state,
        "entry long, weight long",
        "users binary, entries binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return for_each_batch(deltas, process_batch, target, interval)


def read_new_users(spark: SparkSession, target: str) -> DataFrame:
    """Read the current hourly counts of first-time users."""
    return tables.read_table(
        spark, f"{target}/counts", StructType.fromDDL(_COUNTS_SCHEMA)
    )


def _preaggregate_first_seen(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-aggregate to the earliest entry per user before the shuffle, to limit skew from hot users."""
    buffered_pdfs, buffered_rows = [], 0
    for pdf in frames:
        buffered_pdfs.append(pdf)
        buffered_rows += len(pdf)
        if buffered_rows >= _PREAGGREGATION_ROWS:
            yield pd.concat(buffered_pdfs).groupby("user_id", as_index=False).min()
            buffered_pdfs, buffered_rows = [], 0
    if buffered_pdfs:
        yield pd.concat(buffered_pdfs).groupby("user_id", as_index=False).min()


def _update_first_seen_state(
    _: tuple, sightings: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous_users, previous_entries = (
        np.frombuffer(column, "<i8") for column in state.getOption or (b"", b"")
    )
    users, entries = previous_users, previous_entries
    for pdf in sightings:
        users, entries = np.append(users, pdf["user_id"].to_numpy()), np.append(
            entries, pdf["entry"].to_numpy()
        )
        time_order = np.argsort(entries)
        users, first_indices = np.unique(users[time_order], return_index=True)
        entries = entries[time_order[first_indices]]
    previous_indices = np.searchsorted(users, previous_users)
    emit_mask = np.ones(len(users), bool)
    emit_mask[previous_indices] = retract_mask = (
        entries[previous_indices] < previous_entries
    )
    if emit_mask.any():
        state.update(
            tuple(column.astype("<i8").tobytes() for column in (users, entries))
        )
        weights = np.repeat([1, -1], [emit_mask.sum(), retract_mask.sum()])
        yield pd.DataFrame(
            {
                "entry": np.append(entries[emit_mask], previous_entries[retract_mask]),
                "weight": weights,
            }
        )
