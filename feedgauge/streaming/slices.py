"""Streaming incremental updates to the daily slice table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from feedgauge.operators.activity import (
    COUNTERS,
    PROFILE_KEY,
    SLICE_KEY,
    daily_slices,
    message_slices,
)
from feedgauge.operators.tallies import EVENT_COUNTERS, union_logs, sum_event_counts
from feedgauge.relational.frames import distinct_values
from feedgauge.relational.skew import broadcast_if_small
from feedgauge.scratch import materialize, release
from feedgauge.sources import schemas, tables
from feedgauge.sources.logs import Readable, stream_feed, stream_messages
from feedgauge.streaming.batches import (
    add_batch,
    add_to_totals,
    for_each_batch,
    read_batches,
)

_GRAIN = (*PROFILE_KEY, "receiver_id")
_PARTICIPANT_COLUMNS = ("user_id", "receiver_id")


def start_daily_slices(
    spark: SparkSession,
    feed: Readable,
    messages: Readable,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the slices for every date in each micro-batch, however late its events are.

    Views and likes are additive. A single message can change every counter for both its sender and receiver, so
    counts are stored per sender-receiver pair, and the contribution of the batch's users is retracted and recomputed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_counts = materialize(sum_event_counts(batch_df, *_GRAIN), "tallies")
        new_contacts = event_counts.where("messages > 0")
        stored_contacts = read_batches(
            new_contacts,
            f"{target}/contacts",
            "event_date",
            distinct_values(new_contacts, "event_date"),
        )
        previous_contacts = stored_contacts.where(col("batch_id") < batch_id).drop(
            "batch_id"
        )
        deltas = daily_slices(event_counts.where("messages = 0")).unionByName(
            _message_slice_deltas(new_contacts, previous_contacts)
        )
        totals, _ = add_to_totals(
            deltas, f"{target}/totals", batch_id, SLICE_KEY, COUNTERS
        )
        tables.overwrite_partitions(
            totals, f"{target}/slices", ["event_date"], summary=True
        )
        add_batch(new_contacts, f"{target}/contacts", batch_id, ["event_date"])
        release(event_counts)

    feed_without_users = stream_feed(spark, feed).drop("user_id")
    events = union_logs(feed_without_users, stream_messages(spark, messages))
    return for_each_batch(
        events.select(*_GRAIN, *EVENT_COUNTERS), process_batch, target, interval
    )


def read_slices(spark: SparkSession, target: str) -> DataFrame:
    """Read the current slice table."""
    return tables.read_table(spark, f"{target}/slices", schemas.SLICES)


def _message_slice_deltas(
    new_contacts: DataFrame, previous_contacts: DataFrame
) -> DataFrame:
    """Return the updated slice contributions of the users in ``new_contacts``, plus retractions of their old ones."""
    affected_users = broadcast_if_small(
        new_contacts.select(
            "event_date", explode(array(*_PARTICIPANT_COLUMNS)).alias("user")
        )
    )
    histories = [
        previous_contacts.join(
            affected_users.toDF("event_date", user_col),
            ["event_date", user_col],
            "left_semi",
        )
        for user_col in _PARTICIPANT_COLUMNS
    ]
    retractions = message_slices(*histories).withColumns(
        {name: -col(name) for name in COUNTERS}
    )
    return message_slices(
        *(history.unionByName(new_contacts) for history in histories)
    ).unionByName(retractions)
