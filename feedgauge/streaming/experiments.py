"""A streaming dashboard of metrics for every planned experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedgauge.experiments.portfolio import join_feed_to_plans
from feedgauge.functions.measures import ctr
from feedgauge.operators.tallies import to_feed_counts
from feedgauge.session import user_state_sized_for
from feedgauge.sources import schemas, tables
from feedgauge.sources.logs import (
    Readable,
    read_with_schema,
    input_size_bytes,
    stream_feed,
)
from feedgauge.streaming.batches import add_to_totals, first_sightings, for_each_batch

_ARM = ("experiment_id", "arm")
_TOTALS = ("users", "likes", "views")
_READOUT_SCHEMA = "experiment_id long, arm string, users long, likes long, views long, pooled_ctr double"


def start_experiment_board(
    spark: SparkSession,
    feed: Readable,
    plans: Readable,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains exact users, likes, views and pooled CTR for both arms of every experiment.

    The state store deduplicates each arm's users, so every count in a batch is an additive increment.
    The number of state partitions is set from the input size when the query first starts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df, _ = add_to_totals(
            batch_df, f"{target}/totals", batch_id, _ARM, _TOTALS
        )
        readout_df = totals_df.withColumn("pooled_ctr", ctr())
        tables.overwrite_partitions(
            readout_df, f"{target}/board", ["experiment_id"], summary=True
        )

    events_df = stream_feed(spark, feed).select(
        "event_date", "exp_group", "user_id", "action"
    )
    arm_events_df = join_feed_to_plans(
        events_df, read_with_schema(spark, plans, schemas.EXPERIMENT_PLANS)
    )
    new_users_df = first_sightings(arm_events_df, [*_ARM, "user_id"]).select(
        *_ARM, lit(1).alias("users")
    )
    increments_df = (
        to_feed_counts(arm_events_df)
        .select(*_ARM, "likes", "views")
        .unionByName(new_users_df, allowMissingColumns=True)
    )
    with user_state_sized_for(spark, input_size_bytes(spark, feed)):
        return for_each_batch(increments_df, process_batch, target, interval, "update")


def read_experiment_readout(spark: SparkSession, target: str) -> DataFrame:
    """Read the current metrics for each experiment arm."""
    return tables.read_table(
        spark, f"{target}/board", StructType.fromDDL(_READOUT_SCHEMA)
    )
