"""Plans for file ingestion, log quality audits and derived table maintenance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_distinct, size, to_date

from feedgauge.functions.measures import sums
from feedgauge.jobs import compaction, loads, upkeep
from feedgauge.operators import quality
from feedgauge.plans import inputs
from feedgauge.plans.settings import REGISTRY_CUTOFFS, RUN_DATE
from feedgauge.scratch import new_scratch_path
from feedgauge.sources.landing import unpack_lines
from feedgauge.sources.tables import read_table
from feedgauge.streaming.replay import replay_loads


def feed_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived feed export to files, load them and return the validation result for each line."""
    landing_dir = new_scratch_path(spark, "landing")
    unpack_lines(inputs.export_lines(spark, data_dir, "feed_export_lines"), landing_dir)
    return loads.load_feed_files(
        spark, landing_dir, new_scratch_path(spark, "feed-load")
    )


def message_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived message export to files, load them and return the validation result for each line."""
    landing_dir = new_scratch_path(spark, "landing")
    unpack_lines(
        inputs.export_lines(spark, data_dir, "message_export_lines"), landing_dir
    )
    return loads.load_message_files(
        spark, landing_dir, new_scratch_path(spark, "message-load")
    )


def feed_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived feed export into a copy of the feed log."""
    log_path = new_scratch_path(spark, "feed-log")
    lines_path = inputs.path(data_dir, "feed_export_lines")
    loads.import_feed(spark, inputs.path(data_dir, "feed_actions"), log_path)
    return loads.merge_feed_delivery(
        spark, lines_path, log_path, new_scratch_path(spark, "quarantine")
    )


def feed_log_compaction(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Replay daily loads into a copy of the feed log, compact it and return row and file statistics per day."""
    feed_df = inputs.feed(spark, data_dir)
    log_path = new_scratch_path(spark, "feed-log")
    replay_loads(feed_df, log_path)
    file_stats_df = compaction.compact_log(spark, log_path, run_date)
    row_counts_df = (
        read_table(spark, log_path, feed_df.schema).groupBy(feed_df.columns).count()
    )
    # collect_set needs a sort-based aggregate, so pre-aggregate with a hash aggregate to reduce its input.
    user_loads_df = row_counts_df.groupBy(
        "event_date", "user_id", to_date("loaded_at").alias("load")
    ).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        F.max("loaded_at").alias("loaded_at"),
    )
    daily_stats_df = user_loads_df.groupBy("event_date").agg(
        *sums("row_count", "distinct_rows"),
        count_distinct("user_id").alias("users"),
        size(collect_set("load")).cast("long").alias("loads"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return daily_stats_df.join(file_stats_df, "event_date")


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and invalid values per log and day."""
    return quality.log_quality_audit(*inputs.logs(spark, data_dir))


def late_rows_restatement(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the daily metrics as published, restate them for late-arriving rows and return those that changed."""
    return upkeep.restate_figures(
        spark, *inputs.log_paths(data_dir), new_scratch_path(spark, "figures"), run_date
    )


def user_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user registry by upserting three incremental batches of the logs."""
    log_dfs = inputs.logs(spark, data_dir)
    output_path = new_scratch_path(spark, "registry")
    for cutoff in REGISTRY_CUTOFFS:
        upkeep.update_user_registry(spark, *log_dfs, output_path, until=cutoff)
    return upkeep.update_user_registry(spark, *log_dfs, output_path)


def user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user attribute history (SCD Type 2) from three incremental batches of the logs."""
    log_dfs = inputs.logs(spark, data_dir)
    output_path = new_scratch_path(spark, "attributes")
    for cutoff in (*REGISTRY_CUTOFFS, None):
        upkeep.update_attribute_history(spark, *log_dfs, output_path, until=cutoff)
    return upkeep.read_attribute_history(spark, output_path)
