"""Ingestion jobs that load incoming data into the event log tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, current_timestamp, lit, to_date, when
from pyspark.sql.types import StructType

from feedgauge.relational.frames import distinct_values, filter_new_rows
from feedgauge.scratch import materialize
from feedgauge.sources import schemas, tables
from feedgauge.sources.deliveries import is_rejected, parse_feed_lines
from feedgauge.sources.logs import Readable, read_with_schema, read_feed
from feedgauge.streaming import ingest


def load_feed_files(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Incrementally load new JSON Lines files and return the outcome of every line processed so far.

    Valid rows go to ``log`` under ``target``, partitioned by event date, and invalid lines to ``quarantine``.
    """
    ingest.start_feed_load(spark, landing, target).awaitTermination()
    return _read_line_outcomes(spark, target, schemas.FEED)


def load_message_files(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Incrementally load new TSV files and return the outcome of every line processed so far.

    Valid rows go to ``log`` under ``target``, partitioned by event date, and invalid lines to ``quarantine``.
    """
    ingest.start_message_load(spark, landing, target).awaitTermination()
    return _read_line_outcomes(spark, target, schemas.MESSAGES)


def import_feed(spark: SparkSession, feed: Readable, target: str) -> None:
    """Copy a feed log into a table partitioned by event date, overwriting the partitions it covers."""
    tables.require_daily_layout(spark, target)
    tables.overwrite_partitions(read_feed(spark, feed), target, ["event_date"])


def merge_feed_delivery(
    spark: SparkSession, lines: Readable, target: str, quarantine: str
) -> DataFrame:
    """Insert delivered events that are not yet in the feed log at ``target`` and return daily row counts.

    Deduplication scans only the dates in the delivery, and inserts are appended as new files.
    The merge is idempotent: a rerun or a retry after a failure inserts only the rows still missing.
    """
    tables.require_daily_layout(spark, target)
    parsed_df = parse_feed_lines(read_with_schema(spark, lines, schemas.EXPORT_LINES))
    parsed_df = materialize(
        parsed_df.withColumn("line_text", when(is_rejected(), col("line_text"))),
        "delivery",
    )
    rejected_df = parsed_df.where(is_rejected()).select(
        *schemas.EXPORT_LINES.names, "verdict"
    )
    quarantined_df = tables.read_table(spark, quarantine, rejected_df.schema)
    tables.append_rows(
        filter_new_rows(rejected_df, quarantined_df, rejected_df.columns), quarantine
    )

    valid_df = parsed_df.where(~is_rejected()).withColumn(
        "event_date", to_date("event_time")
    )
    events = valid_df.select(*schemas.FEED_EVENT_COLUMNS, "event_date").distinct()
    # A DataFrame's file listing is fixed when it is created, so this snapshot excludes the inserts below.
    before_df = tables.read_table(spark, target, events.schema)
    existing_df = before_df.where(
        col("event_date").isin(distinct_values(valid_df, "event_date"))
    )
    inserts_df = materialize(
        filter_new_rows(events, existing_df, schemas.FEED_EVENT_COLUMNS), "inserts"
    )
    tables.append_rows(
        inserts_df.withColumn("loaded_at", current_timestamp()), target, ["event_date"]
    )

    after_df = tables.read_table(spark, target, events.schema)
    return _count_rows_per_day(
        rows_before=before_df,
        lines_valid=valid_df,
        rows_inserted=inserts_df,
        rows_after=after_df,
    )


def _read_line_outcomes(
    spark: SparkSession, target: str, log_schema: StructType
) -> DataFrame:
    rejected_df = ingest.read_quarantine(spark, target).select("file_name", "verdict")
    loaded_df = ingest.read_loaded(spark, target, log_schema).drop(
        "event_date", "loaded_at"
    )
    return rejected_df.unionByName(
        loaded_df.withColumn("verdict", lit("ok")), allowMissingColumns=True
    )


def _count_rows_per_day(**named_dfs: DataFrame) -> DataFrame:
    """Return daily row counts with one column per DataFrame, named after its keyword argument."""
    labelled_dfs = [
        df.select("event_date", lit(name).alias("frame"))
        for name, df in named_dfs.items()
    ]
    count_exprs = [count_if(col("frame") == name).alias(name) for name in named_dfs]
    return (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("event_date")
        .agg(*count_exprs)
    )
