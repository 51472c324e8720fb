"""Paths and readers for a data directory, which holds one ``<name>.parquet`` table per input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.sources import schemas
from feedgauge.sources.logs import read_with_schema, read_feed, read_messages


def path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def log_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the feed and message logs."""
    return path(data_dir, "feed_actions"), path(data_dir, "message_actions")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log."""
    return read_feed(spark, path(data_dir, "feed_actions"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log."""
    return read_messages(spark, path(data_dir, "message_actions"))


def logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message logs."""
    return feed(spark, data_dir), messages(spark, data_dir)


def experiment_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the experiment plans table."""
    return read_with_schema(
        spark, path(data_dir, "experiment_plans"), schemas.EXPERIMENT_PLANS
    )


def export_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the raw lines of an archived export."""
    return read_with_schema(spark, path(data_dir, table_name), schemas.EXPORT_LINES)
