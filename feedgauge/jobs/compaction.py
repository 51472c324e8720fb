"""Compaction of the small files that loads and late-arriving rows leave in a date-partitioned log."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, regexp_extract, to_date

from feedgauge import filesystem
from feedgauge.scratch import cached, materialize
from feedgauge.session import setting
from feedgauge.sources import tables

TARGET_FILE_BYTES = 128 * 2**20


def compact_log(
    spark: SparkSession, log: str, run_date: date, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition before ``run_date`` that has more files than its size requires, leaving rows unchanged.

    Returns ``files_before``, ``bytes_before`` and ``files_after`` per partition. A partition is briefly missing while
    it is overwritten, so a backup is written first, from which the next run restores it after an interruption.
    """
    tables.require_daily_layout(spark, log)
    _recover_interrupted_compaction(spark, log)
    stats_before = materialize(
        _get_daily_file_stats(spark, log).toDF(
            "event_date", "files_before", "bytes_before"
        ),
        "files",
    )
    target_file_count = ceil(col("bytes_before") / file_bytes)
    fragmented = stats_before.where(
        (col("event_date") < run_date) & (col("files_before") > target_file_count)
    )
    if file_counts_by_day := dict(
        fragmented.select("event_date", target_file_count).collect()
    ):
        _rewrite_partitions(spark, log, file_counts_by_day)
    stats_after = _get_daily_file_stats(spark, log).select(
        "event_date", col("files").alias("files_after")
    )
    return stats_before.join(stats_after, "event_date")


def _get_daily_file_stats(spark: SparkSession, log: str) -> DataFrame:
    event_date = to_date(regexp_extract("path", "event_date=([^/]+)/[^/]+$", 1)).alias(
        "event_date"
    )
    return (
        spark.read.format("binaryFile")
        .load(log)
        .groupBy(event_date)
        .agg(count("*").alias("files"), F.sum("length"))
    )


def _rewrite_partitions(
    spark: SparkSession, log: str, file_counts_by_day: dict[date, int]
) -> None:
    partition_paths = [f"{log}/event_date={day}" for day in file_counts_by_day]
    events = spark.read.options(basePath=log, mergeSchema=True).parquet(
        *partition_paths
    )
    # The data is already partitioned by date, so coalescing each date's input splits avoids a shuffle.
    daily_dfs = [
        events.where(col("event_date") == day).coalesce(n_files)
        for day, n_files in file_counts_by_day.items()
    ]
    backup_path = f"{log}/_compaction/{uuid.uuid4().hex}"
    # Without this override, Spark would run a union of single-partition DataFrames as one task.
    parallel_union = setting(spark, "spark.sql.unionOutputPartitioning", "false")
    with parallel_union, cached(
        _union_balanced(daily_dfs).sortWithinPartitions("event_date", "event_time")
    ) as compacted:
        compacted.write.partitionBy("event_date").parquet(backup_path)
        filesystem.touch(spark, f"{backup_path}/_COMPLETE")
        tables.overwrite_without_repartition(compacted, log, ["event_date"])
    filesystem.remove(spark, backup_path)


def _union_balanced(dfs: list[DataFrame]) -> DataFrame:
    """Union the DataFrames as a balanced tree to keep the intermediate query plans small."""
    mid = len(dfs) // 2
    return (
        _union_balanced(dfs[:mid]).union(_union_balanced(dfs[mid:])) if mid else dfs[0]
    )


def _recover_interrupted_compaction(spark: SparkSession, log: str) -> None:
    for marker in filesystem.find(spark, log, "_compaction/*/_COMPLETE"):
        backup_path = f"{log}/{marker.removesuffix('/_COMPLETE')}"
        if not filesystem.exists(spark, f"{backup_path}/_RESTORED"):
            for partition in set(
                filesystem.find(spark, backup_path, "event_date=*")
            ) - set(filesystem.find(spark, log, "*")):
                filesystem.move(
                    spark, f"{backup_path}/{partition}", f"{log}/{partition}"
                )
            filesystem.touch(spark, f"{backup_path}/_RESTORED")
