"""Spark session settings that the library relies on."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins are only hinted when one side is bounded; otherwise adaptive execution handles broadcasts and skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets iterative algorithms reuse compiled code across iterations.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MAX_PARTITION_BYTES = "spark.sql.files.maxPartitionBytes"
_INITIAL_PARTITION_NUM = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_CHANGELOG_CHECKPOINTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
# A log row takes about ten bytes on disk and over a hundred in a task's hash table or sort buffer.
_LOG_BYTES_PER_SPLIT = 16 * 2**20
_LOG_BYTES_PER_PARTITION = 8 * 2**20
# Rows are pre-aggregated by user before reaching the state store, and each state partition costs a commit per batch.
_LOG_BYTES_PER_USER_PARTITION = 32 * 2**20
# State grows with the number of users, so store it off-heap and checkpoint only each batch's changes.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    _CHANGELOG_CHECKPOINTING: "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("feedgauge").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def isolated_session(spark: SparkSession, **views: DataFrame) -> SparkSession:
    """Clone the session with ``views`` registered as temp views. Changes to the clone do not affect the original."""
    staging_views = {name: f"carrier_{uuid.uuid4().hex}" for name in views}
    for name, df in views.items():
        # Dropping a view also uncaches any identical plan, so add a no-op filter to make the plan differ.
        df.where("true").createTempView(staging_views[name])
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, staging_view in staging_views.items():
        cloned_session.table(staging_view).createOrReplaceTempView(name)
        for session in (cloned_session, spark):
            session.catalog.dropTempView(staging_view)
    return cloned_session


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC, which the logs and all derived dates and buckets use."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def tune_partition_sizes(spark: SparkSession, log_bytes: int) -> None:
    """Tune input and shuffle partitioning so the data per task stays bounded as the log grows.

    Files are read in small splits, unless a split size is already configured. Large logs start with more shuffle
    partitions, which adaptive execution coalesces if they turn out to be small.
    """
    if spark.conf.get(_MAX_PARTITION_BYTES, None) is None:
        spark.conf.set(_MAX_PARTITION_BYTES, _LOG_BYTES_PER_SPLIT)
    required = log_bytes // _LOG_BYTES_PER_PARTITION
    if required > int(
        spark.conf.get(_INITIAL_PARTITION_NUM, None) or shuffle_partitions(spark)
    ):
        spark.conf.set(_INITIAL_PARTITION_NUM, required)


def add_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. On a cluster, ship it with ``--py-files``."""
    sc = spark.sparkContext
    project_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and project_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, project_root])


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config value, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def overriding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a config value and restore the previous one on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def task_slots(spark: SparkSession) -> int:
    """Return the default parallelism, used as the partition count for small but compute-heavy inputs."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to keep adaptive execution from coalescing before a fan-out."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB and one partition per task slot for streams started in this block, unless configured otherwise.

    A stream's partition count is fixed on its first run, and every micro-batch commits state for each partition,
    so Spark's default is too low for a large cluster and far too high for a small one.
    """
    with ExitStack() as stack:
        for key, value in {
            _SHUFFLE_PARTITIONS: str(task_slots(spark)),
            **_STREAM_SETTINGS,
        }.items():
            stack.enter_context(setting(spark, key, value))
        yield


@contextmanager
def state_sized_for(spark: SparkSession, log_bytes: int) -> Iterator[None]:
    """Give streams started in this block enough partitions to hold per-row state for a ``log_bytes`` backlog."""
    configured = spark.conf.get(_SHUFFLE_PARTITIONS, None)
    required = log_bytes // _LOG_BYTES_PER_PARTITION
    with ExitStack() as stack:
        if required > int(configured or task_slots(spark)):
            stack.enter_context(overriding(spark, _SHUFFLE_PARTITIONS, str(required)))
            # Limit the write buffer size, since each partition retains its own buffer between micro-batches.
            stack.enter_context(
                setting(
                    spark,
                    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB",
                    "16",
                )
            )
        yield


@contextmanager
def user_state_sized_for(spark: SparkSession, log_bytes: int) -> Iterator[None]:
    """Give streams started in this block enough partitions to aggregate a ``log_bytes`` backlog by user.

    Adaptive execution does not repartition streaming state, so each task would otherwise hash a fixed fraction
    of all keys.
    """
    configured = spark.conf.get(_SHUFFLE_PARTITIONS, None)
    required = log_bytes // _LOG_BYTES_PER_USER_PARTITION
    with ExitStack() as stack:
        if required > int(configured or task_slots(spark)):
            stack.enter_context(overriding(spark, _SHUFFLE_PARTITIONS, str(required)))
            # With changelog checkpointing, each partition's write buffer would stay unflushed after its task ends.
            stack.enter_context(setting(spark, _CHANGELOG_CHECKPOINTING, "false"))
        yield
