"""Tests for streaming jobs with late data, restarts and micro-batch replays."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from feedgauge.sources import schemas
from feedgauge.streaming import experiments, monitoring
from tests.builders import at, day, frame, like, logs, message, view
from tests.compare import collect_rows


def run_with_batch_replay(spark, start_job, target):
    """Return a function that runs a job, deletes its last checkpoint commit, and restarts it to replay that batch."""

    def run_and_replay(*landing_dirs):
        start_job(spark, *landing_dirs, target=target).awaitTermination()
        commits_dir = Path(target, "_checkpoint", "commits")
        last_batch_id = max(
            int(commit.name)
            for commit in commits_dir.iterdir()
            if commit.name.isdigit()
        )
        for commit_file in commits_dir.glob(f"*{last_batch_id}*"):
            commit_file.unlink()
        return start_job(spark, *landing_dirs, target=target)

    return run_and_replay


def write_to_landing(spark, rows, landing_dirs):
    """Append rows to each log's landing directory and return the total size of all data files in bytes."""
    for log_df, landing_dir in zip(logs(spark, rows), landing_dirs):
        log_df.drop("event_date").coalesce(1).write.mode("append").parquet(landing_dir)
    return sum(
        file.stat().st_size
        for landing_dir in landing_dirs
        for file in Path(landing_dir).glob("part-*")
    )


def state_partition_counts(query):
    """Wait for the query to finish and return the distinct shuffle partition counts of its state operators."""
    query.awaitTermination()
    return {
        operator.numShufflePartitions for operator in query.lastProgress.stateOperators
    }


@pytest.mark.parametrize(
    "start_job", [monitoring.start_monitor_metrics, monitoring.start_alerts]
)
def test_monitoring_state_partitions_scale_with_combined_backlog(
    spark, tmp_path, target, monkeypatch, start_job
):
    landing_dirs = [f"{tmp_path}/feed", f"{tmp_path}/messages"]
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    backlog_bytes = write_to_landing(
        spark,
        [row for user in range(80) for row in (view(user % 40), message(user % 20, 1))],
        landing_dirs,
    )
    monkeypatch.setattr(
        "feedgauge.session._LOG_BYTES_PER_USER_PARTITION",
        backlog_bytes // 11,
        raising=False,
    )
    assert state_partition_counts(start_job(spark, *landing_dirs, target)) == {11}
    write_to_landing(
        spark, [like(1), like(40), message(1, 2), view(1, "06-13 13:00")], landing_dirs
    )
    assert state_partition_counts(start_job(spark, *landing_dirs, target)) == {11}
    assert collect_rows(monitoring.read_metrics(spark, target))[0] == (
        at("06-13 12:00"),
        41,
        20,
        2,
        80,
        0.025,
        81,
    )
    assert not list(Path(target).rglob("*.changelog"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_restart_with_larger_backlog_preserves_state_and_partition_count(
    spark, tmp_path, target, monkeypatch
):
    landing_dirs = [f"{tmp_path}/feed", f"{tmp_path}/messages"]
    write_to_landing(spark, [view(1), view(2), message(1, 2)], landing_dirs)
    initial_partitions = state_partition_counts(
        monitoring.start_monitor_metrics(spark, *landing_dirs, target)
    )
    assert list(Path(target).rglob("*.changelog"))
    backlog_bytes = write_to_landing(
        spark, [like(1), view(3), view(3), view(1, "06-13 13:00")], landing_dirs
    )
    monkeypatch.setattr(
        "feedgauge.session._LOG_BYTES_PER_USER_PARTITION",
        backlog_bytes // 11,
        raising=False,
    )
    assert (
        state_partition_counts(
            monitoring.start_monitor_metrics(spark, *landing_dirs, target)
        )
        == initial_partitions
    )
    assert collect_rows(monitoring.read_metrics(spark, target)) == [
        (at("06-13 12:00"), 3, 1, 1, 4, 0.25, 1)
    ]


def test_experiment_board_state_partitions_scale_with_backlog(
    spark, tmp_path, target, monkeypatch
):
    plans_df = frame(
        spark,
        [(7, "ranker", "salt", 2, 0, 1, day("06-01"), None)],
        schemas.EXPERIMENT_PLANS.toDDL(),
    )
    landing_dir = f"{tmp_path}/feed"
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    backlog_bytes = write_to_landing(
        spark,
        [view(user % 40, exp_group=user % 2) for user in range(80)],
        [landing_dir],
    )
    monkeypatch.setattr(
        "feedgauge.session._LOG_BYTES_PER_USER_PARTITION",
        backlog_bytes // 11,
        raising=False,
    )
    assert state_partition_counts(
        experiments.start_experiment_board(spark, landing_dir, plans_df, target)
    ) == {11}
    write_to_landing(spark, [like(0), like(40)], [landing_dir])
    assert state_partition_counts(
        experiments.start_experiment_board(spark, landing_dir, plans_df, target)
    ) == {11}
    readout_rows = collect_rows(experiments.read_experiment_readout(spark, target))
    assert readout_rows == [
        (7, "control", 21, 2, 40, 0.05),
        (7, "treatment", 20, 0, 40, 0.0),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def count_rows_read(func):
    """Call `func` and return the total row count of the Parquet tables and partitions it opens."""
    row_counts = []
    original_parquet = DataFrameReader.parquet

    def read_and_count(reader, *paths):
        row_counts.append((df := original_parquet(reader, *paths)).count())
        return df

    with patch.object(DataFrameReader, "parquet", read_and_count):
        func()
    return sum(row_counts)
