"""Test job outputs, idempotency and recovery from interrupted runs."""

import shutil
from pathlib import Path
from unittest.mock import DEFAULT, patch

import pytest

from feedgauge.jobs import compaction, experiments, loads, reports, slices, upkeep
from feedgauge.plans import activity_sql, inputs, loading, loading_sql
from feedgauge.plans.settings import AA_WEEK, TEST_WEEK
from feedgauge.sources.increments import IncrementalSummary
from feedgauge.sources.logs import read_feed
from feedgauge.sources.schemas import EXPORT_LINES, SLICES, SchemaError
from tests.builders import (
    arrow_table,
    at,
    day,
    feed_log,
    frame,
    like,
    logs,
    message,
    view,
)
from tests.compare import assert_matches_sql, assert_rows, list_data_files, collect_rows


def read_output_table(spark, target, table):
    return spark.read.parquet(f"{target}/{table}")


def test_app_report_identifies_existing_users_from_stored_user_days(spark, tmp_path):
    # For a run on 06-14, the lookback window starts on 03-06 and the last finalized day is 05-23.
    finalized = [
        view(1, "03-05 23:59"),
        view(2, "03-06 00:00"),
        message(3, 9, "05-23 23:59"),
        view(3, "05-23 10:00"),
    ]
    recent = [
        view(4, "05-24 00:00"),
        *(view(user) for user in range(1, 6)),
        message(6, 1, source="ads"),
    ]
    user_days_path = str(tmp_path / "user-days")

    def run_report(rows, name, **options):
        return reports.app_report(
            spark, *logs(spark, rows), str(tmp_path / name), day("06-14"), **options
        )

    expected_df = run_report(finalized + recent, "from-logs")
    assert collect_rows(expected_df.where("metric = 'new_users'"), "value") == [(3,)]
    assert_rows(
        run_report(finalized + recent, "first", user_days=user_days_path),
        collect_rows(expected_df),
    )
    assert_rows(
        run_report(recent, "second", user_days=user_days_path),
        collect_rows(expected_df),
    )
    assert_rows(
        spark.read.parquet(user_days_path), [(2, day("03-06")), (3, day("05-23"))]
    )


def test_slice_rerun_overwrites_only_its_date_partition(spark, target):
    slices.load_slices(
        spark,
        *logs(spark, [view(1, "06-12 10:00"), view(1)]),
        target,
        day("06-14"),
        days=2,
    )
    for _ in range(2):
        slices.load_slices(
            spark, *logs(spark, [view(2, os="Android")]), target, day("06-14")
        )
    os_df = (
        spark.read.parquet(target)
        .where("dimensions = 'os'")
        .select("event_date", "dimensions_value", "views")
    )
    assert_rows(os_df, [(day("06-12"), "iOS", 1), (day("06-13"), "Android", 1)])


def test_catalog_load_overwrites_date_range_and_rejects_schema_mismatch(spark, target):
    def load(rows, table, start_date):
        log_dfs = [log_df.drop("loaded_at") for log_df in logs(spark, rows)]
        return slices.load_slices_into_table(
            spark, *log_dfs, "analytics", table, day("06-13"), start_date
        )

    spark.sql(f"CREATE DATABASE analytics LOCATION '{target}'")
    load([view(1, "06-11 10:00"), view(1, "06-12 10:00"), view(1)], "slices", None)
    load([view(2, os="Android")], "slices", day("06-12"))
    os_df = spark.sql(
        "SELECT event_date, dimensions_value FROM analytics.slices WHERE dimensions = 'os'"
    )
    assert_rows(os_df, [(day("06-11"), "iOS"), (day("06-13"), "Android")])
    spark.range(1).write.saveAsTable("analytics.other")
    with pytest.raises(SchemaError):
        load([view(1)], "other", None)
    assert spark.table("analytics.other").count() == 1


def test_interrupted_backfill_resumes_after_last_completed_step(
    spark, awkward_dir, target
):
    def backfill(name):
        source_paths = inputs.log_paths(awkward_dir)
        return slices.backfill_slices(
            spark, *source_paths, target, name, day("06-13"), days_per_step=7
        )

    with patch.object(
        slices,
        "write_daily_slices",
        wraps=slices.write_daily_slices,
        side_effect=[DEFAULT, OSError],
    ):
        with pytest.raises(OSError):
            backfill("june")
    first_partition = f"{target}/event_date=2023-02-20"
    written_files = list_data_files(first_partition)
    assert_matches_sql(
        backfill("june"), activity_sql.DAILY_SLICES_BACKFILL, awkward_dir
    )
    assert written_files and list_data_files(first_partition) == written_files
    backfill("july")
    assert list_data_files(first_partition) != written_files


def test_repair_quarantines_duplicates_and_lists_dates_to_reload(spark, target):
    def make_row(date, dimension, views):
        return dict(
            zip(SLICES.names, (day(date), dimension, "x", views, 0, 0, 0, 0, 0))
        )

    complete = [
        make_row("06-01", dimension, 5) for dimension in ("gender", "age", "os")
    ]
    table = arrow_table(
        [
            *complete,
            make_row("06-01", "os", 5),
            make_row("06-01", "os", 4),
            make_row("06-03", "os", 1),
        ],
        SLICES,
    )
    slices.repair_slice_table(spark, spark.createDataFrame(table), target, day("06-14"))
    assert collect_rows(
        read_output_table(spark, target, "dropped"), "dimensions", "views"
    ) == [("os", 4), ("os", 5)]
    to_reload = collect_rows(
        read_output_table(spark, target, "reload"), "event_date", "reason"
    )
    assert to_reload == [(day("06-02"), "missing"), (day("06-03"), "incomplete")]


def test_reports_are_stored_once_per_date(spark, target):
    log_dfs = logs(
        spark,
        [
            view(1, "06-12 10:00"),
            message(1, 2, "06-12 10:00"),
            view(2),
            like(2),
            message(2, 1),
        ],
    )
    for run_date in ("06-13", "06-14", "06-14"):
        reports.feed_report(spark, log_dfs[0], f"{target}/feed", day(run_date))
        reports.app_report(spark, *log_dfs, f"{target}/app", day(run_date))
    for table, column, rows_per_date in [
        ("feed/digest", "run_date", [1, 1]),
        ("feed/trend", "run_date", [4, 8]),
        ("app/digest", "report_date", [10, 10]),
        ("app/overview", "report_date", [1, 2]),
        ("app/trend", "report_date", [7, 14]),
    ]:
        assert [
            n
            for _, n in collect_rows(
                read_output_table(spark, target, table).groupBy(column).count()
            )
        ] == rows_per_date


def test_alerts_handle_midnight_boundary_and_retries(spark, target):
    times = [
        "06-06 23:45",
        "06-12 23:45",
        "06-13 23:45",
        "06-07 00:00",
        "06-13 00:00",
        "06-14 00:00",
    ]
    baseline_rows = [
        row for time in times for row in (view(1, time), message(1, 2, time))
    ]
    spike_dfs = logs(
        spark, [*baseline_rows, view(1, "06-13 23:50"), message(1, 2, "06-14 00:05")]
    )
    for now in ("06-14 00:01", "06-14 00:16", "06-14 00:20"):
        reports.check_alerts(spark, *spike_dfs, target, at(now))
    expected_alerts = [(at("06-13 23:45"), "views"), (at("06-14 00:00"), "messages")]
    assert (
        collect_rows(read_output_table(spark, target, "alerts"), "bucket_ts", "metric")
        == expected_alerts
    )
    assert collect_rows(
        read_output_table(spark, target, "context").select("metric").distinct()
    ) == [("messages",), ("views",)]
    reports.check_alerts(spark, *logs(spark, baseline_rows), target, at("06-14 00:25"))
    assert (
        collect_rows(read_output_table(spark, target, "alerts"), "bucket_ts", "metric")
        == expected_alerts[:1]
    )


@pytest.mark.parametrize(
    ("job", "arguments", "sizes"),
    [
        (
            experiments.aa_test,
            (*AA_WEEK, (2, 3), 5, 200),
            {"replicates": 200, "histogram": 30, "result": 1},
        ),
        (
            experiments.smoothed_ctr_test,
            (*TEST_WEEK, (1, 2)),
            {"histogram": 40, "result": 1},
        ),
        (
            experiments.bootstrap_ctr,
            (*TEST_WEEK, (1, 2), 50),
            {"replicates": 100, "histogram": 60},
        ),
        (
            experiments.linearized_likes_test,
            (*TEST_WEEK, [(0, 3), (0, 2)]),
            {"histogram": 40, "result": 2},
        ),
    ],
)
def test_experiment_jobs_write_expected_row_counts(
    spark, awkward_dir, target, job, arguments, sizes
):
    job(spark, inputs.path(awkward_dir, "feed_actions"), target, *arguments)
    assert {
        table: read_output_table(spark, target, table).count() for table in sizes
    } == sizes


def test_runs_with_different_parameters_are_stored_separately(
    spark, awkward_dir, target
):
    for alpha in (5, 50, 5.0):
        experiments.smoothed_ctr_test(
            spark, inputs.feed(spark, awkward_dir), target, *TEST_WEEK, (1, 2), alpha
        )
    labels = collect_rows(read_output_table(spark, target, "result"), "test")
    assert [label.split("_")[-1] for (label,) in labels] == ["alpha5.0", "alpha50.0"]


def test_reversed_date_range_raises_instead_of_returning_empty_result(
    spark, awkward_dir, target
):
    with pytest.raises(ValueError, match="no days"):
        experiments.aa_test(
            spark,
            inputs.path(awkward_dir, "feed_actions"),
            target,
            *AA_WEEK[::-1],
            (2, 3),
        )


def test_file_ingestion_is_idempotent(spark, tmp_path, target):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    line = '{"user_id": 1, "time": "2023-06-13 12:00:00"}\n'
    # The malformed line is synthetic test data.
    (landing_dir / "first 1+1.jsonl").write_text(line + line + "cut off {")
    loads.load_feed_files(spark, str(landing_dir), target)
    (landing_dir / "second.jsonl").write_text(line)
    for _ in range(2):
        result_df = loads.load_feed_files(spark, str(landing_dir), target)
    expected = [
        ("first 1+1.jsonl", "ok", 2),
        ("first 1+1.jsonl", "malformed", 1),
        ("second.jsonl", "ok", 1),
    ]
    assert_rows(result_df.groupBy("file_name", "verdict").count(), expected)
    assert collect_rows(
        read_output_table(spark, target, "quarantine"), "line_text"
    ) == [("cut off {",)]
    assert read_feed(spark, f"{target}/log").count() == 3


def test_merge_is_append_only_and_idempotent(spark, awkward_dir, target):
    log = f"{target}/log"
    quarantine = f"{target}/quarantine"
    source = inputs.path(awkward_dir, "feed_export_lines")
    loads.import_feed(spark, inputs.path(awkward_dir, "feed_actions"), log)
    files_after_import = list_data_files(log)
    first_run = loads.merge_feed_delivery(spark, source, log, quarantine).toPandas()
    files_after_merge = list_data_files(log)
    second_run = loads.merge_feed_delivery(spark, source, log, quarantine).toPandas()
    assert files_after_import < files_after_merge == list_data_files(log)
    assert first_run.rows_inserted.sum() > 0 == second_run.rows_inserted.sum()
    assert (
        spark.read.parquet(quarantine).count()
        == spark.read.parquet(source).count() - first_run.lines_valid.sum()
    )


def test_load_merge_and_compaction_work_on_same_log(spark, tmp_path, target):
    def make_json_line(user):
        return f'{{"user_id": {user}, "time": "2023-06-13 12:00:00"}}'

    landing_dir = tmp_path / "landing"
    log_path = f"{target}/log"
    landing_dir.mkdir()
    for loaded_user, merged_user in ((1, 2), (3, 4)):
        (landing_dir / f"{loaded_user}.jsonl").write_text(make_json_line(loaded_user))
        loads.load_feed_files(spark, str(landing_dir), target)
        lines_df = frame(
            spark,
            [(n, "x", make_json_line(n)) for n in (loaded_user, merged_user)],
            EXPORT_LINES.toDDL(),
        )
        loads.merge_feed_delivery(spark, lines_df, log_path, f"{target}/rejected")
        assert collect_rows(
            compaction.compact_log(spark, log_path, day("06-14")), "files_after"
        ) == [(1,)]
    assert collect_rows(read_feed(spark, log_path), "user_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


@pytest.mark.parametrize("partitions", [[], ["event_date", "os"]])
def test_merge_rejects_unexpected_partitioning_before_writing(
    spark, awkward_dir, target, partitions
):
    feed_log(spark, [view(1)]).write.partitionBy(*partitions).parquet(f"{target}/log")
    files_before = list_data_files(target)
    source = inputs.path(awkward_dir, "feed_export_lines")
    with pytest.raises(ValueError, match="not stored by event_date alone"):
        loads.merge_feed_delivery(
            spark, source, f"{target}/log", f"{target}/quarantine"
        )
    assert list_data_files(target) == files_before


def test_compaction_preserves_partition_contents(spark, awkward_dir):
    report_df = loading.feed_log_compaction(spark, awkward_dir)
    reference_sql = """
        SELECT event_time::DATE AS event_date, count(*) AS row_count, count(DISTINCT feed_actions) AS distinct_rows,
               count(DISTINCT user_id) AS users, count(DISTINCT loaded_at::DATE) AS loads,
               max(loaded_at) AS last_loaded_at
        FROM feed_actions GROUP BY ALL
    """
    assert_matches_sql(
        report_df.drop("files_before", "bytes_before", "files_after"),
        reference_sql,
        awkward_dir,
    )
    file_count_invariant = "files_before >= loads AND files_after = if(event_date < '2023-06-14', 1, files_before)"
    assert report_df.where(f"NOT ({file_count_invariant})").isEmpty()


def test_restatement_updates_only_metrics_changed_by_late_data(spark, target):
    on_time_rows = [
        view(1, "05-10 10:00"),
        view(1, "06-10 10:00", loaded_at=at("06-11 10:59:59")),
    ]
    assert upkeep.restate_figures(
        spark, *logs(spark, on_time_rows), target, day("06-11")
    ).isEmpty()
    may_files = list_data_files(f"{target}/month=2023-05-01")
    updated_dfs = logs(
        spark, [*on_time_rows, like(1, "06-10 10:01", loaded_at=at("06-11 11:00"))]
    )
    assert_rows(
        upkeep.restate_figures(spark, *updated_dfs, target, day("06-14")),
        [(day("06-10"), "likes", 0, 1)],
    )
    restated_files = list_data_files(target)
    upkeep.restate_figures(spark, *updated_dfs, target, day("06-14"))
    assert (
        may_files < restated_files == list_data_files(target)
        and spark.read.parquet(target).count() == 10
    )


def test_registry_handles_repeated_and_interrupted_updates(spark, awkward_dir, target):
    def update_registry(until):
        return upkeep.update_user_registry(
            spark, *inputs.log_paths(awkward_dir), target, until
        )

    for until in ("01-01", "06-03", "06-03", "05-01", "06-12"):
        update_registry(at(until))
    # Simulate an interrupted write by deleting the completion marker of the latest closed partition.
    max(Path(target).glob("loaded=[0-9]*[0-9]/_COMPLETE")).unlink()
    update_registry(None)
    assert_matches_sql(
        update_registry(None), loading_sql.USER_REGISTRY_UPSERT, awkward_dir
    )


def test_registry_upserts_rows_with_seen_load_time_without_rewriting_other_users(
    spark, target
):
    rows = [view(9, "06-12 10:00"), view(1)]
    upkeep.update_user_registry(spark, *logs(spark, rows), target)
    finalized_files = list_data_files(next(Path(target).glob("loaded=start_*")))
    registry_df = upkeep.update_user_registry(
        spark, *logs(spark, [*rows, view(2), view(1), view(3, "06-14")]), target
    )
    assert_rows(
        registry_df.select("user_id", "feed_rows"), [(1, 2), (2, 1), (3, 1), (9, 1)]
    )
    assert (
        finalized_files < list_data_files(target)
        and spark.read.parquet(target).count() == 4
    )


def test_incremental_summary_compacts_increments(spark, target):
    def sum_by_user(df):
        return df.groupBy("user_id").sum("post_id").toDF("user_id", "post_id")

    log_df = feed_log(
        spark, [view(1, f"06-0{day_number}") for day_number in range(1, 7)]
    )
    summary = IncrementalSummary(sum_by_user(log_df).schema, sum_by_user, max_parts=2)
    for day_number in range(1, 7):
        summary.update(log_df, sum_by_user, target, at(f"06-0{day_number} 12:00"))
        assert_rows(summary.read(spark, target), [(1, day_number)])
    assert spark.read.parquet(target).count() <= 3


def test_late_data_splits_and_merges_attribute_history_intervals(spark, target):
    rows = [
        view(1, "06-01 10:00"),
        view(1, "06-03 10:00"),
        view(1, "06-02 10:00", os="Android", loaded_at=at("06-04")),
    ]
    log_dfs = logs(spark, [*rows, message(1, 2, "06-02 10:00", loaded_at=at("06-05"))])
    snapshots = []
    for until in ("06-04", "06-05", "06-05", "06-06"):
        upkeep.update_attribute_history(spark, *log_dfs, target, at(until))
        snapshots.append(
            [
                os
                for _, os in collect_rows(
                    upkeep.read_attribute_history(spark, target), "version", "os"
                )
            ]
        )
    assert snapshots == [
        ["iOS"],
        ["iOS", "Android", "iOS"],
        ["iOS", "Android", "iOS"],
        ["iOS"],
    ]
