"""Tests for the command-line interface."""

import json
from datetime import datetime

import pytest

from feedgauge.cli import COMMANDS, build_parser, main
from feedgauge.plans import inputs
from feedgauge.sources.logs import Source
from tests.builders import day
from tests.compare import collect_rows


@pytest.mark.parametrize("command", [[], *([name] for name in COMMANDS)], ids=" ".join)
def test_help_is_available(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: feedgauge" in capsys.readouterr().out


def test_options_are_typed_and_use_job_defaults():
    source_json = json.dumps(
        {
            "location": "app.messages",
            "format": "table",
            "columns": {"event_time": "time"},
        }
    )
    arguments = [
        "check-alerts",
        "--feed",
        "f",
        "--messages",
        source_json,
        "--target",
        "t",
        "--now",
        "2023-06-14T19:50",
    ]
    options = build_parser().parse_args(arguments)
    assert options.messages == Source("app.messages", "table", {"event_time": "time"})
    assert (options.feed, options.now, options.threshold) == (
        Source("f"),
        datetime(2023, 6, 14, 19, 50),
        0.25,
    )


def test_job_runs_from_cli_arguments(spark, awkward_dir, target):
    period_args = ["--start", "2023-05-31", "--end", "2023-06-06"]
    feed_args = ["--feed", inputs.path(awkward_dir, "feed_actions")]
    main(
        [
            "linearized-likes-test",
            *feed_args,
            "--target",
            target,
            *period_args,
            "--pairs",
            "0:3",
            "1:2",
        ]
    )
    assert collect_rows(
        spark.read.parquet(f"{target}/result"), "group_a", "group_b"
    ) == [(0, 3), (1, 2)]


def test_plan_writes_result_to_target(spark, awkward_dir, target, capsys):
    main(
        [
            "plan",
            "--name",
            "weekly_growth",
            "--data-dir",
            awkward_dir,
            "--target",
            target,
        ]
    )
    assert (
        spark.read.parquet(target).count() == 17
        and "churned" in capsys.readouterr().out
    )


def test_plan_accepts_date_and_group_overrides(spark, awkward_dir, target):
    plan_args = ["plan", "--name", "cumulative_daily_test", "--data-dir", awkward_dir]
    main(
        [
            *plan_args,
            "--target",
            target,
            "--period",
            "2023-06-12",
            "2023-06-13",
            "--pairs",
            "4:1",
        ]
    )
    expected = [(4, 1, day("06-12")), (4, 1, day("06-13"))]
    assert (
        collect_rows(spark.read.parquet(target), "group_a", "group_b", "through_date")
        == expected
    )
    with pytest.raises(TypeError, match="run_date"):
        main([*plan_args, "--run-date", "2023-06-12"])
