"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedgauge.experiments.pairs import Pair
from feedgauge.jobs import compaction, experiments, loads, reports, slices, upkeep
from feedgauge.plans.catalog import discover_plans, run_plan
from feedgauge.plans.settings import Period
from feedgauge.session import build_session
from feedgauge.sources.logs import Readable, Source
from feedgauge.streaming.batches import follow
from feedgauge.streaming.experiments import start_experiment_board
from feedgauge.streaming.ingest import (
    start_feed_dedup,
    start_feed_load,
    start_message_load,
)
from feedgauge.streaming.monitoring import start_alerts, start_monitor_metrics
from feedgauge.streaming.new_users import start_new_users
from feedgauge.streaming.slices import start_daily_slices

COMMANDS: dict[str, Callable] = {
    "load-slices": slices.load_slices,
    "load-slice-table": slices.load_slices_into_table,
    "backfill-slices": slices.backfill_slices,
    "import-slices": slices.import_slices,
    "repair-slices": slices.repair_slice_table,
    "load-user-activity": slices.load_user_activity,
    "feed-report": reports.feed_report,
    "app-report": reports.app_report,
    "app-trends": reports.app_trends,
    "check-alerts": reports.check_alerts,
    "sql": reports.ask_logs,
    "assign-users": experiments.assign_users,
    "assign-clusters": experiments.assign_contact_clusters,
    "sample-users": experiments.sample_users,
    "aa-test": experiments.aa_test,
    "smoothed-ctr-test": experiments.smoothed_ctr_test,
    "bootstrap-ctr": experiments.bootstrap_ctr,
    "linearized-likes-test": experiments.linearized_likes_test,
    "scorecard": experiments.experiment_scorecard,
    "load-feed-files": loads.load_feed_files,
    "load-message-files": loads.load_message_files,
    "import-feed": loads.import_feed,
    "merge-feed-delivery": loads.merge_feed_delivery,
    "compact-log": compaction.compact_log,
    "restate-figures": upkeep.restate_figures,
    "update-registry": upkeep.update_user_registry,
    "read-registry": upkeep.read_user_registry,
    "update-attributes": upkeep.update_attribute_history,
    "read-attributes": upkeep.read_attribute_history,
    "store-sketches": upkeep.store_user_sketches,
    "stream-metrics": start_monitor_metrics,
    "stream-alerts": start_alerts,
    "stream-slices": start_daily_slices,
    "stream-new-users": start_new_users,
    "stream-experiments": start_experiment_board,
    "stream-dedup": start_feed_dedup,
    "stream-feed-files": start_feed_load,
    "stream-message-files": start_message_load,
    "plan": run_plan,
}


def source(text: str) -> Source:
    """A Parquet path, or a JSON object with the fields of a ``Source``."""
    return Source(**json.loads(text)) if text.startswith("{") else Source(text)


def pair(text: str) -> Pair:
    """Parse a pair of group ids in ``control:treatment`` format."""
    control, treatment = text.split(":")
    return int(control), int(treatment)


_ARGUMENT_OPTIONS_BY_TYPE = {
    Readable: {"type": source, "metavar": "SOURCE"},
    str: {},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    Period: {
        "type": date.fromisoformat,
        "metavar": ("FIRST_DAY", "LAST_DAY"),
        "nargs": 2,
    },
    Pair: {"type": pair, "metavar": "CONTROL:TREATMENT"},
    Sequence[Pair]: {"type": pair, "metavar": "CONTROL:TREATMENT", "nargs": "+"},
    Mapping[str, object]: {"type": json.loads, "metavar": "JSON"},
}
_ARGUMENT_OPTIONS_BY_TYPE |= {
    hint | None: options for hint, options in _ARGUMENT_OPTIONS_BY_TYPE.items()
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures, type hints and docstrings."""
    parser = argparse.ArgumentParser(
        prog="feedgauge", epilog=f"SOURCE: {source.__doc__} Times are UTC."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        hints = get_type_hints(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        if job is run_plan:
            subparser.epilog = f"Plans: {', '.join(discover_plans())}."
        for parameter in inspect.signature(job).parameters.values():
            if hints[parameter.name] is SparkSession:
                continue
            optional_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            argument_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else optional_kwargs
            )
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                **argument_kwargs,
                **_ARGUMENT_OPTIONS_BY_TYPE[hints[parameter.name]],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exits with a non-zero status on failure so that a scheduler can retry."""
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feedgauge").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if isinstance(result, StreamingQuery):
        follow(result)
    elif isinstance(result, DataFrame) and rows_to_show:
        result.show(rows_to_show, truncate=40)
