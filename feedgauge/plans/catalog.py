"""Discover plans and run them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedgauge.experiments.pairs import Pair
from feedgauge.plans import (
    activity,
    audience,
    experiments,
    loading,
    models,
    monitoring,
    reports,
    streams,
)
from feedgauge.plans.settings import Period

Plan = Callable[..., DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            activity,
            reports,
            audience,
            monitoring,
            loading,
            experiments,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_plan(
    spark: SparkSession,
    name: str,
    data_dir: str,
    target: str | None = None,
    run_date: date | None = None,
    now: datetime | None = None,
    period: Period | None = None,
    groups: Pair | None = None,
    pairs: Sequence[Pair] | None = None,
) -> DataFrame:
    """Run the named plan on ``data_dir``, optionally writing the result to a new ``target`` directory.

    The remaining parameters override the plan's default dates and groups. Unsupported overrides raise ``TypeError``.
    """
    plans = discover_plans()
    if name not in plans:
        raise ValueError(f"Unknown plan {name!r}; choose from {', '.join(plans)}")
    overrides = {
        "run_date": run_date,
        "now": now,
        "period": period,
        "groups": groups,
        "pairs": pairs,
    }
    result_df = plans[name](
        spark,
        data_dir,
        **{key: value for key, value in overrides.items() if value is not None},
    )
    if target is None:
        return result_df
    result_df.write.parquet(target)
    return spark.read.parquet(target)
