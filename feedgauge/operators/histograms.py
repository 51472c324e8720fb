"""Equal-width histogram tables for dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from feedgauge.functions.measures import unpivot_metrics, sums
from feedgauge.relational.skew import join_salted


def histogram(
    df: DataFrame, column: str, bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Count the finite values (``units``) in each of ``bins`` bins per group, including empty bins.

    Bins span each group's minimum to maximum value, and the last bin includes its upper edge. If a group
    has a single distinct value, its range is padded by 0.5 on each side.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    finite_values = df.select(*by, col(column).cast("double").alias("value")).where(
        F.abs(value) < float("inf")
    )
    pad = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    bounds = finite_values.groupBy(*by).agg(
        (F.min(value) - pad).alias("low"), (F.max(value) + pad).alias("high")
    )
    bin_index = least(floor(bins * (value - low) / (high - low)), lit(bins - 1)).cast(
        "int"
    )
    return (
        join_salted(finite_values.groupBy(*by, "value").count(), bounds, by)
        .groupBy(*by, "low", "high", bin_index.alias("bin"))
        .agg(*sums("count"))
        .groupBy(*by, "low", "high")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            *by,
            "bin",
            (low + col("bin") * (high - low) / bins).alias("bin_low"),
            (low + (col("bin") + 1) * (high - low) / bins).alias("bin_high"),
            coalesce(try_element_at("counts", "bin"), lit(0)).alias("units"),
        )
    )


def metric_histograms(
    df: DataFrame, metrics: Sequence[str], bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a ``histogram`` for each column in ``metrics``, labelled by ``metric``."""
    return histogram(
        df.select(*by, unpivot_metrics(metrics)), "value", bins, ["metric", *by]
    )
