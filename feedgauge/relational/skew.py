"""Data skew handling: salted joins, broadcast joins and hot key splitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64

from feedgauge.relational.frames import join_null_safe
from feedgauge.scratch import materialize

# Expected sample count for a key at the row limit; the chance of sampling fewer than half as many is negligible.
_SIGHTINGS_AT_LIMIT = 200
_SALTS = 64
_BROADCAST_ROWS = 500_000


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join on a low-cardinality key, such as a group, salting it to spread each value across tasks.

    The join is null-safe. Adaptive execution still broadcasts the lookup if it turns out to be small.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(_SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(_SALTS - 1)))
    )
    return join_null_safe(salted_df, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small enough."""
    return broadcast(table) if table.count() <= _BROADCAST_ROWS else table


def join_lookup(log: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join a log to a lookup, counting the lookup first and broadcasting it if small to avoid a shuffle."""
    lookup = lookup.dropna(subset=list(keys))
    if lookup.count() <= _BROADCAST_ROWS:
        return log.join(broadcast(lookup), list(keys))
    return join_salted(log, lookup.hint("merge"), keys)


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular keys (fewer than about ``limit`` rows) and hot keys (``None`` if there are none).

    Key counts are estimated from a small sample, which only affects routing: every row is in exactly one of
    the two results. The hot keys are materialized, so routing is deterministic across task retries.
    """
    fraction = min(1.0, _SIGHTINGS_AT_LIMIT / limit)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys = materialize(
        sample_counts.where(col("count") >= limit * fraction / 2).select(*keys),
        "hot-keys",
    )
    hot_key_count = hot_keys.count()
    if hot_key_count == 0:
        return df, None
    if hot_key_count <= _BROADCAST_ROWS:
        hot_keys = broadcast(hot_keys)
    return join_null_safe(df, hot_keys, keys, "left_anti"), join_null_safe(
        df, hot_keys, keys, "left_semi"
    )
