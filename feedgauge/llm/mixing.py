"""Mix sources to target weights with entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among all sampling rates that give each source its target word count, entropy balancing picks those with the lowest
relative entropy to a uniform rate of 1. The rates are ``min(max_copies, exp(tilt * size))``, with one tilt per source
that minimizes the convex dual. Newton's method solves for all tilts at once, and the rates are then rounded to integer
copy counts. As a result, upsampling a source favors its long documents and downsampling favors its short ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    exp,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
)

from feedgauge.functions.hashing import uniform
from feedgauge.llm.corpus import deduplicate_by_id
from feedgauge.llm.words import WORD_PATTERN
from feedgauge.relational.frames import join_null_safe
from feedgauge.relational.ranking import running_totals, range_bucket
from feedgauge.relational.skew import broadcast_if_small
from feedgauge.scratch import materialize, release, supersede

_NEWTON_TOLERANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-3
_MIN_PROBABILITY = 1e-12
# Larger in magnitude than any log odds or tilt that can occur.
_EXTREME_LOG_ODDS = 1000.0


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Return a weight expression that cycles through ``weights`` over the sources in name order."""
    return get(lit(list(weights)), col("source_rank") % len(weights))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``size`` in words, ``rate`` and ``copies``, and its source's ``source_size`` and ``target``.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (zero-based, in code point order).
    A budget of ``share`` times the total word count is split across sources by weight; words that a source cannot
    supply within ``max_copies`` are reallocated to the others. Copy counts meet each target to within 0.1%, or until
    adding another document would not reduce the error.

    A null source is treated as a separate source and ranks last. Null or empty text has size 0 and rate 1. Rows with a
    null id are dropped, and duplicate ids keep the row with the greatest text. Ties are broken by the lower id, and the
    result is deterministic for the same rows and ``seed``.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            f"share must not be negative and max_copies must be positive, got {share} and {max_copies}"
        )
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    deduplicated = deduplicate_by_id(
        docs.select("doc_id", "text", col("source").cast("string"))
    )
    doc_sizes = materialize(deduplicated.select("doc_id", "source", size), "sizes")
    sources = broadcast_if_small(
        materialize(
            _compute_source_targets(doc_sizes, weight, share, max_copies), "targets"
        )
    )
    with_targets = join_null_safe(doc_sizes, sources, ["source"])
    tilts = _solve_tilts(
        materialize(with_targets.groupBy("source_rank", "size").count(), "sizes"),
        sources,
        max_copies,
    )
    doc_rates = with_targets.join(broadcast_if_small(tilts), "source_rank").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    rounded = _round_to_copies(
        supersede(doc_sizes, doc_rates, "rates"), max_copies, seed
    )
    return rounded.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document, with all its columns, according to ``copies`` in the plan."""
    doc_structs = deduplicate_by_id(docs).select(
        "doc_id", struct("*").alias("document")
    )
    selected = doc_structs.join(
        broadcast_if_small(
            materialize(plan.where("copies > 0").select("doc_id", "copies"))
        ),
        "doc_id",
    )
    return selected.select(inline(array_repeat("document", col("copies").cast("int"))))


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count. The unpartitioned windows process one row per source, never documents.

    Sources reach capacity in order of capacity per unit of weight. Assuming that only the first k do gives a lower
    bound on the words per unit of weight, and the bound is exact for the true k.
    """
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn(
        "source_rank", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    weighted = ranked.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    capacity = col("source_size") * max_copies
    window = Window.orderBy(
        try_divide(capacity, "weight").asc_nulls_last(), "source_rank"
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(full_window) * share - (
        F.sum(capacity).over(window) - capacity
    )
    remaining_weight = (
        F.sum("weight").over(full_window) - F.sum("weight").over(window) + col("weight")
    )
    bounded = weighted.withColumn(
        "bound", when(col("weight") > 0, remaining_words / remaining_weight)
    )
    target = least(
        capacity, coalesce(F.max("bound").over(full_window), lit(0.0)) * col("weight")
    )
    return bounded.select(
        "source", "source_rank", "source_size", target.alias("target")
    )


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _log_odds(probability: Column) -> Column:
    return log(probability) - log1p(-probability)


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt``, given its document ``count`` per ``size``.

    The gradient of the dual is the expected word count minus the target, and the Hessian is diagonal. Newton steps use
    the log odds of the source's capacity utilization, which are much closer to linear in the tilt. A step that leaves
    the current bracket falls back to bisection.
    """
    target = col("target")
    tilt = col("tilt")
    words = col("words")
    capacity = col("source_size") * max_copies
    initial_tilt = (
        when(target >= capacity, _EXTREME_LOG_ODDS)
        .when(target <= 0, -_EXTREME_LOG_ODDS)
        .otherwise(0.0)
    )
    initial_low = least(log(try_divide(target, "source_size")), lit(0.0))
    state = sources.drop("source").withColumns(
        {"tilt": initial_tilt, "low": initial_low, "high": lit(math.log(max_copies))}
    )

    expected_words = col("count") * col("size") * _sampling_rate(max_copies)
    curvature = F.sum(
        when(_sampling_rate(max_copies) < max_copies, expected_words * col("size"))
    )
    converged = F.abs(words - target) <= _NEWTON_TOLERANCE * (target + 1)
    slope = try_divide(col("curvature") * capacity, words * (capacity - words))
    newton_tilt = tilt - try_divide(
        _log_odds(try_divide(words, capacity))
        - _log_odds(try_divide(target, capacity)),
        slope,
    )
    low = when(words < target, tilt).otherwise(col("low"))
    high = when(words > target, tilt).otherwise(col("high"))
    next_tilt = (
        when(converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )

    evaluated = state
    while True:
        grouped = histogram.join(state, "source_rank").groupBy(state.columns)
        evaluated = supersede(
            evaluated,
            grouped.agg(
                F.sum(expected_words).alias("words"), curvature.alias("curvature")
            ),
            "tilts",
        )
        if evaluated.where(~converged).isEmpty():
            release(histogram)
            return evaluated.select("source_rank", "tilt")
        state = evaluated.withColumns(
            {"tilt": next_tilt, "low": low, "high": high}
        ).select(state.columns)


def _round_to_copies(doc_rates: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Round each rate down, then round up enough documents to close each source's gap to its target word count.

    Documents are prioritized by Pareto sampling (Rosen, 1997), so the probability of rounding up follows the rate's
    fractional part. Once a document does not fit, the remaining gap is filled with smaller ones. If none fit, the
    smallest is rounded up, provided that this reduces the error.
    """
    size = col("size")
    gap = col("gap")
    floor = F.floor("rate")
    fraction = least(
        greatest(col("rate") - floor, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    priority = (_log_odds(uniform(lit(seed), "doc_id")) - _log_odds(fraction)).alias(
        "priority"
    )
    candidates = doc_rates.where((size > 0) & (floor < max_copies)).select(
        "doc_id", "source_rank", "size", priority
    )
    gaps = doc_rates.groupBy("source_rank", "target").agg(
        (F.round("target") - F.sum(floor * size)).alias("gap")
    )
    rounded_up_ids = candidates.select("doc_id").limit(0)
    while True:
        gaps = materialize(
            gaps.where(gap > _ROUNDING_TOLERANCE * col("target")), "gaps"
        )
        if gaps.isEmpty():
            extra_copies = rounded_up_ids.withColumn("extra", lit(1))
            return doc_rates.join(extra_copies, "doc_id", "left").withColumn(
                "copies", floor + coalesce("extra", lit(0))
            )
        eligible = candidates.join(broadcast_if_small(gaps), "source_rank").where(
            size < 2 * gap
        )
        prioritized = eligible.withColumn(
            "turn",
            when(size <= gap, col("priority")).otherwise(_EXTREME_LOG_ODDS + size),
        )
        with_sort_key = prioritized.withColumn("place", struct("turn", "doc_id"))
        queue = materialize(
            running_totals(
                with_sort_key, ["source_rank"], range_bucket("turn"), "place", size
            ),
            "queue",
        )
        is_selected = (col("weight_before") == 0) | (col("weight_before") + size <= gap)
        rounded_up_ids = rounded_up_ids.unionByName(
            queue.where(is_selected).select("doc_id")
        )
        gaps = (
            queue.where(is_selected)
            .groupBy("source_rank", "target")
            .agg((F.max(gap) - F.sum(size)).alias("gap"))
        )
        candidates = queue.where(~is_selected).select(candidates.columns)
