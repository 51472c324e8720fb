"""Two-sample tests, implemented as aggregations so that all comparisons share one pass over the units.

Statistics are signed as *a* minus *b* and p-values are two-sided. Null metric values are skipped. An undefined
test (too few units or zero variance) returns nulls instead of raising an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_first,
    hypot,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from feedgauge.experiments.pairs import (
    PAIR,
    SIDES,
    Pair,
    expand_by_pair,
    value_for_side,
)
from feedgauge.experiments.units import with_group_ctr
from feedgauge.functions.distributions import (
    normal_two_sided_p_value,
    student_two_sided_p_value,
)
from feedgauge.functions.measures import unpivot_metrics
from feedgauge.relational.frames import literal_table
from feedgauge.relational.ranking import running_totals, range_bucket

TEST_COLUMNS = ("n_a", "n_b", "mean_a", "mean_b", "t_stat", "dof", "p_value")


def sample_variance(values: Column) -> Column:
    """Return the sample variance, forced to exactly 0 when all values are equal.

    Merging partial aggregates can otherwise leave a small floating-point error.
    """
    return var_samp(values) * (F.min(values) < F.max(values)).cast("int")


def compute_side_moments(df: DataFrame, metric: str, by: Sequence[str]) -> DataFrame:
    """Compute the count, mean and variance of a metric for each ``side``, with one row per comparison."""
    agg_funcs = {"n": count, "mean": avg, "var": sample_variance}
    return df.groupBy(*by).agg(
        *(
            fn(value_for_side(side, metric)).alias(f"{name}_{side}")
            for name, fn in agg_funcs.items()
            for side in SIDES
        )
    )


def with_ttest(moments: DataFrame, equal_variance: bool = False) -> DataFrame:
    """Add ``t_stat``, ``dof`` and ``p_value`` to the output of ``compute_side_moments``.

    Uses Student's t-test if ``equal_variance`` is set, and Welch's t-test otherwise.
    """
    n_a, n_b, var_a, var_b = map(col, ("n_a", "n_b", "var_a", "var_b"))
    if equal_variance:
        dof = (n_a + n_b - 2).cast("double")
        se_squared = ((n_a - 1) * var_a + (n_b - 1) * var_b) / dof * (1 / n_a + 1 / n_b)
    else:
        se_squared_a = var_a / n_a
        se_squared_b = var_b / n_b
        se_squared = se_squared_a + se_squared_b
        dof = se_squared**2 / (
            se_squared_a**2 / (n_a - 1) + se_squared_b**2 / (n_b - 1)
        )
    is_defined = (n_a >= 2) & (n_b >= 2) & (var_a + var_b > 0)
    t_stat = (col("mean_a") - col("mean_b")) / sqrt(se_squared)
    test_stats = moments.withColumns(
        {"t_stat": when(is_defined, t_stat), "dof": when(is_defined, dof)}
    )
    return test_stats.withColumn(
        "p_value", student_two_sided_p_value(col("t_stat"), col("dof"))
    )


def run_ttest_by_side(
    df: DataFrame, metric: str, by: Sequence[str], equal_variance: bool = False
) -> DataFrame:
    """Run one t-test per value of ``by``. The input must already have a ``side`` column."""
    return with_ttest(compute_side_moments(df, metric, by), equal_variance).select(
        *by, *TEST_COLUMNS
    )


def student_ttest(
    units: DataFrame, metric: str, pairs: Sequence[Pair], by: Sequence[str] = ()
) -> DataFrame:
    """Run a pooled-variance t-test per group pair and value of ``by``. Without ``by``, every pair gets a row."""
    return run_ttest_by_side(
        expand_by_pair(units, pairs, keep_empty=not by),
        metric,
        [*PAIR, *by],
        equal_variance=True,
    )


def welch_ttest(
    units: DataFrame, metric: str, pairs: Sequence[Pair], by: Sequence[str] = ()
) -> DataFrame:
    """Run a t-test like ``student_ttest``, but without assuming equal variances (Welch, 1947)."""
    return run_ttest_by_side(
        expand_by_pair(units, pairs, keep_empty=not by), metric, [*PAIR, *by]
    )


def compare_sensitivity(
    paired_units: DataFrame, base_metric: str, new_metric: str
) -> DataFrame:
    """Run Welch's t-test on ``new_metric`` per pair and compare its p-value with that of ``base_metric``.

    ``improved`` is true when the new p-value is less than or equal to the base p-value.
    """
    metric_values = paired_units.select(
        *PAIR, "side", unpivot_metrics([base_metric, new_metric])
    )
    base_p_value_column = f"p_value_{base_metric}"

    def get_metric_result(metric: str, column: str) -> Column:
        return F.max(when(col("metric") == metric, col(column)))

    return (
        run_ttest_by_side(metric_values, "value", [*PAIR, "metric"])
        .groupBy(*PAIR)
        .agg(
            *(
                get_metric_result(new_metric, column).alias(column)
                for column in TEST_COLUMNS
            ),
            get_metric_result(base_metric, "p_value").alias(base_p_value_column),
        )
        .withColumn("improved", col("p_value") <= col(base_p_value_column))
    )


def pooled_ctr_test(units: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Run a z-test on pooled CTR. The delta-method standard error treats users, not views, as independent."""
    residual = col("likes") - col("group_ctr") * col("views")
    n = count("*")
    group_stats = (
        with_group_ctr(units)
        .groupBy("exp_group")
        .agg(
            n.alias("n"),
            F.max("group_ctr").alias("ctr"),
            try_divide(
                sqrt(try_divide(n, n - 1) * F.sum(residual**2)), F.sum("views")
            ).alias("se"),
        )
    )
    aggs = [
        F.max(value_for_side(side, name)).alias(f"{name}_{side}")
        for name in ("n", "ctr", "se")
        for side in SIDES
    ]
    return (
        expand_by_pair(group_stats, pairs, keep_empty=True)
        .groupBy(*PAIR)
        .agg(*aggs)
        .fillna(0, ["n_a", "n_b"])
        .withColumn(
            "z_stat", try_divide(col("ctr_a") - col("ctr_b"), hypot("se_a", "se_b"))
        )
        .withColumn("p_value", normal_two_sided_p_value(col("z_stat")))
    )


def rank_sum_test(units: DataFrame, metric: str, pairs: Sequence[Pair]) -> DataFrame:
    """Run the Mann-Whitney U test using the normal approximation with tie correction.

    To avoid ranking individual units, U is derived from the unit count per distinct value and a distributed
    running total of those counts.
    """
    value_counts = (
        expand_by_pair(units.where(col(metric).isNotNull()), pairs)
        .groupBy(*PAIR, metric)
        .agg(*(count_if(col("side") == side).alias(side) for side in SIDES))
    )
    tie_size = (col("a") + col("b")).cast("double")
    totals = (
        running_totals(value_counts, PAIR, range_bucket(metric), metric, col("b"))
        .groupBy(*PAIR)
        .agg(
            *(F.sum(side).alias(f"n_{side}") for side in SIDES),
            F.sum(col("a") * (col("weight_before") + col("b") / 2)).alias("u_stat"),
            F.sum(tie_size**3 - tie_size).alias("ties"),
            count("*").alias("distinct_values"),
        )
    )
    n_unit_pairs = col("n_a").cast("double") * col("n_b")
    n = (col("n_a") + col("n_b")).cast("double")
    variance = n_unit_pairs / 12 * (n + 1 - try_divide("ties", n * (n - 1)))
    z_stat = when(
        col("distinct_values") > 1,
        try_divide(col("u_stat") - n_unit_pairs / 2, sqrt(variance)),
    )
    return (
        literal_table(units.sparkSession, pairs, "group_a int, group_b int")
        .join(totals, list(PAIR), "left")
        .fillna(0, ["n_a", "n_b", "u_stat"])
        .select(*PAIR, "n_a", "n_b", "u_stat", z_stat.alias("z_stat"))
        .withColumn("p_value", normal_two_sided_p_value(col("z_stat")))
    )


def adjust_p_values(test_results: DataFrame) -> DataFrame:
    """Add ``p_adjusted``, which controls the false discovery rate over all rows (Benjamini-Hochberg).

    Uses an unpartitioned window, so it is only suitable for small inputs with one row per test.
    """
    rank_window = Window.orderBy("p_value")
    n_tests = count("p_value").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    scaled_p_value = try_divide(
        col("p_value") * n_tests, count("p_value").over(rank_window)
    )
    running_min = F.min("p_adjusted").over(Window.orderBy(desc_nulls_first("p_value")))
    return test_results.withColumn("p_adjusted", scaled_p_value).withColumn(
        "p_adjusted", running_min
    )
