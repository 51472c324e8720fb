"""Order statistics over groups that may be too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, log1p, pmod, signum, xxhash64

_RANGES_PER_LOG_UNIT = 512
_TOP_SHARDS = 256


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1 in ``rank_col``. ``order_by`` must be a total order.

    Spark limits each group to ``n`` rows before the shuffle, but only up to ``windowGroupLimitThreshold``.
    For a larger ``n``, the top rows are first selected within hash shards of each group.
    """

    def select_top_n(input_df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn(rank_col, row_number).where(col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_n(df, [*by, pmod(xxhash64(*df.columns), lit(_TOP_SHARDS))])
    return select_top_n(df, by)


def range_bucket(column: str) -> Column:
    """Map numbers of any magnitude and sign to narrow, order-preserving log-scale buckets."""
    return floor(signum(column) * log1p(F.abs(column)) * _RANGES_PER_LOG_UNIT)


def running_totals(
    df: DataFrame, by: Sequence[str], bucket: Column, order_by: str, weight: Column
) -> DataFrame:
    """Add ``weight_before``, the exclusive cumulative weight within a group, and ``weight_total``, the group total.

    Rows are ordered by ``bucket`` and then by ``order_by``, which must be unique within a bucket. Buckets are
    summed in parallel; only the bucket totals go through a group-wide window.
    """
    bucketed = df.withColumns({"_part": bucket, "_weight": weight})
    group_window = Window.partitionBy(*by)
    offsets = (
        bucketed.groupBy(*by, "_part")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *by,
            "_part",
            (
                F.sum("_weight").over(group_window.orderBy("_part")) - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("weight_total"),
        )
    )
    bucket_prefix_sum = F.sum("_weight").over(
        Window.partitionBy(*by, "_part").orderBy(order_by)
    ) - col("_weight")
    return (
        bucketed.join(offsets, [*by, "_part"])
        .withColumn("weight_before", col("_offset") + bucket_prefix_sum)
        .drop("_part", "_weight", "_offset")
    )


def exact_median(
    counts: DataFrame, by: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact ``median`` per non-null key from a frequency table with one row per distinct value.

    An even total count gives the mean of the two middle values. Null values are ignored.
    """
    non_null_counts = counts.where(col(value_col).isNotNull())
    cumulative = running_totals(
        non_null_counts, by, range_bucket(value_col), value_col, col(count_col)
    )
    starts_by_midpoint = 2 * col("weight_before") <= col("weight_total")
    reaches_midpoint = 2 * (col("weight_before") + col(count_col)) >= col(
        "weight_total"
    )
    return (
        cumulative.where(starts_by_midpoint & reaches_midpoint)
        .groupBy(*by)
        .agg(avg(value_col).alias("median"))
    )
