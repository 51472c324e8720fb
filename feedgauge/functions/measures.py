"""Core product metrics and labels. All string comparisons are exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)


def is_view() -> Column:
    """Return whether a feed row is a view; false for a null action."""
    return col("action").eqNullSafe("view")


def is_like() -> Column:
    """Return whether a feed row is a like; false for a null action."""
    return col("action").eqNullSafe("like")


def count_likes_and_views() -> list[Column]:
    """Return aggregate expressions that count ``likes`` and ``views``."""
    return [count_if(is_like()).alias("likes"), count_if(is_view()).alias("views")]


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def ctr() -> Column:
    """Return the click-through rate (likes per view), or null if there are no views."""
    return try_divide("likes", "views")


def gender_label() -> Column:
    """Map the gender code to its report label: 0 is male, and anything else, including null, is female."""
    return when(col("gender") == 0, "male").otherwise("female")


def unpivot_dimensions(
    dimensions: Sequence[str],
    name_col: str = "dimension",
    value_col: str = "dimension_value",
) -> Column:
    """Unpivot to one row per dimension, with the dimension's name and its value cast to string."""
    structs = [
        struct(lit(d).alias(name_col), col(d).cast("string").alias(value_col))
        for d in dimensions
    ]
    return inline(array(*structs))


def unpivot_metrics(
    metrics: Sequence[str], value_col: str = "value", data_type: str = "double"
) -> Column:
    """Unpivot to one row per metric column, with its name in ``metric`` and its value cast to ``data_type``."""
    structs = [
        struct(lit(m).alias("metric"), col(m).cast(data_type).alias(value_col))
        for m in metrics
    ]
    return inline(array(*structs))
