"""Tail probabilities and special functions, from the Commons Math library that ships with Spark.

They are intended for aggregated rows. Spark treats reflection calls as non-deterministic, so select them into a
column before aggregating or joining on them. The result is null if any argument is null.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, reflect, when


def student_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution with ``dof`` degrees of freedom."""
    t_squared, half = t * t, lit(0.5)
    # The first form is numerically stable for very large samples, the second for very small p-values.
    central_p = 1 - _call_special_function(
        "Beta", "regularizedBeta", t_squared / (dof + t_squared), half, dof / 2
    )
    tail_p = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, half
    )
    return when(t_squared < 1, central_p).otherwise(tail_p)


def normal_two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def chi_square_p_value(statistic: Column, dof: int) -> Column:
    """Return the upper-tail p-value of a chi-square ``statistic`` with ``dof`` degrees of freedom."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", lit(dof / 2), statistic / 2
    )


def log_gamma(x: Column) -> Column:
    """Return the natural logarithm of the gamma function."""
    return _call_special_function("Gamma", "logGamma", x)


def _call_special_function(class_name: str, method: str, *arguments: Column) -> Column:
    call = reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"),
        lit(method),
        *(argument.cast("double") for argument in arguments),
    )
    return when(
        reduce(and_, (argument.isNotNull() for argument in arguments)),
        call.cast("double"),
    )
