"""Column expressions over signals stored as ``array<double>``.

These stay inside the JVM. They are used where a result is per signal and
per position (residuals, correlations); nearest-centre search over a whole
model uses the vectorised kernel in ``beatwise.operators.scoring``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


def squared_distance(signal: Column, center: Column) -> Column:
    """Sum over positions of (signal - center)^2; NULL when lengths differ."""
    d2 = array_sum(F.zip_with(signal, center, lambda a, b: (a - b) * (a - b)))
    return F.when(F.size(signal) == F.size(center), d2)


def euclidean_distance(signal: Column, center: Column) -> Column:
    return F.sqrt(squared_distance(signal, center))


def residual(center: Column, signal: Column) -> Column:
    """Centre minus signal, position by position."""
    return F.when(
        F.size(signal) == F.size(center), F.zip_with(center, signal, lambda c, s: c - s)
    )


def array_mean(values: Column) -> Column:
    return array_sum(values) / F.size(values)


def _varies(values: Column) -> Column:
    """Not all values are equal; a computed variance can miss that by rounding."""
    return F.array_min(values) < F.array_max(values)


def correlation_distance(signal: Column, center: Column) -> Column:
    """One minus the Pearson correlation of two equally long arrays.

    NULL when either array has all values equal (zero variance) or when the
    lengths differ. The result lies in [0, 2].
    """
    n = F.size(signal)

    def correlation(mean: Column) -> Column:
        cov = array_sum(F.zip_with(signal, center, lambda s, c: (s - mean["s"]) * (c - mean["c"])))
        var_s = array_sum(F.transform(signal, lambda v: (v - mean["s"]) * (v - mean["s"])))
        var_c = array_sum(F.transform(center, lambda v: (v - mean["c"]) * (v - mean["c"])))
        return F.try_divide(cov, F.sqrt(var_s) * F.sqrt(var_c))

    # As elements of an array the means are computed once; inside the lambdas they would be for every position.
    means = F.struct((array_sum(signal) / n).alias("s"), (array_sum(center) / n).alias("c"))
    corr = F.get(F.transform(F.array(means), correlation), F.lit(0))
    # Rounding can push |corr| a hair above 1; keep the distance in [0, 2].
    corr = F.greatest(F.least(corr, F.lit(1.0)), F.lit(-1.0))
    return F.when(
        (n == F.size(center)) & _varies(signal) & _varies(center), F.lit(1.0) - corr
    )
