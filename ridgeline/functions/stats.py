"""Statistics as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def corrected_kurtosis(col: str | Column) -> Column:
    """Bias-corrected excess kurtosis (the sample statistic), as one aggregate.

    Spark's ``kurtosis`` is the population excess kurtosis ``g = m4 / m2^2 - 3``.
    The sample version is ``((n + 1) g + 6)(n - 1) / ((n - 2)(n - 3))`` with ``n``
    the non-null count. It is null when n < 4 or the column is constant.
    """
    c = F.col(col) if isinstance(col, str) else col
    x = c.cast("double")
    n = F.count(x).cast("double")
    g = F.kurtosis(x)
    corrected = ((n + 1) * g + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when((n >= 4) & (F.var_pop(x) > 0), corrected)


def outside(value: Column, lower: float, upper: float) -> Column:
    """True when value lies strictly outside [lower, upper]; false when null."""
    return F.coalesce((value < F.lit(lower)) | (value > F.lit(upper)), F.lit(False))
