"""Value transforms on measures and frequency readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col) -> Column:
    """NaN becomes SQL NULL, so averages skip it as pandas does."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def center_on_nominal(va, nominal: float = 50.0) -> Column:
    """Deviation from the nominal frequency, in double precision."""
    return _c(va) - F.lit(float(nominal))


def deadband(deviation, width: float = 0.02) -> Column:
    """Zero deviations whose magnitude is at most ``width``; null stays null.

    The comparison is on the double after subtraction, with no tolerance, so a reading
    of 50.02 (deviation 0.0200000000000031) keeps its deviation.
    """
    d = _c(deviation)
    return F.when(F.abs(d) <= F.lit(float(width)), F.lit(0.0)).otherwise(d)


def eps_ratio(value, mean, eps: float = 0.1) -> Column:
    """``value / (mean + eps)``; null when either is null or the divisor is 0."""
    divisor = _c(mean) + F.lit(float(eps))
    return F.when(divisor == 0, F.lit(None).cast("double")).otherwise(_c(value) / divisor)
