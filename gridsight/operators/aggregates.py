"""Per-group means of many columns in one map-side combined aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def wide_means(df: DataFrame, group: list[str], columns: list[str], count: str | None = None) -> DataFrame:
    """Per group, one column per input column holding its mean (nulls skipped; null when all
    are null).  With ``count``, also the group's row count under that name."""
    rows = [F.count(F.lit(1)).alias(count)] if count else []
    return df.groupBy(*group).agg(*rows, *[F.avg(F.col(c).cast("double")).alias(c) for c in columns])


def mean_map(df: DataFrame, group: list[str], columns: list[str], out: str = "_means", count: str | None = None) -> DataFrame:
    """One row per group: ``out`` maps each column name to its mean (see :func:`wide_means`)."""
    means = F.map_from_arrays(F.array(*map(F.lit, columns)), F.array(*columns)).alias(out)
    return wide_means(df, group, columns, count).select(*group, means, *([count] if count else []))
