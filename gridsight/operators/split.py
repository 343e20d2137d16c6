"""Train/test split in time."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsight.functions.clock import MICROS_PER_MINUTE


def time_cutoff(df: DataFrame, train_fraction: float = 0.8, raster_minutes: int = 15) -> dt.datetime:
    """first + fraction x (last - first), floored to the raster, over all rows of ``df``.

    Only the one-row extent reaches the driver.  The arithmetic is on integer microseconds
    so the floor is exact.
    """
    num, den = _as_ratio(train_fraction)
    step = raster_minutes * MICROS_PER_MINUTE
    lo_hi = df.agg(F.unix_micros(F.min("ts")).alias("lo"), F.unix_micros(F.max("ts")).alias("hi")).first()
    if lo_hi is None or lo_hi["lo"] is None:
        raise ValueError("cannot split an empty table")
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    cut = lo + ((hi - lo) * num) // den
    cut -= cut % step
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=cut)


def _as_ratio(fraction: float) -> tuple[int, int]:
    f = Fraction(str(fraction)).limit_denominator(1_000_000)
    return f.numerator, f.denominator


def cutoff_literal(cutoff: dt.datetime):
    return F.timestamp_micros(F.lit(int((cutoff - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))))


def label_split(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Add ``split`` ('train' before the cutoff, else 'test') and ``cutoff``."""
    c = cutoff_literal(cutoff)
    return df.withColumns({"split": F.when(F.col("ts") < c, "train").otherwise("test"), "cutoff": c})


def take_split(df: DataFrame, cutoff: dt.datetime, split: str) -> DataFrame:
    """Rows of one side of the cutoff ('train', 'test' or 'all')."""
    c = cutoff_literal(cutoff)
    if split == "train":
        return df.where(F.col("ts") < c)
    if split == "test":
        return df.where(F.col("ts") >= c)
    if split == "all":
        return df
    raise ValueError(f"split must be 'train', 'test' or 'all', not {split!r}")
