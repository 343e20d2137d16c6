"""Current rows of the balance data and distinct samples of the frequency data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsight.functions.clock import floor_raster, in_bucket_head


def current_balance(balance: DataFrame, keys: tuple[str, ...] = ("area_id", "ts")) -> DataFrame:
    """One row per (area_id, ts): the row with the latest ``published_at``.

    Rows equal in (area_id, ts, published_at) are identical, so exact repeats collapse and
    there are no ties.  Implemented as one aggregation keeping ``max(struct(published_at,
    ...))``: it is combined map-side and shuffles on the row key, which no area can skew
    because every key holds one quarter hour.  Column order is preserved.
    """
    rest = [c for c in balance.columns if c not in keys]
    if len(rest) == 1:
        return balance.groupBy(*keys).agg(F.max(rest[0]).alias(rest[0]))
    latest = balance.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])


def distinct_samples(freq: DataFrame) -> DataFrame:
    """Frequency readings with exact repeated deliveries removed (all columns compared).

    The distinct runs on whatever the caller projected and filtered first, so keep the
    column list complete when identical-but-for-note rows must stay apart.
    """
    return freq.distinct()


def head_samples_by_bucket(freq: DataFrame, bucket_minutes: int = 15, head_minutes: int = 5) -> DataFrame:
    """Distinct samples in the head of their bucket, with ``bucket``.

    The head filter runs before any shuffle.  The repeat removal is an aggregation that
    combines copies map-side, so however many copies of a reading arrive, each task ships
    one.
    """
    head = freq.where(in_bucket_head("ts", bucket_minutes, head_minutes)).withColumn(
        "bucket", floor_raster("ts", bucket_minutes)
    )
    return head.distinct()
