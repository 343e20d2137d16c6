"""Extents, minute spines and the quarter-hour indicator feature.

The sparse minute indicator is put on a full grid of the local days it covers: from the
latest local midnight at or before its first row to one minute before the earliest local
midnight at or after its last row (a midnight is its own ceiling, so a last row exactly
at midnight falls outside).  Clock-change days therefore have 1,380 or 1,500 minutes.

The bucket feature does not build the dense minute grid: a bucket's value is the sum of
its valid head minutes divided by the number of head minutes inside the spine (six), and
only the bucket spine (96 rows per area and day) is generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsight.functions.clock import (
    MICROS_PER_MINUTE,
    floor_raster,
    from_local,
    in_bucket_head,
    local_day_ceil,
    local_day_floor,
    local_wall,
    micros,
    on_raster,
)
from gridsight.operators.joins import area_count, attach_zone, bounded_broadcast



def _minutes(n: int):
    return F.expr(f"INTERVAL {n} MINUTES")


def time_extent(df: DataFrame, keys: tuple[str, ...] = ("area_id",)) -> DataFrame:
    """First and last ``ts`` and the row count per key."""
    return df.groupBy(*keys).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_rows")
    )


def day_extent(indicator: DataFrame, zones: DataFrame) -> DataFrame:
    """Per area: first_ts, last_ts, spine_start, spine_end and n_minutes of the minute spine."""
    bounds = indicator.groupBy("area_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return extent_from_bounds(bounds, zones)


def extent_from_bounds(bounds: DataFrame, zones: DataFrame) -> DataFrame:
    """Spine bounds of (area_id, first_ts, last_ts) rows rounded out to local midnights."""
    ext = attach_zone(bounds, zones)
    start = local_day_floor("first_ts", "tz")
    end = local_day_ceil("last_ts", "tz")
    return ext.select(
        "area_id",
        "tz",
        "first_ts",
        "last_ts",
        start.alias("spine_start"),
        end.alias("spine_end"),
    ).withColumn("n_minutes", F.floor((micros("spine_end") - micros("spine_start")) / MICROS_PER_MINUTE).cast("bigint"))


def spine_days(extent: DataFrame) -> DataFrame:
    """One row per area and local day of the spine: day_start and day_end instants."""
    first_day = F.to_date(local_wall("spine_start", "tz"))
    last_day = F.date_sub(F.to_date(local_wall("spine_end", "tz")), 1)
    days = extent.where(F.col("spine_end") > F.col("spine_start")).select(
        "area_id", "tz", F.explode(F.sequence(first_day, last_day)).alias("day")
    )
    return days.select(
        "area_id",
        "tz",
        "day",
        from_local(F.col("day").cast("timestamp"), "tz").alias("day_start"),
        from_local(F.date_add("day", 1).cast("timestamp"), "tz").alias("day_end"),
    )


def minute_spine(extent: DataFrame) -> DataFrame:
    """Every minute instant of the spine, per area (two-level generation: days, then minutes).

    Day rows are spread over tasks before each expands into its 1,380 to 1,500 minutes.
    """
    days = spine_days(extent).repartition("area_id", "day")
    return days.select(
        "area_id", F.explode(F.sequence("day_start", F.col("day_end") - _minutes(1), _minutes(1))).alias("ts")
    )


def _spine_bounds(extent: DataFrame, n_areas: int | None) -> DataFrame:
    """The per-area spine bounds, broadcast when the area count bounds them small."""
    bounds = extent.select("area_id", "spine_start", "spine_end")
    return bounded_broadcast(bounds, n_areas) if n_areas is not None else bounds


def minute_values(indicator: DataFrame, extent: DataFrame, n_areas: int | None = None) -> DataFrame:
    """Valid minute values inside the spine: (area_id, ts, indicator).

    Only rows on a whole minute inside [spine_start, spine_end) count.  Exact repeats count
    once; a minute held by two or more distinct rows, or a null value, becomes 0 (the
    input of a densified, zero-filled grid).
    """
    rows = indicator.select("area_id", "ts", "indicator").where(on_raster("ts", 1))
    rows = rows.join(_spine_bounds(extent, n_areas), "area_id").where(
        (F.col("ts") >= F.col("spine_start")) & (F.col("ts") < F.col("spine_end"))
    )
    # One distinct value (null counting as a value) iff all null, or none null and min == max;
    # these aggregates combine map-side, unlike a distinct count.
    per_minute = rows.groupBy("area_id", "ts").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("indicator").alias("_nn"),
        F.min("indicator").alias("_lo"),
        F.max("indicator").alias("_hi"),
    )
    single = (F.col("_nn") == F.col("_n")) & (F.col("_lo") == F.col("_hi"))
    value = F.when(single, F.col("_hi")).otherwise(F.lit(0.0))
    return per_minute.select("area_id", "ts", value.alias("indicator"))


def densify(indicator: DataFrame, extent: DataFrame, n_areas: int | None = None) -> DataFrame:
    """The indicator on every spine minute, absent minutes 0."""
    spine = minute_spine(extent)
    values = minute_values(indicator, extent, n_areas)
    return spine.join(values, ["area_id", "ts"], "left").select(
        "area_id", "ts", F.coalesce("indicator", F.lit(0.0)).alias("indicator")
    )


def bucket_spine(extent: DataFrame, minutes: int = 15, days: DataFrame | None = None) -> DataFrame:
    """Every bucket start (floored in UTC) that holds a spine minute, per area.

    ``days`` (rows of :func:`spine_days`) restricts the buckets to those local days.
    """
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    days = (spine_days(extent) if days is None else days).repartition("area_id", "day")
    first = floor_raster("day_start", minutes)
    last = floor_raster(F.col("day_end") - _minutes(1), minutes)
    return days.select(
        "area_id", "day_start", "day_end", F.explode(F.sequence(first, last, step)).alias("ts")
    ).dropDuplicates(["area_id", "ts"]).select("area_id", "ts")


def bucket_values(
    indicator: DataFrame,
    extent: DataFrame,
    buckets: DataFrame,
    bucket_minutes: int = 15,
    head_minutes: int = 5,
    n_areas: int | None = None,
) -> DataFrame:
    """The indicator feature of the given (area_id, ts) buckets of the spine.

    A bucket's value is the sum of its valid head minutes divided by the number of head
    minutes inside the spine (six, unless the spine starts or ends inside the head).
    """
    values = minute_values(indicator, extent, n_areas).where(in_bucket_head("ts", bucket_minutes, head_minutes))
    sums = values.groupBy("area_id", floor_raster("ts", bucket_minutes).alias("ts")).agg(F.sum("indicator").alias("_sum"))
    with_bounds = buckets.join(_spine_bounds(extent, n_areas), "area_id")
    head_end = F.least(F.col("ts") + _minutes(head_minutes), F.col("spine_end") - _minutes(1))
    head_start = F.greatest(F.col("ts"), F.col("spine_start"))
    n_head = F.floor((micros(head_end) - micros(head_start)) / MICROS_PER_MINUTE) + 1
    return with_bounds.join(sums, ["area_id", "ts"], "left").select(
        "area_id", "ts", (F.coalesce("_sum", F.lit(0.0)) / n_head).alias("indicator")
    )


def indicator_features(
    indicator: DataFrame, zones: DataFrame, bucket_minutes: int = 15, head_minutes: int = 5
) -> DataFrame:
    """Quarter-hour indicator: mean of the densified minute values over each bucket's head.

    Equals averaging the zero-filled minute grid over minutes 0 to ``head_minutes`` (both
    included) of every bucket of the spine, computed from the sparse rows alone.
    """
    extent = day_extent(indicator, zones)
    buckets = bucket_spine(extent, bucket_minutes)
    return bucket_values(indicator, extent, buckets, bucket_minutes, head_minutes, area_count(zones))
