"""Findings in the grid's frequency: excursions from the nominal value, and meters that stray."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsight.functions.clock import floor_raster
from gridsight.functions.signal import center_on_nominal


def excursions(readings: DataFrame, limit: float = 0.2) -> DataFrame:
    """Runs of an area's instants with a reading further than ``limit`` from 50 Hz.

    ``readings`` has (area_id, ts, va), each reading once.  An instant is outside if any of its readings is;
    a run ends at the next instant that isn't, and time without readings doesn't end it.
    Runs are first found within each hour, by the last instant inside the limit before them.
    What an hour leaves open is then joined across hours on the few rows that remain.
    """
    d = center_on_nominal("va")
    out = F.abs(d) > limit
    instants = readings.where("va is not null").groupBy("area_id", "ts").agg(
        F.count(F.when(out, 1)).alias("n"), F.max(F.when(out, F.struct(F.abs(d).alias("size"), d.alias("d")))).alias("peak")
    )
    hour = Window.partitionBy("area_id", "hour")
    inside = F.when(F.col("n") == 0, F.col("ts"))
    marked = instants.withColumn("hour", floor_raster("ts", 60)).withColumns(
        {"since": F.max(inside).over(hour.orderBy("ts")), "last_inside": F.max(inside).over(hour)}
    )
    # every instant outside, and the last one inside of each hour
    left = marked.where("n > 0 or ts = last_inside")
    outside = lambda column: F.when(F.col("n") > 0, F.col(column))
    run = [F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"), F.max("peak").alias("peak")]
    parts = left.withColumns({"start": outside("ts"), "end": outside("ts")}).groupBy("area_id", "hour", "since").agg(*run)
    earlier = Window.partitionBy("area_id").orderBy("hour", "since")
    runs = parts.withColumn("since", F.max("since").over(earlier)).groupBy("area_id", "since").agg(*run).where("n > 0")
    return runs.select(
        "area_id",
        F.col("start").alias("start_ts"),
        F.col("end").alias("end_ts"),
        F.col("n").alias("n_readings"),
        F.col("peak.d").alias("peak_deviation"),
        ((F.unix_micros("end") - F.unix_micros("start")) / 1e6).alias("duration_seconds"),
    )


def judged(readings: DataFrame, limit: float = 0.2, least_neighbours: int = 5, minutes: int = 5) -> DataFrame:
    """Readings with ``n_neighbours``, ``level`` and ``glitch``: whether each is a measuring fault.

    ``readings`` holds each reading once.  Neighbours are the area's readings up to ``minutes`` before and after,
    the reading itself included, and the level is their median.  A reading further than ``limit`` from it is a
    fault if it has enough neighbours; when the whole grid deviates, the level does too.  Missing
    readings stay, unjudged.  An area's readings are split by hour, and those near its ends are
    sent to the next hour as well, so no task holds a whole area.
    """
    reach, hour = minutes * 60_000_000, 3_600_000_000
    at = F.unix_micros("ts")
    near = Window.partitionBy("area_id", "hour").orderBy(at).rangeBetween(-reach, reach)
    shared = readings.where("va is not null").withColumn("hour", F.explode(F.sequence(F.floor((at - reach) / hour), F.floor((at + reach) / hour))))
    levels = shared.withColumns({"n_neighbours": F.count("*").over(near), "level": F.percentile("va", F.lit(0.5)).over(near)})
    seen = levels.where(F.col("hour") == F.floor(at / hour)).drop("hour")
    glitch = (F.col("n_neighbours") >= least_neighbours) & (F.abs(F.col("va") - F.col("level")) > limit)
    every = seen.unionByName(readings.where("va is null"), allowMissingColumns=True)
    return every.withColumn("glitch", F.coalesce(glitch, F.lit(False)))


def meter_agreement(readings: DataFrame, least_meters: int = 3) -> DataFrame:
    """How far each meter (area_id, device_id) strays from the median of all meters in the same minute, per UTC day.

    ``readings`` holds each reading once.  Minutes with fewer than ``least_meters`` meters can't show which
    one strays and are left out.  Medians are exact; equal readings are combined before they
    are shuffled.
    """
    seen = readings.where("va is not null").select("area_id", "device_id", "ts", "va", floor_raster("ts", 1).alias("minute"))
    meters = seen.select("minute", "area_id", "device_id").distinct().groupBy("minute").agg(F.count("*").alias("meters"))
    grid = seen.groupBy("minute").agg(F.percentile("va", F.lit(0.5)).alias("grid")).join(meters.where(F.col("meters") >= least_meters), "minute")
    offset = seen.join(grid, "minute").select("area_id", "device_id", F.to_date("ts").alias("utc_date"), (F.col("va") - F.col("grid")).alias("offset"))
    return offset.groupBy("area_id", "device_id", "utc_date").agg(
        F.count("*").alias("n_readings"),
        F.round(F.percentile("offset", F.lit(0.5)), 6).alias("median_offset"),
        F.avg(F.abs("offset")).alias("mean_abs_offset"),
    )
