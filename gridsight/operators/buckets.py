"""Per-area quarter-hour statistics of frequency readings.

Readings are bucketed by their instant floored to 15 minutes in UTC and only the bucket
head (offsets 0 to 5 minutes, both ends included) counts.  The head filter runs before
any shuffle, and repeat removal combines copies map-side.

Quantiles interpolate linearly between closest ranks (Spark's exact ``percentile``);
spreads are sample standard deviations, null below two values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsight.functions.clock import floor_raster, in_bucket_head, local_wall
from gridsight.functions.signal import center_on_nominal, deadband, eps_ratio
from gridsight.operators.current import head_samples_by_bucket
from gridsight.operators.joins import area_count, attach_zone, bounded_broadcast


def head_filter(freq: DataFrame, bucket_minutes: int = 15, head_minutes: int = 5) -> DataFrame:
    """Distinct samples in the head of their bucket, with their ``bucket`` start."""
    return head_samples_by_bucket(freq, bucket_minutes, head_minutes)


def bucket_aggregate(head: DataFrame, value: Column, stats: dict[str, str]) -> DataFrame:
    """Aggregate ``value`` per (area_id, bucket) into named statistics.

    ``stats`` maps output names to one of ``mean``, ``std``, ``q20``, ``q80``, ``count``.
    All come from one aggregate.  ``percentile`` counts equal values before they are
    shuffled, and a bucket is minutes long, so what a task holds grows with the sampling
    rate, not with the length of the data.
    """
    levels = {"q20": 0.2, "q80": 0.8}
    moments = {"mean": F.avg, "std": F.stddev_samp, "count": F.count}
    for kind in stats.values():
        if kind not in levels | moments:
            raise ValueError(f"unknown statistic {kind!r}")
    rows = head.select("area_id", "bucket", value.alias("_v"))
    aggs = [moments[kind]("_v").alias(name) for name, kind in stats.items() if kind in moments]
    wanted = {name: levels[kind] for name, kind in stats.items() if kind in levels}
    if wanted:
        aggs.append(F.percentile("_v", F.array(*map(F.lit, wanted.values()))).alias("_q"))
    out = rows.groupBy("area_id", "bucket").agg(*aggs)
    out = out.withColumns({name: F.col("_q")[i] for i, name in enumerate(wanted)})
    return out.select("area_id", F.col("bucket").alias("ts"), *stats)


def banded_deviation(va="va", nominal: float = 50.0, width: float = 0.02) -> Column:
    """Frequency deviation from nominal with the deadband applied."""
    return deadband(center_on_nominal(va, nominal), width)


def bucket_stats(freq: DataFrame) -> DataFrame:
    """Quantiles, mean, spread and count of deadbanded deviation per area and bucket head."""
    head = head_filter(freq)
    return bucket_aggregate(
        head,
        banded_deviation(),
        {"dev_q80": "q80", "dev_q20": "q20", "dev_mean": "mean", "dev_std": "std", "n_samples": "count"},
    )


def approx_bucket_quantiles(freq: DataFrame) -> DataFrame:
    """0.2 and 0.8 quantiles of deadbanded deviation per bucket, with a rank error of zero.

    A sketch's sample value need not lie within one percent of the rank in a small bucket,
    so every bucket gets the interpolated quantile.
    """
    return bucket_aggregate(head_filter(freq), banded_deviation(), {"dev_q20": "q20", "dev_q80": "q80", "n_samples": "count"})


def frequency_features(freq: DataFrame, zones: DataFrame, learn: Column | None = None) -> DataFrame:
    """Quarter-hour frequency features from minute-of-hour normalised deviations.

    d = deadbanded deviation; m = the area's mean of d per local minute of the hour over
    all its distinct samples (head or not); r = d / (m + 0.1).  Per bucket head:
    frequency_q80, frequency_q20, frequency_mean and frequency_std of r.  With ``learn``, only
    samples that meet it enter the means.
    """
    samples = attach_zone(freq, zones).withColumn("_minute", F.minute(local_wall("ts", "tz"))).drop("tz")
    samples = samples.withColumns({"_d": banded_deviation(), "bucket": floor_raster("ts")})
    # The repeat removal combines copies map-side before the shuffle.
    distinct = samples.distinct()
    # The minute-of-hour profile: at most 60 rows per area, pre-aggregated map-side.
    profile = (distinct if learn is None else distinct.where(learn)).groupBy("area_id", "_minute").agg(F.avg("_d").alias("_m"))
    head = distinct.where(in_bucket_head("ts"))
    known = head.join(bounded_broadcast(profile, 60 * area_count(zones)), ["area_id", "_minute"], "inner" if learn is None else "left")
    ratio = known.withColumn("_r", eps_ratio("_d", "_m"))
    return bucket_aggregate(
        ratio,
        F.col("_r"),
        {"frequency_q80": "q80", "frequency_q20": "q20", "frequency_mean": "mean", "frequency_std": "std"},
    )


def raw_bucket_stat(freq: DataFrame, kind: str, name: str) -> DataFrame:
    """One statistic of raw readings (no centring) over each bucket head."""
    return bucket_aggregate(head_filter(freq), F.col("va"), {name: kind})
