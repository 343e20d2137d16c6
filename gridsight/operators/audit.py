"""Data-quality reports on the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsight.functions.clock import MICROS_PER_MINUTE, local_date, micros, on_raster, raster_offset_micros
from gridsight.operators.joins import attach_zone
from gridsight.operators.ordering import blocked_lags, positions


def duplicate_minutes(indicator: DataFrame) -> DataFrame:
    """(area_id, ts) held by two or more rows: n_rows, n_values (null is a value), identical.

    Rows are first counted per (area_id, ts, value), which combines copies map-side, then
    per (area_id, ts): its rows and its distinct values.  (area_id, ts, indicator) is the
    whole row, so rows are equal exactly when their values are.
    """
    per_value = indicator.groupBy("area_id", "ts", "indicator").agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_value.groupBy("area_id", "ts").agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_values"))
    return per_key.where(F.col("n_rows") >= 2).select(
        "area_id", "ts", "n_rows", "n_values", (F.col("n_values") == 1).alias("identical")
    )


def off_raster_rows(current: DataFrame, minutes: int = 15) -> DataFrame:
    """Rows whose ts is not a multiple of ``minutes`` since the epoch, with the offset in seconds."""
    off = raster_offset_micros("ts", minutes)
    return current.where(off != 0).select(
        "area_id", "ts", "published_at", F.floor(off / 1_000_000).cast("bigint").alias("offset_seconds")
    )


def quarter_gaps(balance: DataFrame, minutes: int = 15) -> DataFrame:
    """Runs of missing raster points between each area's first and last on-raster ts.

    Present points are the distinct on-raster instants; a run lies between two consecutive
    present points more than one step apart.  The previous point comes from a blocked lag,
    so no task holds an area's whole history.
    """
    step = minutes * MICROS_PER_MINUTE
    points = balance.where(on_raster("ts", minutes)).select("area_id", "ts").distinct()
    pos = positions(points, ["area_id"], ["ts"], F.to_date("ts"), out="_pos")
    prev = blocked_lags(pos, ["area_id"], "_pos", {"_prev": ("ts", 1)})
    gap = (micros("ts") - micros("_prev")) / step - 1
    return prev.where(F.col("_prev").isNotNull() & (gap >= 1)).select(
        "area_id",
        (F.col("_prev") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("gap_start"),
        (F.col("ts") - F.expr(f"INTERVAL {minutes} MINUTES")).alias("gap_end"),
        gap.cast("bigint").alias("n_missing"),
    )


def late_arrivals(samples: DataFrame, zones: DataFrame, max_delay_seconds: float = 600.0) -> DataFrame:
    """Per area and local date: samples, samples later than ``max_delay``, longest delay (s)."""
    delay = (micros("received_at") - micros("ts")) / 1_000_000.0
    dated = attach_zone(samples, zones).select("area_id", local_date("ts", "tz").alias("local_date"), delay.alias("_delay"))
    return dated.groupBy("area_id", "local_date").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.when(F.col("_delay") > max_delay_seconds, 1)).alias("n_late"),
        F.max("_delay").alias("longest_delay_seconds"),
    )


def imbalance_revisions(balance: DataFrame) -> DataFrame:
    """Per quarter hour published more than once: versions, first/last value and the change.

    Copies collapse map-side in the repeat removal before any row is shuffled.
    """
    versions = balance.select("area_id", "ts", "published_at", "imbalance").dropDuplicates(
        ["area_id", "ts", "published_at"]
    )
    agg = versions.groupBy("area_id", "ts").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(F.struct("published_at", "imbalance")).alias("_first"),
        F.max(F.struct("published_at", "imbalance")).alias("_last"),
    )
    return agg.where(F.col("n_versions") >= 2).select(
        "area_id",
        "ts",
        "n_versions",
        F.col("_first.published_at").alias("first_published_at"),
        F.col("_last.published_at").alias("last_published_at"),
        F.col("_first.imbalance").alias("first_imbalance"),
        F.col("_last.imbalance").alias("last_imbalance"),
        (F.col("_last.imbalance") - F.col("_first.imbalance")).alias("change"),
    )


def null_audit(balance_raw: DataFrame, measures: list[str]) -> DataFrame:
    """Per area and measure: rows, nulls and NaNs as delivered (one pass, then unpivoted)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in measures:
        aggs.append(F.count(F.when(F.col(m).isNull(), 1)).alias(f"{m}__null"))
        aggs.append(F.count(F.when(F.isnan(m), 1)).alias(f"{m}__nan"))
    wide = balance_raw.groupBy("area_id").agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}__null").alias("n_null"), F.col(f"{m}__nan").alias("n_nan")) for m in measures])
    )
    return wide.select("area_id", "n_rows", rows.alias("_m")).select(
        "area_id", "_m.measure", "n_rows", "_m.n_null", "_m.n_nan"
    )
