"""Quarter-hour indicator features maintained from minute rows read as a stream.

Stored state: the distinct raw rows (``{target}_rows``, by day), each area's extent
(``{target}_extent``, by area) and the features (``{target}``, by day).  A micro-batch
merges its rows, widens the extents of the areas it touches, and recomputes only:

* the buckets that received rows, and
* the buckets of local days newly covered by a widened extent (including rows that were
  outside the old spine, such as a last row exactly at midnight), and
* the first and last bucket of the old spine, whose head may be cut by the spine.

Each recomputed bucket reads only the stored rows of its own day.  Work per batch thus
grows with the batch, not with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.functions.clock import floor_raster
from gridsight.operators.joins import area_count
from gridsight.operators.resample import bucket_spine, bucket_values, extent_from_bounds, spine_days
from gridsight.schema import INDICATOR_SCHEMA
from gridsight.session import new_output_dir, use_utc
from gridsight.sources import store, tables
from gridsight.streaming.runner import run_file_stream

BOUNDS = "area_id long, first_ts timestamp, last_ts timestamp"


def stream_indicator_features(
    spark: SparkSession, source: str, zones: DataFrame, target: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> None:
    """Maintain indicator features at ``target`` from the minute rows streamed from ``source``."""
    use_utc(spark)
    rows_path, extent_path = f"{target}_rows", f"{target}_extent"
    n_areas = area_count(zones)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        cleaned = tables.clean_doubles(batch, ["indicator"]).select("area_id", "ts", "indicator")
        store.merge_into(s, rows_path, store.with_day(cleaned).distinct(), store.distinct_rows)
        fresh = cleaned.groupBy("area_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        old = store.read_partitions(s, extent_path).select("area_id", "first_ts", "last_ts") if store.table_exists(s, extent_path) else s.createDataFrame([], BOUNDS)
        old = old.join(fresh.select("area_id"), "area_id", "left_semi")
        merged = old.unionByName(fresh).groupBy("area_id").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        new_ext, old_ext = extent_from_bounds(merged, zones), extent_from_bounds(old, zones)

        got_rows = cleaned.join(new_ext.select("area_id", "spine_start", "spine_end"), "area_id").where(
            (F.col("ts") >= F.col("spine_start")) & (F.col("ts") < F.col("spine_end"))
        ).select("area_id", floor_raster("ts").alias("ts"))
        new_days = spine_days(new_ext).join(spine_days(old_ext).select("area_id", "day"), ["area_id", "day"], "left_anti")
        edges = old_ext.select("area_id", F.explode(F.array(floor_raster("spine_start"), floor_raster(F.col("spine_end") - F.expr("INTERVAL 1 MINUTE")))).alias("ts"))
        affected = got_rows.unionByName(bucket_spine(new_ext, days=new_days)).unionByName(edges).distinct()
        affected = store.with_day(affected)
        days = store.touched_days(affected)
        if not days:
            return
        day_rows = store.read_partitions(s, rows_path, days).drop(store.DAY)
        feats = bucket_values(
            day_rows.join(fresh.select("area_id"), "area_id", "left_semi"), new_ext, affected.select("area_id", "ts"), n_areas=n_areas
        )
        versioned = store.with_day(feats).withColumn("_version", F.lit(batch_id))
        store.merge_into(s, target, versioned, store.replace_keys(["area_id", "ts"]))
        bounds = merged.withColumn("_version", F.lit(batch_id))
        store.merge_into(s, extent_path, bounds, store.replace_keys(["area_id"]), partition="area_id")

    run_file_stream(spark, source, INDICATOR_SCHEMA, handle, checkpoint_dir, files_per_batch)


def indicator_stream_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``indicator_minutes`` into fresh quarter-hour features and return them."""
    use_utc(spark)
    out = new_output_dir(spark, "indicator-stream")
    zones = tables.area_zones(spark, tables_dir)
    stream_indicator_features(spark, tables.table_path(tables_dir, "indicator_minutes"), zones, f"{out}/features", f"{out}/progress", files_per_batch=None)
    return store.read_table(spark, f"{out}/features", drop=(store.DAY, "_version")).select("area_id", "ts", "indicator")
