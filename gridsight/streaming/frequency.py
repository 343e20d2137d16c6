"""Per-bucket frequency statistics maintained from readings streamed in arrival order.

Every micro-batch: the readings that count (bucket heads) are merged into a stored
sample table, each distinct reading once; the buckets the batch touched are recomputed
from the stored samples of those buckets only, and their rows replace the old ones in
the stored statistics table.  A reading arriving days late thus revises its bucket, and
a repeated delivery changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.functions.clock import floor_raster, in_bucket_head
from gridsight.operators.buckets import banded_deviation, bucket_aggregate
from gridsight.schema import FREQ_SCHEMA
from gridsight.session import new_output_dir, use_utc
from gridsight.sources import store, tables
from gridsight.streaming.runner import run_file_stream

STATS = {"dev_q80": "q80", "dev_q20": "q20", "dev_mean": "mean", "dev_std": "std", "n_samples": "count"}


def stream_bucket_stats(spark: SparkSession, source: str, target: str, checkpoint_dir: str, files_per_batch: int | None = 1) -> None:
    """Maintain bucket statistics at ``target`` (samples kept at ``{target}_samples``)."""
    use_utc(spark)
    samples_path = f"{target}_samples"

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        cleaned = tables.clean_doubles(batch, ["va"])
        head = cleaned.where(in_bucket_head("ts")).withColumn("bucket", floor_raster("ts"))
        store.merge_into(s, samples_path, store.with_day(head).distinct(), store.distinct_rows)
        touched = head.select("area_id", "bucket").distinct()
        days = store.touched_days(store.with_day(head))
        if not days:
            return
        stored = store.read_partitions(s, samples_path, days)
        affected = stored.join(touched, ["area_id", "bucket"], "left_semi")
        stats = bucket_aggregate(affected, banded_deviation(), STATS)
        versioned = store.with_day(stats).withColumn("_version", F.lit(batch_id))
        store.merge_into(s, target, versioned, store.replace_keys(["area_id", "ts"]))

    run_file_stream(spark, source, FREQ_SCHEMA, handle, checkpoint_dir, files_per_batch)


def frequency_stream_bucket_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``freq_samples`` into fresh bucket statistics and return them."""
    use_utc(spark)
    out = new_output_dir(spark, "frequency-stream")
    stream_bucket_stats(spark, tables.table_path(tables_dir, "freq_samples"), f"{out}/stats", f"{out}/progress", files_per_batch=None)
    return store.read_table(spark, f"{out}/stats", drop=(store.DAY, "_version")).select("area_id", "ts", *STATS)
