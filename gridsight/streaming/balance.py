"""Keep the current quarter-hour balance table up to date from streamed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridsight.plans.ingest import ingest_balance
from gridsight.schema import BALANCE_SCHEMA
from gridsight.session import new_output_dir, use_utc
from gridsight.sources import store, tables
from gridsight.streaming.runner import run_file_stream


def stream_balance(spark: SparkSession, source: str, target: str, checkpoint_dir: str, files_per_batch: int | None = 1) -> None:
    """Upsert each micro-batch of balance deliveries into ``target`` (latest publication wins)."""
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_balance(batch.sparkSession, batch, target)

    run_file_stream(spark, source, BALANCE_SCHEMA, handle, checkpoint_dir, files_per_batch)


def balance_stream_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``balance_quarters`` into a fresh current table and return the table."""
    use_utc(spark)
    out = new_output_dir(spark, "balance-stream")
    stream_balance(spark, tables.table_path(tables_dir, "balance_quarters"), f"{out}/table", f"{out}/progress", files_per_batch=None)
    return store.read_table(spark, f"{out}/table").select(*[f.name for f in BALANCE_SCHEMA.fields])
