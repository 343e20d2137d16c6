"""Ingest jobs: validate deliveries and merge them into stored tables.

Each job validates the delivered table's schema (a missing or retyped column fails the
job), quarantines rows it cannot accept, and merges the rest into a stored
Parquet table (see ``gridsight.sources.store``).  Reruns and restarts are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.functions.clock import on_raster
from gridsight.plans.timeline import CURRENT_ROWS_CTE
from gridsight.schema import BALANCE_MEASURES
from gridsight.session import new_output_dir, use_utc
from gridsight.sources import store, tables

BALANCE_KEYS = ["area_id", "ts"]


def ingest_balance(spark: SparkSession, delivery: DataFrame, target: str) -> None:
    """Merge a balance delivery into ``target``: latest ``published_at`` per (area_id, ts).

    Rows with a null area_id, ts or published_at go to ``{target}_quarantine``.
    """
    use_utc(spark)
    tables.validate(delivery, tables.S.BALANCE_SCHEMA, "balance delivery")
    cleaned = tables.clean_doubles(delivery, BALANCE_MEASURES)
    bad = F.col("area_id").isNull() | F.col("ts").isNull() | F.col("published_at").isNull()
    quarantine = cleaned.where(bad)
    good = store.with_day(cleaned.where(~bad))
    store.merge_into(spark, target, good, store.latest_per_key(BALANCE_KEYS, "published_at"))
    q = quarantine.withColumn(store.DAY, F.coalesce(F.to_date("ts"), F.lit("1970-01-01").cast("date")))
    store.merge_into(spark, f"{target}_quarantine", q, store.distinct_rows)


def ingest_frequency(spark: SparkSession, delivery: DataFrame, target: str) -> None:
    """Merge frequency readings into ``target``, each distinct reading once."""
    use_utc(spark)
    tables.validate(delivery, tables.S.FREQ_SCHEMA, "frequency delivery")
    cleaned = tables.clean_doubles(delivery, ["va"]).select(*[f.name for f in tables.S.FREQ_SCHEMA.fields])
    store.merge_into(spark, target, store.with_day(cleaned), store.distinct_rows)


def ingest_indicator(spark: SparkSession, delivery: DataFrame, target: str) -> None:
    """Merge indicator rows into ``target``, quarantining off-minute and conflicting minutes.

    ``{target}_rows`` keeps every distinct whole-minute row ever delivered.  The days that a
    delivery touches are derived from it anew, so a minute once in conflict stays out.  The
    quarantine (``{target}_quarantine``) holds the input columns plus ``reason``:
    ``off_minute`` or ``duplicate_minute``.
    """
    use_utc(spark)
    tables.validate(delivery, tables.S.INDICATOR_SCHEMA, "indicator delivery")
    cleaned = store.with_day(tables.clean_doubles(delivery, ["indicator"]).select("area_id", "ts", "indicator").distinct())
    whole = cleaned.where(on_raster("ts", 1))
    store.merge_into(spark, f"{target}_rows", whole, store.distinct_rows)
    days = store.touched_days(whole)
    rows = store.read_partitions(spark, f"{target}_rows", days)
    held = rows.groupBy("area_id", "ts").agg(F.count(F.lit(1)).alias("_n"))
    pick = lambda one: rows.join(held.where((F.col("_n") == 1) == one), ["area_id", "ts"], "left_semi").select(*rows.columns)
    quarantine = cleaned.where(~on_raster("ts", 1)).withColumn("reason", F.lit("off_minute")).unionByName(
        pick(False).withColumn("reason", F.lit("duplicate_minute"))
    )
    store.merge_into(spark, f"{target}_quarantine", quarantine, store.distinct_rows)
    store.replace_partitions(spark, target, pick(True), days)


def ingest_balance_quarters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``balance_quarters`` into a fresh current table and return it."""
    use_utc(spark)
    target = new_output_dir(spark, "balance-current")
    ingest_balance(spark, spark.read.parquet(tables.table_path(tables_dir, "balance_quarters")), target)
    return store.read_table(spark, target).select(*[f.name for f in tables.S.BALANCE_SCHEMA.fields])


def ingest_freq_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``freq_samples`` into a fresh sample table and return it."""
    use_utc(spark)
    target = new_output_dir(spark, "freq-samples")
    ingest_frequency(spark, spark.read.parquet(tables.table_path(tables_dir, "freq_samples")), target)
    return store.read_table(spark, target)


def ingest_indicator_minutes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``indicator_minutes`` into a fresh clean table and return it."""
    use_utc(spark)
    target = new_output_dir(spark, "indicator-clean")
    ingest_indicator(spark, spark.read.parquet(tables.table_path(tables_dir, "indicator_minutes")), target)
    return store.read_table(spark, target).select("area_id", "ts", "indicator")


# Reference SQL (DuckDB) of each job's result on a fresh target.

_BALANCE_OUT = ", ".join(["area_id", "timezone('UTC', ts) AS ts", "timezone('UTC', published_at) AS published_at", *BALANCE_MEASURES])
INGEST_BALANCE_QUARTERS_SQL = f"WITH {CURRENT_ROWS_CTE}\nSELECT {_BALANCE_OUT} FROM cur"

INGEST_FREQ_SAMPLES_SQL = """
SELECT DISTINCT area_id, timezone('UTC', ts) AS ts, device_id, CASE WHEN isnan(va) THEN NULL ELSE va END AS va,
       timezone('UTC', received_at) AS received_at, note
FROM freq_samples
"""

INGEST_INDICATOR_MINUTES_SQL = """
WITH r AS (SELECT DISTINCT area_id, ts, CASE WHEN isnan(indicator) THEN NULL ELSE indicator END AS indicator
           FROM indicator_minutes WHERE epoch_us(ts) % 60000000 = 0)
SELECT area_id, timezone('UTC', ts) AS ts, any_value(indicator) AS indicator
FROM r GROUP BY area_id, ts HAVING count(*) = 1
"""
