"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridsight.operators.current import current_balance
from gridsight.operators.split import time_cutoff
from gridsight.session import use_utc
from gridsight.sources import tables


def current_rows(spark: SparkSession, tables_dir: str, measures: list[str] | None = None) -> DataFrame:
    """Current balance rows: repeats removed, latest publication per (area_id, ts), NaN as null.

    ``measures`` limits the columns carried (default: all).  Rows equal in (area_id, ts,
    published_at) are identical, so choosing the latest row on fewer columns picks the
    same row, and the scan reads only those columns.
    """
    use_utc(spark)
    balance = tables.read_balance(spark, tables_dir)
    if measures is not None:
        balance = balance.select("area_id", "ts", "published_at", *measures)
    return current_balance(balance)


def cutoff(spark: SparkSession, tables_dir: str):
    """The common train/test cutoff of a tables folder.

    Current rows hold exactly the stored rows' (area_id, ts) keys, so the extent of the
    stored ``ts`` column gives the same cutoff without building current rows first.
    """
    use_utc(spark)
    return time_cutoff(tables.read_balance(spark, tables_dir).select("ts"))


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.area_zones(spark, tables_dir)


def frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_frequency(spark, tables_dir)


def indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_indicator(spark, tables_dir)
