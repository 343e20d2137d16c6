"""Keyed Parquet tables that are updated by writing their next version.

A stored table is a folder with one numbered folder per version.  An update is one Spark write
of the next version, and the newest version in which Spark has put its ``_SUCCESS`` marker is
the table.  A job that stops before leaves the table as it was, and running it again merges
the same rows with the same result.  Of two updates at a time, the second to start fails.

Only the days that an update touches are merged (the UTC dates of ``ts``, unless a caller
says otherwise); the others are copied without a shuffle.  So few large deliveries cost less
than many small ones.  Versions are never deleted here: once no reader needs an old one, its
folder can go.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.session import list_names, path_exists

DAY = "day"


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, F.to_date("ts"))


def touched_days(updates: DataFrame, partition: str = DAY) -> list:
    """The days an update touches (one value per day, a small list)."""
    return [r[partition] for r in updates.select(partition).distinct().collect()]


def _within(partition: str, values: list) -> Column:
    known = F.coalesce(F.col(partition).isin([v for v in values if v is not None]), F.lit(False))
    return known | F.col(partition).isNull() if None in values else known


def _newest(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest whole version."""
    newest_first = (f"{path}/{name}" for name in sorted(list_names(spark, path), reverse=True))
    return next((version for version in newest_first if path_exists(spark, f"{version}/_SUCCESS")), None)


def table_exists(spark: SparkSession, path: str) -> bool:
    return _newest(spark, path) is not None


def read_partitions(spark: SparkSession, path: str, only: list | None = None, partition: str = DAY) -> DataFrame:
    """The stored table, or some of its days."""
    version = _newest(spark, path)
    if version is None:
        raise FileNotFoundError(f"no stored table at {path}")
    stored = spark.read.parquet(version)
    return stored if only is None else stored.where(_within(partition, only))


def replace_partitions(spark: SparkSession, path: str, content: DataFrame, values: list, partition: str = DAY) -> None:
    """Make ``content`` the whole content of the given days; those without a row go."""
    if table_exists(spark, path):
        stored = read_partitions(spark, path)
        content = stored.where(~_within(partition, values)).unionByName(content.select(*stored.columns))
    number = 1 + max((int(name) for name in list_names(spark, path)), default=0)
    content.write.mode("error").parquet(f"{path}/{number:010d}")


def merge_into(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    partition: str = DAY,
) -> None:
    """Merge ``updates`` (with the ``partition`` column) into the table at ``path``.

    ``merge`` turns the union of the touched days and the updates into their new content.  An
    update without rows makes an empty table if there is none yet.
    """
    values = touched_days(updates, partition)
    exists = table_exists(spark, path)
    if not values and exists:
        return
    combined = updates
    if exists:
        existing = read_partitions(spark, path, values, partition)
        combined = existing.unionByName(updates.select(*existing.columns))
    replace_partitions(spark, path, merge(combined), values, partition)


def latest_per_key(keys: list[str], order: str) -> Callable[[DataFrame], DataFrame]:
    """Merge rule: per key, the row with the largest ``order`` (later publications win)."""

    def merge(df: DataFrame) -> DataFrame:
        rest = [c for c in df.columns if c not in keys]
        if order in rest:
            rest.remove(order)
        latest = df.groupBy(*keys).agg(F.max(F.struct(order, *rest)).alias("_r"))
        return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [order, *rest]]).select(*df.columns)

    return merge


def distinct_rows(df: DataFrame) -> DataFrame:
    """Merge rule: every distinct row once."""
    return df.distinct()


def replace_keys(keys: list[str], version: str = "_version") -> Callable[[DataFrame], DataFrame]:
    """Merge rule: per key, the row of the newest ``version`` replaces older ones."""
    return latest_per_key(keys, version)


def read_table(spark: SparkSession, path: str, drop: tuple[str, ...] = (DAY,)) -> DataFrame:
    """The stored table without its day and bookkeeping columns."""
    return read_partitions(spark, path).drop(*drop)
