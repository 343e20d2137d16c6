"""Figures that depend on when they were published: lags as known at a forecast, and settled amounts.

Balance rows have two times: the quarter hour that they describe and the moment of their
publication.  A forecast may use a quarter hour only once it is published, and in the version
then known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsight.operators.balance import sum_components
from gridsight.schema import LABEL, LAGGED_COLUMNS, N_LAGS
from gridsight.session import checkpoint


def running_top(df: DataFrame, keys: list[str], order: list, value: str, k: int) -> DataFrame:
    """Add ``top_0`` to ``top_<k-1>``: the k greatest values up to each row, in falling order.

    The values of a key must differ.  Each greatest value displaces the one before it, and the
    greatest of the displaced values is the next in line, so k running maxima suffice.
    """
    rows = Window.partitionBy(*keys).orderBy(*order)
    upto, before = rows.rowsBetween(Window.unboundedPreceding, 0), rows.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_value", F.col(value))
    for i in range(k):
        df = df.withColumns({f"top_{i}": F.max("_value").over(upto), "_before": F.max("_value").over(before)})
        both = F.col("_value").isNotNull() & F.col("_before").isNotNull()
        df = df.withColumn("_value", F.when(both, F.least("_value", "_before")))
    return df.drop("_value", "_before")


def newest_known(quarters: DataFrame, k: int = N_LAGS) -> DataFrame:
    """``quarters`` (area_id, ts, first_published, ...) with ``top_i``: the i-th newest quarter hour known at ``ts``.

    Work is cut into days.  The newest quarter hours known when a day begins come from a
    small table with at most k rows per area and earlier day, so a late publication counts from its
    own day on, and no task holds an area's whole history.
    """
    tops = [f"top_{i}" for i in range(k)]
    # a quarter hour can be used after its start, once it is published
    known_from = F.greatest("first_published", F.timestamp_micros(F.unix_micros("ts") + 1))
    events = quarters.select("area_id", F.col("ts").alias("quarter"), known_from.alias("at")).withColumn("day", F.to_date("at"))
    newest = Window.partitionBy("area_id", "day").orderBy(F.desc("quarter"))
    daily = events.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= k).select("area_id", "day", "quarter")
    due = quarters.withColumn("day", F.to_date("ts"))
    starts = due.select("area_id", "day").distinct().withColumn("quarter", F.lit(None).cast("timestamp"))
    days = daily.withColumn("late", F.lit(1)).unionByName(starts.withColumn("late", F.lit(0)))
    carried = running_top(days, ["area_id"], ["day", "late"], "quarter", k).where("late = 0")
    carried = carried.select("area_id", "day", F.explode(F.array(*tops)).alias("quarter")).where("quarter is not null")
    rows = events.unionByName(carried, allowMissingColumns=True).withColumn("due", F.lit(False))
    rows = rows.unionByName(due.withColumns({"due": F.lit(True), "at": F.col("ts")}), allowMissingColumns=True)
    return running_top(rows, ["area_id", "day"], ["at", "due"], "quarter", k).where("due").select(*quarters.columns, *tops)


def lags_as_published(balance: DataFrame, columns: list[str] = LAGGED_COLUMNS, k: int = N_LAGS) -> DataFrame:
    """One row per (area_id, ts): the label and ``<c>_delayed_<i>``, as known at ``ts``.

    ``balance`` holds all publications.  The i-th lag is the i-th newest quarter hour before
    ``ts`` that was published by then, in its latest version of that moment; ``known_ts`` is
    the newest of them.  The label is the latest version of all.
    """
    published = sum_components(balance).select("area_id", "ts", "published_at", *columns)
    quarters = published.groupBy("area_id", "ts").agg(F.max_by(LABEL, "published_at").alias(LABEL), F.min("published_at").alias("first_published"))
    known = newest_known(checkpoint(quarters), k)
    lag = F.posexplode_outer(F.array(*(f"top_{i}" for i in range(k)))).alias("lag", "quarter")
    wanted = known.select("area_id", F.col("ts").alias("due"), LABEL, F.col("top_0").alias("known_ts"), lag)
    versions = published.select(F.col("area_id").alias("_area"), F.col("ts").alias("_ts"), F.struct("published_at", *columns).alias("version"))
    then_known = (F.col("area_id") == F.col("_area")) & (F.col("quarter") == F.col("_ts")) & (F.col("version.published_at") <= F.col("due"))
    latest = (F.max(F.when(F.col("lag") == i, F.col("version"))).alias(f"lag_{i}") for i in range(k))
    found = wanted.join(versions, then_known, "left").groupBy("area_id", "due", LABEL, "known_ts").agg(*latest)
    lags = (F.col(f"lag_{i}.{c}").alias(f"{c}_delayed_{i}") for i in range(k) for c in columns)
    return found.select("area_id", F.col("due").alias("ts"), LABEL, "known_ts", *lags)


def settlement(balance: DataFrame, hours: float = 0.25) -> DataFrame:
    """Energy and money of each area's imbalance per local month, by first and by latest publication.

    ``balance`` holds all publications with the area's ``tz``.  The amount of a quarter hour is
    its energy times the day-ahead price, null if either is missing; missing ones add nothing.
    """
    energy = F.col(LABEL) * hours
    version = F.struct("published_at", (energy * F.col("day_ahead_price")).alias("amount"), energy.alias("energy"))
    quarters = balance.groupBy("area_id", "tz", "ts").agg(F.min(version).alias("first"), F.max(version).alias("final"))
    month = F.trunc(F.from_utc_timestamp("ts", F.col("tz")), "month").alias("month")
    total = lambda column, name: F.coalesce(F.sum(column), F.lit(0.0)).alias(name)
    return quarters.groupBy("area_id", month).agg(
        F.count("*").alias("n_quarters"),
        F.count(F.when(F.col("final.amount").isNull(), 1)).alias("n_unpriced"),
        F.count(F.when(~F.col("first.amount").eqNullSafe(F.col("final.amount")), 1)).alias("n_revised"),
        total("final.energy", "energy_mwh"),
        total("first.amount", "first_amount_eur"),
        total("final.amount", "final_amount_eur"),
    )
