"""Exact per-group quantiles (linear interpolation between closest ranks) at any skew.

Spark's ``percentile`` keeps a group's distinct values in one buffer, which is fine for
the bounded groups of normal data (a quarter-hour bucket holds a few hundred readings)
but not for a group holding a large share of all rows.  Groups are therefore split by
size:

* groups of at most ``limit`` values use ``percentile`` directly;
* larger ("hot") groups find each needed order statistic by distributed selection.  A
  bracket [lo, hi] of values and the count of values below it are kept per (group, rank).
  Each pass counts the bracket's values in ``bins`` equal-width bins (a map-side-combined
  aggregate), keeps the bin holding the rank, and narrows the bracket to that bin's
  smallest and largest value.  Once a bracket holds at most ``limit`` values, or a single
  value, the rank is read off that bracket's value counts.

The tables of hot groups and of brackets are joined by broadcast while they are small and by
shuffle beyond; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsight.operators.joins import checked_broadcast
from gridsight.session import checkpoint


def exact_quantiles(
    rows: DataFrame,
    keys: list[str],
    value: str,
    levels: list[float],
    out: list[str],
    limit: int = 100_000,
    bins: int = 1024,
    max_passes: int = 256,
    also: list[Column] | None = None,
) -> DataFrame:
    """One row per group with at least one row: keys and the quantile of non-null ``value``
    at each level (null when the group has no non-null value), named by ``out``.

    ``also`` lists further aggregates of the value, which goes by the name ``_v`` there.
    """
    vals = rows.select(*keys, F.col(value).alias("_v"))
    counts = vals.groupBy(*keys).agg(F.count("_v").alias("_n"))
    # One pass over the per-group counts finds the largest group.
    largest = counts.agg(F.max("_n")).first()[0] or 0
    if largest <= limit:
        return _small(vals, keys, levels, out, also or [])
    counts = checkpoint(counts)
    hot = counts.where(F.col("_n") > limit)
    flag = checked_broadcast(hot.select(*keys, F.lit(True).alias("_hot")))
    flagged = vals.join(flag, keys, "left")
    small = _small(flagged.where(F.col("_hot").isNull()).drop("_hot"), keys, levels, out, also or [])
    big = flagged.where(F.col("_hot")).drop("_hot").where(F.col("_v").isNotNull())
    picked = _select(checkpoint(big), hot, keys, levels, limit, bins, max_passes)
    cols = [F.first(F.when(F.col("_level") == i, F.col("_q")), ignorenulls=True).alias(name) for i, name in enumerate(out)]
    hot_q = picked.groupBy(*keys).agg(*cols)
    if also:
        hot_q = hot_q.join(flagged.where(F.col("_hot")).groupBy(*keys).agg(*also), keys)
    return small.unionByName(hot_q)


def _small(vals: DataFrame, keys: list[str], levels: list[float], out: list[str], also: list[Column]) -> DataFrame:
    q = vals.groupBy(*keys).agg(F.percentile("_v", F.array(*[F.lit(float(p)) for p in levels])).alias("_q"), *also)
    return q.select("*", *[F.col("_q")[i].alias(name) for i, name in enumerate(out)]).drop("_q")


def _select(big: DataFrame, hot: DataFrame, keys: list[str], levels: list[float], limit: int, bins: int, max_passes: int) -> DataFrame:
    """(keys, _level, _q): interpolated quantiles of the hot groups."""
    ranks = []
    for i, p in enumerate(levels):
        h = F.lit(float(p)) * (F.col("_n") - 1)
        ranks.append(F.struct(F.lit(i).alias("_level"), F.floor(h).alias("_r"), (h - F.floor(h)).alias("_w"), F.lit(0).alias("_side")))
        ranks.append(F.struct(F.lit(i).alias("_level"), F.ceil(h).alias("_r"), (h - F.floor(h)).alias("_w"), F.lit(1).alias("_side")))
    extent = big.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count("_v").alias("_c"))
    state = (
        hot.join(extent, keys)
        .select(*keys, "_lo", "_hi", "_c", F.explode(F.array(*ranks)).alias("_t"))
        .select(*keys, "_t.*", "_lo", "_hi", "_c", F.lit(0).cast("bigint").alias("_below"))
    )
    state = checkpoint(state)
    bkeys = [*keys, "_level", "_side"]
    for _ in range(max_passes):
        open_ = state.where((F.col("_c") > limit) & (F.col("_lo") < F.col("_hi")))
        if open_.limit(1).count() == 0:
            break
        width = (F.col("_hi") - F.col("_lo")) / bins
        binned = (
            big.join(checked_broadcast(open_.select(*bkeys, "_lo", "_hi")), keys)
            .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
            .withColumn("_bin", F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(bins - 1)))
        )
        hist = binned.groupBy(*bkeys, "_bin").agg(F.count(F.lit(1)).alias("_k"), F.min("_v").alias("_blo"), F.max("_v").alias("_bhi"))
        w = Window.partitionBy(*bkeys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.join(checked_broadcast(open_.select(*bkeys, "_r", "_below")), bkeys).withColumn(
            "_before", F.col("_below") + F.coalesce(F.sum("_k").over(w), F.lit(0))
        )
        chosen = hist.where((F.col("_before") <= F.col("_r")) & (F.col("_r") < F.col("_before") + F.col("_k"))).select(
            *bkeys, F.col("_blo").alias("_nlo"), F.col("_bhi").alias("_nhi"), F.col("_k").alias("_nc"), F.col("_before").alias("_nb")
        )
        state = checkpoint(
            state.join(chosen, bkeys, "left").select(
                *keys, "_level", "_r", "_w", "_side",
                F.coalesce("_nlo", "_lo").alias("_lo"), F.coalesce("_nhi", "_hi").alias("_hi"),
                F.coalesce("_nc", "_c").alias("_c"), F.coalesce("_nb", "_below").alias("_below"),
            )
        )
    # Resolve each bracket: a single value, or at most `limit` values counted per value.
    single = state.where(F.col("_lo") == F.col("_hi")).select(*bkeys, "_w", F.col("_lo").alias("_x"))
    rest = state.where(F.col("_lo") < F.col("_hi"))
    inside = (
        big.join(checked_broadcast(rest.select(*bkeys, "_lo", "_hi")), keys)
        .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        .groupBy(*bkeys, "_v")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    wv = Window.partitionBy(*bkeys).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    located = (
        inside.join(checked_broadcast(rest.select(*bkeys, "_r", "_w", "_below")), bkeys)
        .withColumn("_before", F.col("_below") + F.coalesce(F.sum("_k").over(wv), F.lit(0)))
        .where((F.col("_before") <= F.col("_r")) & (F.col("_r") < F.col("_before") + F.col("_k")))
        .select(*bkeys, "_w", F.col("_v").alias("_x"))
    )
    order_stats = single.unionByName(located)
    pairs = order_stats.groupBy(*keys, "_level").agg(
        F.first(F.when(F.col("_side") == 0, F.col("_x")), ignorenulls=True).alias("_a"),
        F.first(F.when(F.col("_side") == 1, F.col("_x")), ignorenulls=True).alias("_b"),
        F.first("_w").alias("_w"),
    )
    return pairs.select(*keys, "_level", (F.col("_a") + F.col("_w") * (F.col("_b") - F.col("_a"))).alias("_q"))
