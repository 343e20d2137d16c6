"""How areas offset each other's imbalance, and which past values tell most about it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTER_MICROS = 15 * 60 * 1_000_000


def netted(rows: DataFrame) -> DataFrame:
    """Add ``netted`` to (area_id, ts, imbalance): the part that other areas offset at the same instant.

    The smaller of the surpluses and the shortages of an instant is offset whole, and the
    other side's areas share it in proportion to their imbalance.
    """
    instant = Window.partitionBy("ts")
    of_side = lambda sign: F.sum(F.greatest(sign * F.col("imbalance"), F.lit(0.0))).over(instant)
    sides = rows.withColumns({"_over": of_side(1), "_under": of_side(-1)})
    own = F.when(F.col("imbalance") > 0, F.col("_over")).when(F.col("imbalance") < 0, F.col("_under"))
    share = F.least("_over", "_under") / own
    return sides.withColumn("netted", F.coalesce(F.col("imbalance") * share, F.lit(0.0))).drop("_over", "_under")


def sliding_sums(first: int, last: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """``pair_sums`` for these lags; a function made here reaches workers that don't have this module."""

    def pair_sums(signal: np.ndarray, now: np.ndarray) -> np.ndarray:
        """Per lag from ``first`` to ``last``: n, x, y, xx, yy, xy and the lowest and highest x and y of the pairs.

        ``signal`` begins ``last`` places before ``now``; NaN makes no pair.  Every sum over pairs is a sliding
        product.  A side whose squares show that it varies has infinite bounds; only others are looked at value by value.
        """
        known, there = ~np.isnan(signal), ~np.isnan(now)
        past, here = np.where(known, signal, 0.0), np.where(there, now, 0.0)
        # place j of a sliding product is the lag ``last`` - j
        slide = lambda a, b: np.correlate(a[: len(a) - first].astype(float), b.astype(float), "valid")[::-1]
        n, x, xx = (slide(a, there) for a in (known, past, past * past))
        y, yy, xy = slide(known, here), slide(known, here * here), slide(past, here)
        n = np.rint(n)
        bounds = np.tile([-np.inf, np.inf, -np.inf, np.inf], (len(n), 1))
        varies = lambda total, squares: n * squares - total * total > 1e-6 * n * squares
        for at in np.flatnonzero(~(varies(x, xx) & varies(y, yy)) & (n > 0)):
            begin = last - first - at
            both = known[begin : begin + len(now)] & there
            a, b = signal[begin : begin + len(now)][both], now[both]
            bounds[at] = a.min(), a.max(), b.min(), b.max()
        return np.column_stack([n, x, y, xx, yy, xy, bounds])

    return pair_sums


def lag_correlations(rows: DataFrame, signals: list[str], first: int, last: int, *, label: str = "imbalance", block: int = 2688) -> DataFrame:
    """(area_id, signal, lag, n_pairs, correlation) of ``label`` with each signal ``lag`` quarter hours before.

    Lags from ``first`` to ``last`` count time, so a missing quarter hour gives no pair.
    Each task sums the pairs of one area and ``block`` quarter hours, with the ``last`` ones before
    them; the sums are then added up.  ``block`` must not be less than ``last``.
    """
    # values around zero keep the sums of squares exact enough
    means = rows.groupBy("area_id").agg(*(F.avg(c).alias(f"_{c}") for c in signals))
    quarter = F.floor(F.unix_micros("ts") / QUARTER_MICROS)
    offset = F.pmod(F.unix_micros("ts"), F.lit(QUARTER_MICROS))
    centred = rows.join(means, "area_id").select(
        "area_id", quarter.alias("quarter"), offset.alias("offset"), *((F.col(c) - F.col(f"_{c}")).alias(c) for c in signals)
    )
    own = F.floor(F.col("quarter") / block)
    dealt = centred.withColumn("block", F.explode(F.array_distinct(F.array(own, F.floor((F.col("quarter") + last) / block)))))
    lags = np.arange(first, last + 1)
    pair_sums = sliding_sums(first, last)

    def sums(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = pd.concat(parts)
        at = part["quarter"].to_numpy() - key[2] * block + last
        values = np.full((last + block, len(signals)), np.nan)
        values[at] = part[signals].to_numpy(float)
        tables = [pair_sums(column, values[last:, signals.index(label)]) for column in values.T]
        table = pd.DataFrame(np.concatenate(tables), columns=["n", "x", "y", "xx", "yy", "xy", "x_low", "x_high", "y_low", "y_high"])
        table.insert(0, "lag", np.tile(lags, len(signals)))
        table.insert(0, "signal", np.repeat(signals, len(lags)))
        table.insert(0, "area_id", key[0])
        yield table[table["n"] > 0]

    schema = "area_id long, signal string, lag int, n double, x double, y double, xx double, yy double, xy double, x_low double, x_high double, y_low double, y_high double"
    parts = dealt.groupBy("area_id", "offset", "block").applyInPandas(sums, schema)
    total = parts.groupBy("area_id", "signal", "lag").agg(
        *(F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")),
        *(F.min(c).alias(c) for c in ("x_low", "y_low")),
        *(F.max(c).alias(c) for c in ("x_high", "y_high")),
    )
    spread = lambda a, b: F.col(a + b) - F.col(a) * F.col(b) / F.col("n")
    scale = F.sqrt(spread("x", "x")) * F.sqrt(spread("y", "y"))
    varied = (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high")) & (scale > 0)
    correlation = F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), spread("x", "y") / scale)))
    return total.where("n >= 2").select("area_id", "signal", "lag", F.col("n").cast("long").alias("n_pairs"), correlation.alias("correlation"))
