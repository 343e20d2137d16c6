"""Compare the distributions of features between two tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A feature's values are counted in so many ranges, more or less equally full.
RANGES = 200


def feature_drift(train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    """Counts, means and the largest distance between the distribution functions, per feature.

    The distance is the two-sample Kolmogorov-Smirnov statistic.  Each feature's values are first
    counted in ranges, which gives the exact distance at the ranges' ends and bounds it inside
    them.  Only ranges that may hold a larger one are then looked at value by value, so few
    values are shuffled.  Nulls are left out.  Both tables are read three times.
    """
    spark = train.sparkSession
    sides = [t.select(*(F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(features)), F.lit(s).alias("side")) for s, t in enumerate([train, test])]
    both = sides[0].unionByName(sides[1])
    columns = [f"v{i}" for i in range(len(features))]

    # rough quantiles do, as the ranges' ends only decide how much is left to look at
    steps = F.lit(np.arange(1, RANGES) / RANGES)
    finite = lambda c: F.when(~F.isnan(c), F.col(c))
    mean = lambda c, side: F.avg(F.when(F.col("side") == side, F.col(c)))
    first = both.agg(*(F.percentile_approx(finite(c), steps, 2 * RANGES) for c in columns), *(mean(c, s) for s in (0, 1) for c in columns)).first()
    ends = [np.unique(np.array(e or [], float)) for e in first[: len(features)]]
    means = first[len(features) : 2 * len(features)], first[2 * len(features) :]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many values of each side lie in each range, its upper end included; NaN is above all."""
        n = [np.zeros((2, len(e) + 1), np.int64) for e in ends]
        for batch in batches:
            side = batch["side"].to_numpy()
            for i, e in enumerate(ends):
                there = batch[columns[i]].is_valid().to_numpy(zero_copy_only=False)
                at = np.searchsorted(e, batch[columns[i]].to_numpy(zero_copy_only=False)[there])
                n[i] += np.bincount(side[there] * (len(e) + 1) + at, minlength=2 * (len(e) + 1)).reshape(2, -1)
        for i, (a, b) in enumerate(n):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(a), i, np.int32)), pa.array(np.arange(len(a), dtype=np.int32)), pa.array(a), pa.array(b)], ["f", "part", "a", "b"])

    counted = both.mapInArrow(count, "f int, part int, a long, b long").groupBy("f", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    totals = [np.zeros((2, len(e) + 1), np.int64) for e in ends]
    for f, part, a, b in counted.collect():  # at most RANGES rows per feature
        totals[f][:, part] = a, b

    known, open_parts, before = [], [np.zeros(len(e) + 1, bool) for e in ends], []
    for i, n in enumerate(totals):
        all_a, all_b = map(int, n.sum(axis=1))
        known.append((i, features[i], all_a, all_b))
        if all_a and all_b:
            upto = np.cumsum(n, axis=1)
            a, b = upto / [[all_a], [all_b]]
            earlier_a, earlier_b = (upto - n) / [[all_a], [all_b]]
            # inside a range, one side may come before the other
            most = np.maximum(a - earlier_b, b - earlier_a)
            open_parts[i] = (most >= np.abs(a - b).max()) & (n.sum(axis=0) > 0)
            before += [(i, int(p), *map(int, (upto - n)[:, p]), all_a, all_b) for p in open_parts[i].nonzero()[0]]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The values in the ranges that are still open, equal ones of a batch as one row."""
        for batch in batches:
            side = batch["side"].to_numpy()
            for i, e in enumerate(ends):
                if not open_parts[i].any():
                    continue
                there = batch[columns[i]].is_valid().to_numpy(zero_copy_only=False)
                values, of = batch[columns[i]].to_numpy(zero_copy_only=False)[there], side[there]
                at = np.searchsorted(e, values)
                for s in (0, 1):
                    found, n = np.unique(values[open_parts[i][at] & (of == s)], return_counts=True)
                    if len(found):
                        none = np.zeros(len(n), np.int64)
                        where = [pa.array(np.full(len(n), i, np.int32)), pa.array(np.searchsorted(e, found).astype(np.int32)), pa.array(found)]
                        yield pa.RecordBatch.from_arrays([*where, pa.array(none if s else n), pa.array(n if s else none)], ["f", "part", "value", "a", "b"])

    values = both.mapInArrow(pick, "f int, part int, value double, a long, b long").groupBy("f", "part", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    offsets = spark.createDataFrame(before, "f int, part int, before_a long, before_b long, all_a long, all_b long")
    within = Window.partitionBy("f", "part").orderBy("value")
    share = lambda c: (F.col(f"before_{c}") + F.sum(c).over(within)) / F.col(f"all_{c}")
    gaps = values.join(F.broadcast(offsets), ["f", "part"]).withColumn("gap", F.abs(share("a") - share("b")))
    distances = gaps.groupBy("f").agg(F.max("gap").alias("distance"))

    rows = [(*k, a, b) for k, a, b in zip(known, *means)]
    names = spark.createDataFrame(rows, "f int, feature string, n_train long, n_test long, mean_train double, mean_test double")
    return names.join(distances, "f", "left").select("feature", "n_train", "n_test", "mean_train", "mean_test", "distance")
